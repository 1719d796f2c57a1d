"""Shingling, MinHash signatures, LSH band keys and odd sketches for Jaccard similarity.

An odd sketch flips one bit per MinHash sample (Mitzenmacher et al., "Efficient Estimation for High Similarities
using Odd Sketches", 2014). Samples common to two sets cancel in the XOR of their sketches, so its popcount
reflects only the differences. At high similarity, where precision matters, these are few and rarely collide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from logfold.llm.batches import lengths_to_offsets, mix64, split_words

SAMPLES = 256
SKETCH_BITS = 1024
# Maximum probability that a pair exactly at the threshold shares no LSH band. It drops sharply above the threshold.
MISS_PROBABILITY = 1e-5

_SKETCH_BYTES = SKETCH_BITS // 8
_MARGIN_DEVIATIONS = 5.5
_SHINGLES_PER_STEP = 512


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_words` words has a single shingle, or none if it has no words.
    """
    words, word_counts = split_words(texts)
    encoded_words = words.cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded_words.dictionary.to_numpy(False)), np.uint64
    )
    # Zero-pad each text so that its shingles do not extend into the next text.
    pad_positions = np.repeat(lengths_to_offsets(word_counts)[1:], shingle_words)
    padded = np.insert(word_hashes[encoded_words.indices.to_numpy()], pad_positions, 0)
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])
    for start, count in zip(
        lengths_to_offsets(word_counts + shingle_words)[:-1].tolist(),
        word_counts.tolist(),
        strict=True,
    ):
        sorted_hashes = np.sort(
            shingles[start : start + max(count - shingle_words + 1, min(count, 1))]
        )
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def estimate_similarity(hamming_distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    unsaturated = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * SAMPLES) * np.log(unsaturated), 0)


@dataclass(frozen=True)
class Sketcher:
    """Computes MinHash signatures, LSH band keys and odd sketches for a given Jaccard threshold."""

    threshold: float
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1:
            raise ValueError(
                f"Odd sketches need a threshold between 0.5 and 1, not {self.threshold}."
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of samples per band that satisfies `MISS_PROBABILITY`."""
        band_sizes = range(1, SAMPLES + 1)
        return max(
            rows
            for rows in band_sizes
            if (1 - self.threshold**rows) ** (SAMPLES // rows) <= MISS_PROBABILITY
        )

    @cached_property
    def least_estimate(self) -> float:
        """The cutoff for estimated similarity: the threshold minus a safety margin for sampling error."""
        return self.threshold - _MARGIN_DEVIATIONS * math.sqrt(
            self.threshold * (1 - self.threshold) / SAMPLES
        )

    @cached_property
    def _salts(self) -> np.ndarray:
        return mix64(
            np.arange(1, SAMPLES + 1, dtype=np.uint64) + np.uint64(self.seed * SAMPLES)
        )

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum under each of `SAMPLES` permutations, hashed with its salt."""
        values = shingles.astype(np.uint32) | np.uint32(1)
        multipliers = self._salts.astype(np.uint32) | np.uint32(1)
        minima = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            np.minimum(
                minima,
                (values[start : start + _SHINGLES_PER_STEP, None] * multipliers).min(
                    axis=0
                ),
                out=minima,
            )
        return mix64(minima + self._salts)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        num_bands = SAMPLES // self.band_rows
        return (
            signature[: num_bands * self.band_rows]
            .reshape(num_bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    @staticmethod
    def odd_sketch(signature: np.ndarray) -> bytes:
        """Return the odd sketch, in which each bit is the parity of the number of samples that hash to it."""
        counts = np.bincount(
            (signature % np.uint64(SKETCH_BITS)).astype(np.intp), minlength=SKETCH_BITS
        )
        return np.packbits(counts & 1).tobytes()


class SketchMatcher:
    """Selects the candidate documents that may meet the threshold. Each payload must start with an odd sketch."""

    def __init__(self, sketcher: Sketcher, payloads: Sequence[bytes]) -> None:
        sketches = b"".join(payload[:_SKETCH_BYTES] for payload in payloads)
        self._sketches = np.frombuffer(sketches, np.uint64).reshape(len(payloads), -1)
        self._least = sketcher.least_estimate

    def __call__(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query_index]
        ).sum(axis=1)
        return candidates[estimate_similarity(hamming_distances) >= self._least]


class ExactJaccardMatcher(SketchMatcher):
    """Prefilters candidates by sketch, then verifies them with exact Jaccard similarity.

    Each payload must hold an odd sketch followed by the full shingle set.
    """

    def __init__(self, sketcher: Sketcher, payloads: Sequence[bytes]) -> None:
        super().__init__(sketcher, payloads)
        self._sets = [
            np.frombuffer(payload, np.uint64, offset=_SKETCH_BYTES)
            for payload in payloads
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._threshold = Fraction(sketcher.threshold).limit_denominator()

    def __call__(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = super().__call__(query_index, candidates)
        if not len(candidates):
            return candidates
        query = self._sets[query_index]
        sizes = self._sizes[candidates]
        candidate_shingles = np.concatenate(
            [self._sets[candidate] for candidate in candidates]
        )
        is_shared = (
            query.take(np.searchsorted(query, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            overlap * self._threshold.denominator
            >= (len(query) + sizes - overlap) * self._threshold.numerator
        ]
