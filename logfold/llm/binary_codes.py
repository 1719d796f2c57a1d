"""Learned binary codes for inner-product search, and multi-index hashing for lookup by Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logfold.llm.batches import concat_ranges, lengths_to_offsets

SUBSTRING_BITS = 16

_ROTATION_ITERATIONS = 20


@dataclass(frozen=True)
class BinaryCoder:
    """Encoder that applies learned rotations to a vector and packs the sign bits into 64-bit words.

    Indexed vectors are first scaled into the unit ball and augmented with one coordinate to give them unit
    norm. A larger inner product with a query then corresponds to a smaller angle (Neyshabur and Srebro,
    "On Symmetric and Asymmetric LSHs for Inner Product Search", 2015).
    """

    largest_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, largest_norm: float, num_bits: int, seed: int = 0
    ) -> BinaryCoder:
        """Learn rotations of the principal components that minimize binary quantization error.

        Implements Gong and Lazebnik, "Iterative Quantization" (2011). If the code has more bits than there are
        principal components, multiple rotations are learned from different random initializations.
        """
        points = _project_to_unit_sphere(sample, largest_norm)
        rng = np.random.default_rng(seed)
        centre = points.mean(axis=0)
        eigenvalues, components = np.linalg.eigh(
            (points - centre).T @ (points - centre)
        )
        num_components = min(
            num_bits, int((eigenvalues > 1e-4 * eigenvalues[-1]).sum()) or 1
        )
        components = components[:, -num_components:]
        projected = (points - centre) @ components
        rotations = []
        for _ in range(-(-num_bits // num_components)):
            rotation = np.linalg.qr(
                rng.standard_normal((num_components, num_components))
            ).Q
            for _ in range(_ROTATION_ITERATIONS):
                u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vt
            rotations.append(components @ rotation)
        return cls(largest_norm, centre, np.hstack(rotations)[:, :num_bits])

    def _signs(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.projection > 0, axis=1).view(np.uint64)

    def index_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._signs(
            _project_to_unit_sphere(vectors, self.largest_norm) - self.centre
        )

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._signs(np.pad(unit_vectors, ((0, 0), (0, 1))) - self.centre)


def _project_to_unit_sphere(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    scaled = vectors / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def hamming_distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each row of `codes` and `query`."""
    return sum(
        np.bitwise_count(codes[:, word] ^ query[word]).astype(np.int32)
        for word in range(len(query))
    )


class MultiIndex:
    """Index for Hamming radius search, with one hash table per code substring.

    If two codes differ in at most `radius` bits, then by the pigeonhole principle at least one substring is within
    its per-table radius (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes, self._radius = codes, radius
        substrings = codes.view(np.uint16).T
        num_tables = len(substrings)
        masks = np.arange(2**SUBSTRING_BITS)
        buckets = (
            substrings + (np.arange(num_tables)[:, None] << SUBSTRING_BITS)
        ).ravel()
        self._rows = np.argsort(buckets, kind="stable") % len(codes)
        self._sizes = np.bincount(buckets, minlength=num_tables << SUBSTRING_BITS)
        self._starts, self._is_occupied = (
            lengths_to_offsets(self._sizes),
            self._sizes > 0,
        )
        # The per-table radii, each plus one, sum to radius + 1, so no code within the radius can exceed all of them.
        self._flips = [
            masks[np.bitwise_count(masks).astype(int) <= (radius - table) // num_tables]
            + (table << SUBSTRING_BITS)
            for table in range(num_tables)
        ]

    def within_radius(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted row indices of all codes within the Hamming radius of `query`. The search is exact."""
        substrings = query.view(np.uint16).tolist()
        probes = np.concatenate(
            [
                masks ^ substring
                for masks, substring in zip(self._flips, substrings, strict=True)
            ]
        )
        buckets = probes.compress(self._is_occupied.take(probes))
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows.take(
                concat_ranges(self._starts.take(buckets), self._sizes.take(buckets))
            )
        ] = True
        candidate_rows = np.flatnonzero(is_candidate)
        return candidate_rows[
            hamming_distances(self._codes.take(candidate_rows, axis=0), query)
            <= self._radius
        ]
