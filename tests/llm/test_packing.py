"""Test pattern-based sequence packing: least-squares fitting, packing plans, and the pack/unpack round trip."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from logfold.llm import packing, patterns, queries
from logfold.llm.tokenizer import Vocabulary
from tests.llm.corpus import (
    documents,
    generate_documents_with_edge_cases,
    stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import library_encoder
from tests.support import create_dataframe


def assert_contiguous_packing(chunks, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(4))
def test_fitted_repeat_counts_are_least_squares_optimal(seed):
    exact_patterns = patterns.enumerate_exact_patterns(48)
    histogram = np.random.default_rng(seed).integers(0, 10**5, 49)
    counts = patterns.fit_repeat_counts(exact_patterns, histogram)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=49)[1:] for pattern in exact_patterns]
    )
    gradient = pattern_matrix @ (
        histogram[1:] - np.array(list(counts.values())) @ pattern_matrix[list(counts)]
    )
    assert (
        min(counts.values()) >= 0
        and gradient.max() <= 0.1
        and np.abs(gradient[list(counts)]).max() < 1e-3
    )


@pytest.mark.parametrize(
    ("capacity", "most"),
    [(1, 5), (2, 5), (7, 2), (64, 3), (64, 10**12), (200, 50), (1100, 2)],
)
def test_plan_covers_length_histogram_exactly(capacity, most):
    histogram = np.append(
        0, np.random.default_rng(capacity).integers(0, most, capacity)
    )
    planned_histogram = np.zeros_like(histogram)
    for pattern, repeats in patterns.plan_patterns(histogram).items():
        assert 0 < sum(pattern) <= capacity and repeats > 0
        np.add.at(planned_histogram, list(pattern), repeats)
    assert planned_histogram.tolist() == histogram.tolist()


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([40, 30, 30] * 600, minlength=101)
    assert patterns.plan_patterns(histogram) == {(40, 30, 30): 600}
    assert patterns.pack_best_fit(histogram, 100).total() == 700


def test_all_documents_are_chunked_and_packed_near_optimally(spark, corpus):
    expected = []
    for doc in stored_rows(corpus):
        token_ids = [*library_encoder(queries.PACKING_VOCABULARY)(doc["text"] or ""), 2]
        for chunk_index, stop in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            start = max(stop - 1024, 0)
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    stop - start,
                    zlib.crc32(np.array(token_ids[start:stop], "<u4")),
                )
            )
    chunks = queries.pack_documents(spark, corpus).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    lengths = [chunk.length for chunk in chunks]
    min_sequences = max(
        math.ceil(sum(lengths) / 1024), sum(length > 512 for length in lengths)
    )
    assert assert_contiguous_packing(chunks, 1024) <= 1.005 * min_sequences + 2


@pytest.mark.usefixtures("without_broadcasts")
def test_round_trip_preserves_tokens_for_duplicate_rows_and_null_ids(spark):
    rows = [
        *generate_documents_with_edge_cases(12)[:-1],
        *[(7, "the very same row")] * 40,
        (None, "no id"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = packing.pack(
        packing.tokenize_and_split(
            docs_df, Vocabulary.read("piece_bpe_32k.model"), 2, capacity=32
        ),
        32,
    )
    chunks = packed_df.collect()
    unpacked = defaultdict(list)
    for sequence in packing.assemble_sequences(packed_df).collect():
        segments = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        for doc_id, segment in zip(sequence.doc_ids, segments, strict=True):
            unpacked[doc_id] += segment.tolist()
    expected = defaultdict(list)
    for doc_id, text, *_ in rows:
        expected[doc_id] += [*library_encoder("piece_bpe_32k.model")(text or ""), 2]
    assert_contiguous_packing(chunks, 32)
    assert {key: sorted(token_ids) for key, token_ids in unpacked.items()} == {
        key: sorted(token_ids) for key, token_ids in expected.items()
    }


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "length INT, rank STRING, number STRING, offset STRING"
    packed_df = packing.pack(
        create_dataframe(spark, [(3, "r", "n", "old"), (5, "r", "n", "old")], schema), 8
    )
    assert sorted(packed_df.collect()) == [(3, "r", "n", 0, 5), (5, "r", "n", 0, 0)]
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(create_dataframe(spark, [(None,), (0,), (9,), (1,)], schema), 8)
