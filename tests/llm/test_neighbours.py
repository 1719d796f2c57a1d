"""Test multi-index hashing against brute-force search over binary codes and vectors."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logfold.llm import neighbours, queries
from logfold.llm.binary_codes import MultiIndex
from tests.llm.corpus import write_table, stored_rows, with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [math.nan] + [1.0] * 7,
    [-math.inf] + [1.0] * 7,
]


def embeddings(ids, vectors):
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


def validate_and_measure_recall(spark, data_dir):
    """Validate the result's query IDs, ranks and scores, and return recall against the exact top 20 neighbours."""
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in stored_rows(data_dir, "embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector.any() and np.isfinite(vector).all()
    }
    results_by_query = defaultdict(list)
    num_hits = 0
    num_expected = 0
    for row in sorted(queries.find_embedding_neighbours(spark, data_dir).collect()):
        results_by_query[row.query_id].append(row)
    assert set(results_by_query) == {
        vec_id for vec_id in vectors if vec_id % 20 == 0 and len(vectors) > 1
    }
    for query_id, rows in results_by_query.items():
        scores = {
            vec_id: math.fsum(vector * vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        expected_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:20]
        assert [row.rank for row in rows] == list(range(1, len(expected_ids) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12, abs=1e-12
        )
        num_hits = num_hits + len({row.vec_id for row in rows} & set(expected_ids))
        num_expected = num_expected + len(expected_ids)
    return num_hits / num_expected if num_expected else 1


@pytest.mark.parametrize("radius", [0, 1, 7, 8, 9, 23, 40, 128])
def test_probing_finds_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    query_bits = rng.random(128) < 0.5
    flips = rng.random((3000, 128)) < rng.random((3000, 1)) ** 2
    # Worst case for the pigeonhole principle: bit flips are distributed evenly across the substrings.
    flips[0] = (np.arange(128).reshape(16, 8) < radius).T[::-1].ravel()
    codes, query_code = (
        np.packbits(bits, axis=-1).view(np.uint64)
        for bits in (query_bits ^ flips, query_bits)
    )
    assert np.array_equal(
        MultiIndex(codes, radius).within_radius(query_code),
        np.flatnonzero(flips.sum(axis=1) <= radius),
    )


def test_recall_on_stored_embeddings(spark, data_root):
    assert validate_and_measure_recall(spark, str(data_root / "sf0.1")) >= 0.95


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_COMPONENTS", 8 * 64)
    rng = np.random.default_rng(19)
    clustered = rng.normal(size=(6, 8))[np.arange(1500) % 6] + rng.normal(
        size=(1500, 8)
    )
    vectors = clustered * rng.lognormal(size=(1500, 1))
    vectors[::3] = 9 * vectors[0]
    ids = [*range(-700, 800), *range(800, 920, 20)]
    assert (
        validate_and_measure_recall(
            spark,
            write_table(
                tmp_path,
                embeddings(ids, vectors.tolist() + INVALID_VECTORS),
                "embeddings",
            ),
        )
        >= 0.95
    )


@pytest.mark.parametrize("usable", [0, 1, 5])
def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path, usable):
    vectors = [[(-1.0) ** n] * 8 for n in range(usable)] + INVALID_VECTORS
    data_dir = write_table(
        tmp_path, embeddings(range(0, 10 * len(vectors), 10), vectors), "embeddings"
    )
    assert validate_and_measure_recall(spark, data_dir) == 1


def test_expands_search_radius_and_handles_null_and_duplicate_ids(spark):
    table = embeddings(
        [1, 2, 2, 3, 4, None], [[1, 0], [0, 1], [0, 1], [-1], [-2, 1], [5, 5]]
    )
    embeddings_df = with_conflicting_columns(spark.createDataFrame(table))
    neighbours_df = neighbours.nearest_neighbours(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id = 1"),
        count=3,
        radius=0,
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (1, 3, 4, -2),
    ]
