"""Approximate maximum inner product search using multi-index hashing.

Every vector is indexed in one of several bounded-size shards. Shards are hash-partitioned by id, so there is no
skew even if a third of all vectors are identical. Each (query block, shard) pair is processed in one task. The
task probes the shard's substring tables for all codes within a Hamming radius, and reranks those on the original
floats. The radius is calibrated against a brute-force search on a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.binary_codes import BinaryCoder, MultiIndex, hamming_distances
from logfold.llm.shipping import broadcast
from logfold.llm.spread import draw
from logfold.operators.combine import union_all
from logfold.operators.ranking import top_n_per_key
from logfold.session import materialize, shuffle_partitions

logger = logging.getLogger(__name__)

CODE_BITS = 128
TRAINING_ROWS = 4096
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97

# The number of floats in one shard or one query block.
_BLOCK_COMPONENTS = 2**22
_MIN_SHARD_ROWS = 16_384
_MIN_BLOCK_QUERIES = 64
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int32(),
    }
)


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> _Vectors:
        """Convert an (id, vector) table to arrays sorted by id, zero-padding or truncating vectors to `dimensions`."""
        table = table.sort_by("id")
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        values = np.zeros((len(table), max(dimensions, lengths.max(initial=0))))
        values[np.arange(values.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return cls(table["id"].to_numpy(), values[:, :dimensions])


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select (id, vector) from (vec_id, embedding), dropping null ids and null, zero or non-finite vectors.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.min("embedding").alias("vector"))


@dataclass(frozen=True)
class VectorIndex:
    """Materialized (id, vector) rows and the coder fitted on them, which is None for an empty index."""

    vectors: DataFrame
    rows: int
    dimensions: int
    coder: BinaryCoder | None


def build_index(
    embeddings: DataFrame,
    bits: int = CODE_BITS,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Materialize the valid vectors and fit a coder on about `training_rows` of them. Short vectors are zero-padded."""
    if bits <= 0 or bits % 64:
        raise ValueError(f"A code needs a positive multiple of 64 bits, not {bits}.")
    vectors = materialize(select_valid_vectors(embeddings))
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    summary = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm), F.min("id")
    )
    num_rows, dimensions, max_norm, min_id = summary.first()
    if not num_rows:
        return VectorIndex(vectors, 0, 0, None)
    sample = vectors.filter(
        (draw("id", seed=seed) < training_rows / num_rows) | (F.col("id") == min_id)
    ).toArrow()
    coder = BinaryCoder.fit(
        _Vectors.of(sample, dimensions).values, max_norm, bits, seed
    )
    return VectorIndex(vectors, num_rows, dimensions, coder)


# Maps a shard's codes and the query codes to each query's candidate row indices, in ascending order.
_CandidateRetriever = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` highest scores, breaking ties by lowest index."""
    cutoff = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:count]]


def _search_top_k_tiled(
    index: VectorIndex, queries: DataFrame, count: int, retrieve: _CandidateRetriever
) -> DataFrame:
    """Return each query's top `count` candidates as (query_id, vec_id, score, distance, place), excluding itself."""
    spark = queries.sparkSession
    dimensions = index.dimensions
    broadcast_coder = broadcast(spark, index.coder)

    def rerank(query_block: _Vectors, shard: _Vectors) -> Iterator[pa.RecordBatch]:
        codes = broadcast_coder.value.index_codes(shard.values)
        query_codes = broadcast_coder.value.query_codes(query_block.values)
        for query_id, query, code, rows in zip(
            *query_block, query_codes, retrieve(codes, query_codes), strict=True
        ):
            rows = rows[shard.ids[rows] != query_id]
            # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
            scores = (shard.values[rows] * query).sum(axis=1)
            top_indices = _top_k_indices(scores, count)
            rows = rows[top_indices]
            scores = scores[top_indices]
            columns = [
                np.full(len(rows), query_id),
                shard.ids[rows],
                scores,
                hamming_distances(codes[rows], code),
            ]
            yield pa.record_batch(columns, _MATCH_ARROW_SCHEMA)

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        tile_vectors = (
            _Vectors.of(table, dimensions) for table in (query_block, shard)
        )
        matches = rerank(*tile_vectors) if len(query_block) and len(shard) else []
        return pa.Table.from_batches(matches, _MATCH_ARROW_SCHEMA).combine_chunks()

    max_rows = max(_BLOCK_COMPONENTS // dimensions, 1)
    cores = spark.sparkContext.defaultParallelism
    num_queries = queries.count()
    shards = max(
        math.ceil(index.rows / max_rows), min(cores, index.rows // _MIN_SHARD_ROWS)
    )
    blocks = max(
        1,
        math.ceil(num_queries / max_rows),
        min(math.ceil(2 * cores / shards), num_queries // _MIN_BLOCK_QUERIES),
    )

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        keyed = df.select("id", "vector", shard.alias("shard"), block.alias("block"))
        return keyed.repartition(shuffle_partitions(spark), "shard", "block").groupBy(
            "shard", "block"
        )

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.hash("id"), F.lit(num_partitions))

    def replicate(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    tiles = group_by_tile(queries, replicate(shards), hash_partition(blocks)).cogroup(
        group_by_tile(index.vectors, hash_partition(shards), replicate(blocks))
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id BIGINT, vec_id BIGINT, score DOUBLE, distance INT"
    )
    return top_n_per_key(
        matches, ["query_id"], [F.desc("score"), F.asc("vec_id")], count
    )


def calibrate_radius(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    recall: float = TARGET_RECALL,
    sample_size: int = CALIBRATION_QUERIES,
) -> int:
    """Return the smallest Hamming radius that achieves `recall` on about `sample_size` (id, vector) queries.

    The ground-truth neighbours are found by brute-force search over all indexed rows.
    """
    sample = queries.filter(draw("id") < sample_size / max(queries.count(), 1))
    ground_truth = _search_top_k_tiled(
        index,
        sample,
        count,
        lambda codes, query_codes: [np.arange(len(codes))] * len(query_codes),
    )
    histogram = sorted(ground_truth.groupBy("distance").count().collect())
    total = sum(num_neighbours for _, num_neighbours in histogram)
    covered = 0
    for radius, num_neighbours in histogram:
        covered += num_neighbours
        if covered >= min(recall, 1) * total:
            logger.info(
                "Radius %d holds %d of the sample's %d true neighbours",
                radius,
                covered,
                total,
            )
            return radius
    return 0


def _search_with_expanding_radius(
    index: VectorIndex, queries: DataFrame, count: int, radius: int
) -> DataFrame:
    def probe(codes: np.ndarray, query_codes: np.ndarray) -> Iterable[np.ndarray]:
        return map(MultiIndex(codes, radius).within_radius, query_codes)

    matches = materialize(_search_top_k_tiled(index, queries, count, probe))
    bits = index.coder.projection.shape[1]
    if radius >= bits:
        return matches
    complete_ids = matches.filter(F.col("place") == count).select(
        F.col("query_id").alias("id")
    )
    retry_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if retry_queries.isEmpty():
        return matches
    complete_matches = matches.join(
        retry_queries.select(F.col("id").alias("query_id")), "query_id", "left_anti"
    )
    return union_all(
        [
            complete_matches,
            _search_with_expanding_radius(
                index, retry_queries, count, max(radius * 3 // 2, radius + bits // 8)
            ),
        ]
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, count: int, radius: int | None = None
) -> DataFrame:
    """Return the top `count` (query_id, rank, vec_id, score) rows for each query that passes `select_valid_vectors`.

    The score is the exact inner product in double precision, and ties go to the smaller id. A query never matches the
    row with its own id. The radius is calibrated unless given, and expanded for queries with too few matches, so
    each gets `count` neighbours, or all rows if there are fewer. An empty index returns no rows.
    """
    if index.coder is None:
        return queries.sparkSession.createDataFrame(
            [], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
        )
    valid_queries = materialize(select_valid_vectors(queries))
    matches = _search_with_expanding_radius(
        index,
        valid_queries,
        count,
        calibrate_radius(index, valid_queries, count) if radius is None else radius,
    )
    return matches.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
