"""Link matching members within groups without a row per pair or a large group in a single task.

A small group is processed as one tile, where a graph search finds a spanning forest of the matching pairs. In a
large group, each member is first compared with the most central member, without repartitioning by group. Members
that match are already connected and need no comparison with each other, so many near-duplicates take linear time.
The rest are split into blocks, and each of those blocks is paired with every block of the group in a tile of
bounded size. Every matching pair ends up in the same connected component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.spread import join_lookup_table
from logfold.operators.combine import union_all
from logfold.session import materialize, shuffle_partitions

# Takes member payloads and returns a function mapping (member index, candidate indices) to the matching indices.
PairMatcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "low", "high")
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BlockSize:
    """Block capacity in rows and payload bytes. A tile holds about two blocks."""

    rows: int = 256
    bytes: int = 8 * 1024**2

    def share(self) -> Column:
        """Return the fraction of a block's capacity that a member uses."""
        return F.greatest(F.lit(1 / self.rows), F.octet_length("payload") / self.bytes)


def _find_spanning_links(
    members: list[tuple], is_single_block: bool, test: PairMatcher
) -> Iterator[tuple[int, int]]:
    """Link each (node, block, payload) member of a tile to the first node in its connected component."""
    nodes, blocks, payloads = zip(*members, strict=True)
    block_ids = np.arange(len(nodes)) if is_single_block else np.array(blocks)
    find_matches = test(payloads)
    unvisited = np.ones(len(nodes), bool)
    for root in range(len(nodes)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and unvisited.any():
            current = frontier.pop()
            matches = find_matches(
                current, np.flatnonzero(unvisited & (block_ids != block_ids[current]))
            ).tolist()
            unvisited[matches] = False
            frontier += matches
            yield from ((nodes[neighbour], nodes[root]) for neighbour in matches)


def _search_tiles(tiles: DataFrame, test: PairMatcher) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        links = (
            link
            for (_, low, high), members in groupby(
                rows, lambda row: row[: len(_TILE_KEYS)]
            )
            for link in _find_spanning_links(
                [row[len(_TILE_KEYS) :] for row in members], low == high, test
            )
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), names=["node", "neighbour"]
            )

    num_partitions = shuffle_partitions(tiles.sparkSession)
    partitioned_df = tiles.select(*_TILE_KEYS, "node", "block", "payload").repartition(
        num_partitions, *_TILE_KEYS
    )
    return partitioned_df.sortWithinPartitions(*_TILE_KEYS, "node").mapInArrow(
        search_partition, "node BIGINT, neighbour BIGINT"
    )


def _match_against_centres(members_df: DataFrame, test: PairMatcher) -> DataFrame:
    """Add `centre`, the group's most central node, and `settled`, whether the member matches that node."""

    @F.arrow_udf("BOOLEAN")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((a.as_py(), b.as_py()) for a, b in zip(left, right, strict=True))
        return pa.array(
            [len(test(pair)(0, np.array([1]))) > 0 for pair in pairs], pa.bool_()
        )

    most_central = F.max(
        F.struct(
            "centrality", F.col("node").alias("centre"), F.col("payload").alias("model")
        )
    )
    centres_df = (
        members_df.groupBy("group")
        .agg(most_central.alias("best"))
        .select("group", "best.centre", "best.model")
    )
    joined_df = join_lookup_table(
        members_df, materialize(centres_df), ["group"], "inner", spread_by=["node"]
    )
    return joined_df.select(
        "group",
        "node",
        "payload",
        "centre",
        is_match("payload", "model").alias("settled"),
    )


def _assign_unresolved_tiles(compared_df: DataFrame, size: BlockSize) -> DataFrame:
    """Replicate each member to every tile its block needs. Unsettled members get the lowest block IDs."""

    def count_blocks(condition: Column) -> Column:
        return F.zeroifnull(F.ceil(F.sum(F.when(condition, size.share()))))

    settled = F.col("settled")
    unsettled_blocks = F.col("unsettled_blocks")
    settled_blocks = F.col("settled_blocks")
    block_counts_df = compared_df.groupBy("group").agg(
        count_blocks(~settled).alias("unsettled_blocks"),
        count_blocks(settled).alias("settled_blocks"),
    )
    node_hash = F.xxhash64("node")
    block_id = F.when(
        settled, unsettled_blocks + F.pmod(node_hash, settled_blocks)
    ).otherwise(F.pmod(node_hash, unsettled_blocks))
    paired_block_ids = F.sequence(
        F.lit(0), unsettled_blocks + F.when(settled, 0).otherwise(settled_blocks) - 1
    )
    return (
        join_lookup_table(
            compared_df,
            materialize(block_counts_df.filter(unsettled_blocks > 0)),
            ["group"],
            "inner",
            spread_by=["node"],
        )
        .select(
            "group",
            "node",
            "payload",
            block_id.alias("block"),
            F.explode(paired_block_ids).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def link_within_groups(
    members_df: DataFrame, test: PairMatcher, size: BlockSize = BlockSize()
) -> DataFrame:
    """Return (node, neighbour) links with the same connected components as all matching pairs within groups.

    `members_df` must have non-null (group, node, centrality, payload) columns and is scanned several times.
    `test` must be symmetric. Centrality and block size affect performance, not the resulting components.
    """
    group_sizes_df = members_df.groupBy("group").agg(
        F.sum(size.share()).alias("blocks")
    )
    large_groups_df = materialize(
        group_sizes_df.filter(F.col("blocks") > 2).select("group")
    )
    single_tile_cols = dict.fromkeys(("low", "high", "block"), F.lit(0).cast("bigint"))
    if large_groups_df.isEmpty():
        return _search_tiles(members_df.withColumns(single_tile_cols), test)
    flagged_df = join_lookup_table(
        members_df,
        large_groups_df.withColumn("is_large", F.lit(True)),
        ["group"],
        "left",
        spread_by=["node"],
    )
    compared_df = materialize(
        _match_against_centres(flagged_df.filter("is_large"), test)
    )
    tiles = union_all(
        [
            flagged_df.filter(F.col("is_large").isNull()).withColumns(single_tile_cols),
            _assign_unresolved_tiles(compared_df, size),
        ]
    )
    return _search_tiles(tiles, test).union(
        compared_df.filter("settled").select("node", "centre")
    )
