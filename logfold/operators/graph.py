"""Connected components and weighted PageRank for graphs with high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.joins import lookup_join
from logfold.operators.skew import find_hot_keys
from logfold.session import cached, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each node's `root`, the minimum node in its component, given undirected (node, neighbour) edges.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), until the graph is a star forest. The
    edge count never increases, and the number of steps is logarithmic in the path length.
    """
    edges = _canonical_edges(raw_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select("node", F.col("neighbour").alias("root"))


def _canonical_edges(raw_edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger endpoint to its smaller one, dropping duplicates and self-loops."""
    endpoints = ("node", "neighbour")
    edges = raw_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    return materialize(edges.filter(F.col("node") != F.col("neighbour")).distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup_join(edges, next_hops, ["neighbour"], "left", spread_by=["node"])
    return _canonical_edges(
        joined.select("node", F.coalesce("least", "neighbour").alias("neighbour"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges), ["node"], spread_by=["neighbour"]
    )
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _canonical_edges(
        joined.select(source_node.alias("node"), F.col("least").alias("neighbour"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def _weighted_edges(raw_edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with its occurrence count in either direction as `weight`."""
    endpoints = ("node", "neighbour")
    weights = materialize(
        raw_edges.filter(F.col("node") != F.col("neighbour"))
        .groupBy(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
        )
        .agg(F.count("*").alias("weight"))
    )
    return weights.union(weights.select("neighbour", "node", "weight"))


def weighted_rank(
    raw_edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as (node, score) over undirected (node, neighbour) edges; duplicate edges add weight.

    Scores start at 1 and keep a mean of 1. Self-loops are ignored. The edges are partitioned
    once, with high-degree nodes salted across tasks, so each iteration shuffles only scores.
    """
    edges = _weighted_edges(raw_edges)
    join_keys = ["node"]
    strength = F.sum("weight").alias("strength")
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    nodes = edges.groupBy("node").agg(strength, F.lit(1.0).alias("score"))

    hot_keys = find_hot_keys(edges, ["node"], ["neighbour"])
    if hot_keys:
        edges = edges.withColumn("salt", hot_keys.salt(["neighbour"]))
        join_keys = ["node", "salt"]
    with cached(
        edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned_edges:
        for remaining in reversed(range(iterations)):
            source_nodes = (
                nodes.withColumn("salt", F.explode(hot_keys.all_salts()))
                if hot_keys
                else nodes
            )
            nodes = (
                partitioned_edges.join(source_nodes, join_keys)
                .groupBy(F.col("neighbour").alias("node"))
                .agg((1 - damping + damping * incoming_score).alias("score"), strength)
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                nodes = materialize(nodes)
    return nodes.select("node", "score")
