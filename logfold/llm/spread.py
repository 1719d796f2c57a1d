"""Skew-resistant lookup joins, running totals and sampling for inputs with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.operators.graph import connected_components
from logfold.operators.joins import lookup_join
from logfold.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    BUCKETS_PER_PARTITION,
    SAMPLES_PER_BUCKET,
)
from logfold.session import materialize, session_settings, shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.logfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024**2

_ESTIMATED_FIELD_BYTES = 16
_RANDOM_BITS = 53


def draw(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns and the seed to a uniform value in [0, 1) that is deterministic across retries and reruns."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns), 64 - _RANDOM_BITS
    ) / float(2**_RANDOM_BITS)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `df` to a materialized lookup table that has a flat schema and few rows per key.

    The table's size is estimated first. Up to `spark.logfold.broadcastBytes` it is broadcast, which avoids
    shuffling `df`. Otherwise both sides are shuffled, with hot keys salted by `spread_by`.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    byte_lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(
        byte_lengths,
        F.lit(_ESTIMATED_FIELD_BYTES * len(lookup_df.columns)).cast("bigint"),
    )
    if lookup_df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return lookup_join(df, lookup_df, join_keys, how, spread_by)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Run `connected_components` with a hot-key threshold scaled to the number of edges.

    A high-degree node is salted once it fills a fixed fraction of a partition, even in a small graph.
    """
    spark = edges.sparkSession
    materialized_df = materialize(edges)
    hot_key_rows = max(
        materialized_df.count() // (BUCKETS_PER_PARTITION * shuffle_partitions(spark)),
        SAMPLES_PER_BUCKET,
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
        return connected_components(materialized_df)


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, value: Column, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows with the same non-null key.

    The first column of `order_by` must come from `draw`. It splits each key into equal-width buckets, as many
    as there are shuffle partitions, and each bucket is offset by the total of the preceding buckets. The input
    is read twice and shuffled once.
    """
    bucketed_df = df.withColumn(
        "_slice", F.floor(F.col(order_by[0]) * shuffle_partitions(df.sparkSession))
    )
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(key, "_slice")
        .agg(F.sum(value).alias("_opening"))
        .withColumn("_opening", F.zeroifnull(F.sum("_opening").over(preceding_buckets)))
    )
    preceding_rows = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col("_opening") + F.zeroifnull(F.sum(value).over(preceding_rows))
    return bucketed_df.join(offsets_df, [key, "_slice"]).select(
        *df.columns, prefix_sum.alias(output_col)
    )
