"""Approximate distinct counts, overlaps and quantiles using mergeable sketches of bounded size."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from logfold.functions.nulls import all_not_null
from logfold.operators.combine import union_all, union_with_label
from logfold.plans.records import (
    daily_tokens,
    sent_day,
    valid_transactions,
    valid_votes,
)
from logfold.sources.datasets import KEYED_LOGS, LINES, PURCHASES, TRANSACTIONS, VOTES
from logfold.sources.outputs import publish

# Distinct-count sketches have 2^14 slots, for a standard error below 1%.
SKETCH_BITS = 14
# KLL sketch size (k), for a rank error of about 0.04%. Quantiles are exact for fewer than k values.
QUANTILE_WIDTH = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MERGE_SHARDS = 64


def _hash_for_sketch(column: str) -> Column:
    """Hash a column so that empty strings, which are valid keys but ignored by sketches, are counted."""
    return F.xxhash64(column)


def _group_by_shard(df: DataFrame, key: Column | str) -> GroupedData:
    """Group by key and shard for a partial merge, so that no task receives a sketch from every input partition."""
    return df.withColumn("shard", F.spark_partition_id() % _MERGE_SHARDS).groupBy(
        key, "shard"
    )


def approx_distinct_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct words per day and overall.

    Stores one HyperLogLog sketch per day and derives the estimates from them. Returns one row per `period` (a
    day or `all`) with the exact number of `tokens` and the estimated `distinct_words`.
    """
    shards = _group_by_shard(daily_tokens(LINES.read(spark, data_dir)), "sent_day").agg(
        F.count("*").alias("tokens"),
        F.hll_sketch_agg(_hash_for_sketch("word"), SKETCH_BITS).alias("sketch"),
    )
    merge_aggs = (
        F.sum("tokens").alias("tokens"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        publish(shards.groupBy("sent_day").agg(*merge_aggs), output_dir)
        .withColumn(
            "period", F.explode(F.array(F.col("sent_day").cast("string"), F.lit("all")))
        )
        .groupBy("period")
        .agg(*merge_aggs)
        .select(
            "period", "tokens", F.hll_sketch_estimate("sketch").alias("distinct_words")
        )
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day active users across the vote, transaction and purchase logs.

    Users are identified by lower-cased key and are active on days with a valid vote or any keyed record. Stores
    one HyperLogLog sketch per day, and returns each `active_day` with its `daily_users` and `weekly_users`.
    """
    keyed = union_all(
        log.read(spark, data_dir) for log in (TRANSACTIONS, PURCHASES)
    ).filter(all_not_null("record_key"))
    activity = union_all(
        [
            valid_votes(VOTES.read(spark, data_dir)),
            keyed.withColumn("user_key", F.lower("record_key")),
        ]
    )
    sketch = F.hll_sketch_agg(_hash_for_sketch("user_key"), SKETCH_BITS)
    shards = _group_by_shard(activity, sent_day()).agg(sketch.alias("sketch"))
    daily_sketches = publish(
        shards.groupBy("sent_day").agg(F.hll_union_agg("sketch").alias("sketch")),
        output_dir,
    )

    daily_estimate = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("sent_day", "days_later").alias("active_day"))
        .agg(
            F.max(daily_estimate).alias("daily_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_users"),
        )
        .filter(all_not_null("daily_users"))
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key overlap between each pair of keyed logs, to predict lookup hit rates.

    Returns one row per `left_log` and `right_log`: the estimated `left_keys`, `right_keys` and `shared_keys`.
    Each log is reduced to one theta sketch, and the sketches are intersected to avoid a join.
    """
    logs = {
        log.name: log.read(spark, data_dir)
        .select("record_key")
        .filter(all_not_null("record_key"))
        for log in KEYED_LOGS
    }
    sketch = F.theta_sketch_agg(_hash_for_sketch("record_key"), SKETCH_BITS)
    shards = _group_by_shard(union_with_label("log_name", logs), "log_name").agg(
        sketch.alias("sketch")
    )

    def merge_log_sketches(name: str) -> Column:
        return F.theta_union_agg(
            F.when(F.col("log_name") == name, F.col("sketch")), SKETCH_BITS
        ).alias(name)

    overlaps = (
        F.struct(
            F.lit(left).alias("left_log"),
            F.lit(right).alias("right_log"),
            F.theta_sketch_estimate(left).alias("left_keys"),
            F.theta_sketch_estimate(right).alias("right_keys"),
            F.theta_sketch_estimate(F.theta_intersection(left, right)).alias(
                "shared_keys"
            ),
        )
        for left, right in combinations(sorted(logs), 2)
    )
    return shards.agg(*map(merge_log_sketches, logs)).select(
        F.inline(F.array(*overlaps))
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of transaction amounts per day, retries included.

    Stores one KLL sketch per day, and returns each `sent_day` with its exact number of `transactions` and
    `p50`, `p90` and `p99`. The sketch holds 64-bit integers, so every quantile is an observed amount.
    """
    sketch = F.kll_sketch_agg_bigint("amount", QUANTILE_WIDTH).alias("sketch")
    merge_agg = F.kll_merge_agg_bigint("sketch", QUANTILE_WIDTH).alias("sketch")
    shards = _group_by_shard(
        valid_transactions(TRANSACTIONS.read(spark, data_dir)), sent_day()
    ).agg(sketch)
    return publish(shards.groupBy("sent_day").agg(merge_agg), output_dir).select(
        "sent_day",
        F.kll_sketch_get_n_bigint("sketch").alias("transactions"),
        *(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
            for name, rank in QUANTILES.items()
        ),
    )
