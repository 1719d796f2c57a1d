"""Deduplication and metrics for records that a producer delivered more than once.

A *retry* is a row whose record id also appears on a row with a lower seq. The id is the only
deduplication key: identical payments with different or null ids are not duplicates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.instants import duration_to_micros, micros_between
from logfold.functions.nulls import all_not_null
from logfold.operators.deliveries import deduplicate_deliveries
from logfold.operators.joins import lookup_join
from logfold.operators.ordered import running_max, with_running_aggregates
from logfold.plans.balances import aggregate_balances
from logfold.plans.records import booked, typed_transactions, valid_rows
from logfold.session import materialize
from logfold.sources.datasets import TRANSACTIONS

# Candidate deduplication windows (how long a consumer retains record ids), in ascending order.
DELAY_THRESHOLDS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}


def dedupe_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the transaction log deduplicated by record id, regardless of how late a retry arrived.

    Returns the retained rows unchanged, each with the number of `deliveries` of its record id. Payloads
    are neither compared nor validated.
    """
    return TRANSACTIONS.publish(
        deduplicate_deliveries(TRANSACTIONS.read(spark, data_dir), ["record_id"]),
        output_dir,
    )


def retry_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the balance error per account for a consumer that does not deduplicate retries.

    Returns one row per `account` with valid `retries`: the `naive_balance` that includes them, the
    deduplicated `balance`, and the `excess` (`naive_balance - balance`).
    """
    parsed = materialize(
        typed_transactions(TRANSACTIONS.read(spark, data_dir)).drop("record_value")
    )
    naive = aggregate_balances(valid_rows(parsed)).withColumnsRenamed(
        {"count": "naive_count", "balance": "naive_balance"}
    )
    joined = naive.join(
        aggregate_balances(booked(parsed)).drop("time"), "account", "left"
    ).fillna(0, ["count", "balance"])
    retries = F.col("naive_count") - F.col("count")
    excess = F.col("naive_balance") - F.col("balance")
    overcounted = joined.filter(retries > 0)
    return overcounted.select(
        "account",
        retries.alias("retries"),
        "naive_balance",
        "balance",
        excess.alias("excess"),
    )


def compute_retry_delays(log: DataFrame) -> DataFrame:
    """Compute each retry's `delay` in microseconds and whether its key or value `conflicts` with the first delivery.

    A retry has the same `sent_at` as the original, so arrival time is approximated by the running maximum
    of `sent_at`, which is also what a watermark is based on.
    """
    key = F.col("record_key")
    value = F.col("record_value")
    content_hash = F.xxhash64(key.isNull(), key, value.isNull(), value).alias("content")
    hashed = log.select("record_id", "seq", "sent_at", content_hash)
    with_arrival_time = with_running_aggregates(
        hashed, [], ["seq"], {"clock": running_max(F.col("sent_at"))}
    )
    arrivals = materialize(
        with_arrival_time.filter(all_not_null("record_id")).drop("sent_at")
    )

    retried_records = deduplicate_deliveries(arrivals, ["record_id"]).filter(
        F.col("deliveries") > 1
    )
    first_deliveries = retried_records.select(
        "record_id", F.struct("seq", "clock", "content").alias("first")
    )
    retries = lookup_join(arrivals, first_deliveries, ["record_id"]).filter(
        F.col("seq") > F.col("first.seq")
    )
    return retries.select(
        micros_between(F.col("first.clock"), F.col("clock")).alias("delay"),
        (F.col("content") != F.col("first.content")).alias("conflicts"),
    )


def retry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of retry delays, to help size consumers' deduplication windows.

    Each retry is bucketed by the smallest of `DELAY_THRESHOLDS` that covers its delay, or as `longer`. Returns
    one row per non-empty bucket (`horizon`): its `retries`, how many are `conflicting` because their key or
    value differs from the first delivery, and the cumulative fraction of all retries (`caught_share`).
    """
    buckets = (
        F.when(F.col("delay") <= duration_to_micros(limit), name)
        for name, limit in DELAY_THRESHOLDS.items()
    )
    cumulative_share = F.sum("retries").over(Window.orderBy("longest")) / F.sum(
        "retries"
    ).over(Window.partitionBy())
    return (
        compute_retry_delays(TRANSACTIONS.read(spark, data_dir))
        .groupBy(F.coalesce(*buckets, F.lit("longer")).alias("horizon"))
        .agg(
            F.count("*").alias("retries"),
            F.count_if("conflicts").alias("conflicting"),
            F.max("delay").alias("longest"),
        )
        .withColumn("caught_share", cumulative_share)
        .drop("longest")
    )
