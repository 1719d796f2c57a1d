"""Streaming join that matches each purchase with the payment that follows it."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import duration_to_micros, period_index
from logfold.functions.nulls import all_not_null
from logfold.operators.combine import union_all
from logfold.operators.joins import lookup_join, next_join
from logfold.plans.records import valid_purchases, valid_transactions
from logfold.sources.datasets import PURCHASES, TRANSACTIONS
from logfold.sources.keyed_table import KeyedTable
from logfold.streaming.micro_batch import MicroBatch
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

_EVENT_SCHEMA = "seq BIGINT, record_key STRING, sent_micros BIGINT, slot BIGINT"
_PAYMENT_SCHEMA = f"{_EVENT_SCHEMA}, amount BIGINT"
MATCH_SCHEMA = f"{_EVENT_SCHEMA}, payment_seq BIGINT, amount BIGINT"
# `seq` alone uniquely identifies a row. The other key columns keep the tables sorted by time.
_STATE_KEYS = ("slot", "record_key", "seq")


def _match_earliest_payments(
    purchases: DataFrame, payments: DataFrame, within: timedelta
) -> DataFrame:
    """Add the `payment_seq` and `amount` of each purchase's earliest payment in the `within` window, or nulls.

    Uses an as-of join to avoid a many-to-many join between bursts of purchases and payments.
    """
    joined_df = next_join(
        purchases,
        payments,
        ["record_key"],
        "payment",
        order=["sent_micros"],
        ties=["seq"],
    )
    payment = F.when(
        F.col("payment.sent_micros") - F.col("sent_micros")
        < duration_to_micros(within),
        F.col("payment"),
    )
    return joined_df.select(
        *purchases.columns,
        payment["seq"].alias("payment_seq"),
        payment["amount"].alias("amount"),
    )


def _lookup_adjacent_buckets(
    batch: MicroBatch, table: KeyedTable, events_df: DataFrame, offset: int
) -> DataFrame:
    """Look up the stored rows with an event's key in its time bucket, or in the one `offset` buckets away."""
    bucket = F.explode(F.array("slot", F.col("slot") + offset)).alias("slot")
    keys = batch.cache(events_df.select(bucket, "record_key").distinct())
    return table.current(
        lookup_join(
            table.versions_near(keys, keys.columns), keys, keys.columns, "left_semi"
        )
    )


def run_payment_matching(
    spark: SparkSession,
    purchases: Source,
    transactions: Source,
    output: str,
    checkpoint: str,
    within: timedelta = timedelta(minutes=10),
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table that matches every purchase with the buyer's first transaction less than `within` later.

    A purchase is written immediately, even if unpaid, and updated when a better match arrives, however
    late. Event time is split into buckets of length `within`, so a batch needs only the stored rows in
    its own and adjacent buckets. A late row adds just its two buckets, not the time range in between.
    """
    payments_df = valid_transactions(
        open_log(spark, transactions, TRANSACTIONS.schema, options)
    )
    purchases_df = valid_purchases(
        open_log(spark, purchases, PURCHASES.schema, options)
    )
    events_df = union_all(
        [purchases_df, payments_df.withColumnRenamed("account", "record_key")]
    ).select(
        "seq",
        "record_key",
        F.unix_micros("sent_at").alias("sent_micros"),
        period_index(F.col("sent_at"), within).alias("slot"),
        "amount",
    )

    def process_batch(batch: MicroBatch) -> None:
        matches = batch.table(output, _STATE_KEYS, MATCH_SCHEMA)
        payments = batch.table(batch.state("payments"), _STATE_KEYS, _PAYMENT_SCHEMA)
        batch_df = batch.cache(batch.rows)

        # New payments can affect the stored purchases just before them. Match those and the new purchases
        # against all payments just after them, stored or new.
        new_payments = batch_df.filter(all_not_null("amount"))
        new_purchases = batch_df.filter(F.col("amount").isNull()).withColumn(
            "is_new", F.lit(True)
        )
        affected_df = _lookup_adjacent_buckets(
            batch, matches, new_payments, -1
        ).withColumnRenamed("payment_seq", "stored_seq")
        pending_df = batch.cache(union_all([new_purchases, affected_df]).drop("amount"))
        candidates_df = batch.cache(
            union_all(
                [new_payments, _lookup_adjacent_buckets(batch, payments, pending_df, 1)]
            )
        )

        matched_df = _match_earliest_payments(pending_df, candidates_df, within)
        changes_df = matched_df.filter(
            F.col("is_new") | ~F.col("payment_seq").eqNullSafe(F.col("stored_seq"))
        )
        batch.upsert(changes_df.drop("is_new", "stored_seq"), matches)
        batch.upsert(new_payments, payments)

    return run_batches(events_df, process_batch, checkpoint, options)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read each purchase written by `run_payment_matching` with its currently matched payment."""
    return (
        KeyedTable(spark, output, _STATE_KEYS, MATCH_SCHEMA)
        .read()
        .select("seq", "record_key", "payment_seq", "amount")
    )


def purchase_payment_match_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the purchase and transaction logs through `run_payment_matching`, with restarts.

    Returns every purchase's `seq` and `record_key` with the `payment_seq` and `amount` of its payment, both
    null while it is unpaid. Retries count as payments, and one payment may match several purchases.
    """
    paths = replay_folders(
        spark, work_dir, "purchases", "transactions", "matches", "checkpoint"
    )
    purchases, transactions, output, _ = paths
    logs = {
        purchases: PURCHASES.read(spark, data_dir),
        transactions: TRANSACTIONS.read(spark, data_dir),
    }
    replay(logs, partial(run_payment_matching, spark, *paths))
    return read_matches(spark, output)
