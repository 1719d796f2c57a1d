"""Transaction totals over event-time windows on `sent_at`. Retries are included because they count as traffic.

Neither job sets a watermark by default: it would drop late rows, and which rows are dropped would depend on
the micro-batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import duration_to_micros, micros_between, period_start
from logfold.operators.combine import union_and_sum
from logfold.operators.ordered import running_max, with_running_aggregates
from logfold.plans.balances import sum_amount_where
from logfold.plans.records import valid_transactions
from logfold.sources.datasets import TRANSACTIONS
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

HOUR = timedelta(hours=1)

VELOCITY_KEYS = ("account", "window_start")
VELOCITY_SCHEMA = (
    "account STRING, window_start TIMESTAMP, transactions BIGINT, total BIGINT"
)
HOURLY_SCHEMA = "hour_start TIMESTAMP, transactions BIGINT, total BIGINT, late_transactions BIGINT, late_total BIGINT"


def run_velocity_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    threshold: int = 5,
    window: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    max_lateness: timedelta | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Alert on accounts with at least `threshold` transactions in a sliding window, updating as more arrive.

    `output` is a changelog keyed by account and window. By default there is no watermark, so every window
    stays in the state store. With `max_lateness`, older windows are evicted and their late rows are dropped.
    """
    sliding_window = F.window(
        "sent_at",
        f"{duration_to_micros(window)} microseconds",
        f"{duration_to_micros(slide)} microseconds",
    )
    transactions = valid_transactions(
        open_log(spark, source, TRANSACTIONS.schema, options)
    )
    if max_lateness is not None:
        transactions = transactions.withWatermark(
            "sent_at", f"{duration_to_micros(max_lateness)} microseconds"
        )
    alerts = (
        transactions.groupBy("account", sliding_window)
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("total"))
        .filter(F.col("transactions") >= threshold)
        .select(
            "account",
            F.col("window.start").alias("window_start"),
            "transactions",
            "total",
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.publish_changes(batch.rows, output, VELOCITY_KEYS)

    return run_batches(alerts, process_batch, checkpoint, options)


def read_velocity_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest revision of each alert published by `run_velocity_alerts`."""
    return KeyedTable(spark, output, VELOCITY_KEYS, VELOCITY_SCHEMA).read()


def transaction_velocity_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_velocity_alerts`, with restarts.

    Returns each alert's latest revision: `account`, `window_start`, the number of `transactions` and their `total`.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "transactions", "alerts", "checkpoint"
    )
    application = partial(run_velocity_alerts, spark, source, output, checkpoint)
    replay({source: TRANSACTIONS.read(spark, data_dir)}, application)
    return read_velocity_alerts(spark, output)


def run_hourly_totals(
    spark: SparkSession,
    source: Source,
    output: str,
    late_output: str,
    checkpoint: str,
    grace: timedelta = timedelta(minutes=10),
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish hourly totals, and append late transactions to a side output.

    Stream time (the `clock` column) is the running maximum of `sent_at` in log order. An hourly window
    closes once stream time is `grace` past its end. The log must arrive in order.
    """
    is_late = micros_between(F.col("hour_start"), F.col("clock")) >= duration_to_micros(
        HOUR + grace
    )
    aggregates = (
        F.count_if(~is_late).alias("transactions"),
        sum_amount_where(~is_late).alias("total"),
        F.count_if(is_late).alias("late_transactions"),
        sum_amount_where(is_late).alias("late_total"),
    )

    def process_batch(batch: MicroBatch) -> None:
        hourly_table = batch.table(output, ["hour_start"], HOURLY_SCHEMA)
        previous_stream_time = batch.previous(batch.state("clock"), "clock TIMESTAMP")
        with_stream_time = with_running_aggregates(
            batch.cache(batch.rows),
            [],
            ["seq"],
            {"clock": running_max(F.col("sent_at"))},
            opening=previous_stream_time,
        )
        with_stream_time = batch.cache(
            with_stream_time.withColumn(
                "hour_start", period_start(F.col("sent_at"), HOUR)
            )
        )
        batch_totals = batch.cache(
            with_stream_time.groupBy("hour_start").agg(*aggregates)
        )
        batch.upsert(
            union_and_sum(
                [batch_totals, hourly_table.lookup(batch_totals)], "hour_start"
            ),
            hourly_table,
        )
        batch.append(with_stream_time.filter(is_late), late_output)
        batch.replace(
            previous_stream_time.union(with_stream_time.select("clock")).agg(
                F.max("clock").alias("clock")
            ),
            batch.state("clock"),
        )

    transactions = valid_transactions(
        open_log(spark, source, TRANSACTIONS.schema, options)
    )
    return run_batches(transactions, process_batch, checkpoint, options)


def read_hourly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest totals that `run_hourly_totals` published for each hour."""
    return KeyedTable(spark, output, ["hour_start"], HOURLY_SCHEMA).read()


def hourly_totals_with_grace_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_hourly_totals`, with restarts.

    Returns each `hour_start`, including open windows, with the on-time `transactions` and their `total`,
    and the `late_transactions` and their `late_total`.
    """
    paths = replay_folders(
        spark, work_dir, "transactions", "hours", "late", "checkpoint"
    )
    source, output, late_output, checkpoint = paths
    application = partial(
        run_hourly_totals, spark, source, output, late_output, checkpoint
    )
    replay({source: TRANSACTIONS.read(spark, data_dir)}, application)
    return read_hourly_totals(spark, output)
