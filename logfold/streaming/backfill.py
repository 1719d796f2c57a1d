"""Purchase counts per user: a batch backfill followed by incremental streaming updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import timestamp_literal
from logfold.plans.records import valid_purchases
from logfold.sources.datasets import PURCHASES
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

PURCHASE_COUNT_SCHEMA = "record_key STRING, backfilled BIGINT, count BIGINT"

# Streaming batch IDs start at 0, so the backfill uses the preceding ID.
_BACKFILL_BATCH = -1


def purchase_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the purchase count table, which the backfill initializes and the stream updates."""
    return KeyedTable(spark, path, ["record_key"], PURCHASE_COUNT_SCHEMA)


def backfill_purchase_counts(history_df: DataFrame, output: str) -> None:
    """Initialize the table with historical purchase counts."""
    table = purchase_count_table(history_df.sparkSession, output)
    counts = valid_purchases(history_df).groupBy("record_key").count()
    table.upsert(counts.withColumn("backfilled", F.col("count")), _BACKFILL_BATCH)


def run_purchase_counts(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the backfilled counts from a stream of later purchases.

    The state store counts only streamed purchases, so the backfilled count is added to each updated row.
    """

    def process_batch(batch: MicroBatch) -> None:
        table = batch.table(output, ["record_key"], PURCHASE_COUNT_SCHEMA)
        stream_counts = batch.stored_rows()
        joined_df = stream_counts.join(
            table.lookup(stream_counts).drop("count"), "record_key", "left"
        ).fillna(0, "backfilled")
        batch.upsert(
            joined_df.withColumn("count", F.col("backfilled") + F.col("count")), table
        )

    purchases = valid_purchases(open_log(spark, source, PURCHASES.schema, options))
    return run_batches(
        purchases.groupBy("record_key").count(), process_batch, checkpoint, options
    )


def backfill_then_stream_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    handover: str = "2024-03-18T00:00:00Z",
) -> DataFrame:
    """Backfill purchases sent before the `handover` cutoff, then replay the rest through `run_purchase_counts`.

    Returns the stored totals: each buyer's `record_key`, the `backfilled` count and the overall `count`.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "purchases", "counts", "checkpoint"
    )
    purchases = PURCHASES.read(spark, data_dir)
    is_historical = F.col("sent_at") < timestamp_literal(handover)
    backfill_purchase_counts(purchases.filter(is_historical), output)
    replay(
        {source: purchases.filter(~is_historical)},
        partial(run_purchase_counts, spark, source, output, checkpoint),
    )
    return purchase_count_table(spark, output).read()
