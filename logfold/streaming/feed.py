"""A synthetic transaction stream for load testing the balance applications at a configurable rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.plans.synthetic import LOAD_TEST_ACCOUNTS, transactions_from_ticks
from logfold.streaming.runner import AVAILABLE_NOW, StreamOptions, run_appends


def run_transaction_feed(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    rows_per_batch: int = 1000,
    seed: int = 0,
    accounts: Sequence[str] = LOAD_TEST_ACCOUNTS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append `rows_per_batch` transactions to a log at each trigger interval, or once if no interval is set.

    Each record has the current timestamp and uses its seq as the record id. The sequence resumes after a restart.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
    )
    ticks = rate_stream.select(
        F.col("value").alias("seq"), F.current_timestamp().alias("sent_at")
    )
    records = transactions_from_ticks(ticks, seed, accounts).withColumn(
        "record_id", F.col("seq")
    )
    return run_appends(records, output, checkpoint, options)
