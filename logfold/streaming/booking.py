"""The first stage of every balance application: quarantine malformed rows and deduplicate retries, however late."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logfold.operators.deliveries import (
    get_all_deliveries,
    get_new_deliveries,
    with_delivery_counts,
)
from logfold.plans.records import rejected_rows, typed_transactions, valid_rows
from logfold.sources.datasets import TRANSACTIONS
from logfold.sources.outputs import read_log
from logfold.streaming.micro_batch import MicroBatch
from logfold.streaming.relay import QueryChain
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

BOOKED_SCHEMA = (
    "seq BIGINT, account STRING, amount BIGINT, time TIMESTAMP, sent_at TIMESTAMP"
)


def _run_booking(
    log: DataFrame,
    write_batch: Callable[[MicroBatch, DataFrame], None],
    quarantine: str,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    def process_batch(batch: MicroBatch) -> None:
        delivery_counts = batch.stored_rows()
        batch.append(rejected_rows(get_all_deliveries(delivery_counts)), quarantine)
        write_batch(
            batch, valid_rows(get_new_deliveries(delivery_counts, ["record_id"]))
        )

    stream = with_delivery_counts(typed_transactions(log), ["record_id"], counted=log)
    return run_batches(stream, process_batch, checkpoint, options)


def start_booking(
    spark: SparkSession,
    source: Source,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions,
) -> QueryChain:
    """Validate and deduplicate transactions for an application's downstream query, under the application's checkpoint.

    Duplicates are resolved per micro-batch, so stateful processing of the result must run in a second query.
    """
    log = open_log(spark, source, TRANSACTIONS.schema, options)
    schema = StructType(
        [log.schema["seq"], *StructType.fromDDL(BOOKED_SCHEMA).fields[1:]]
    )
    chain = QueryChain(spark, f"{checkpoint}/booked", schema)
    chain.writers.append(
        _run_booking(log, chain.append, quarantine, f"{checkpoint}/booking", options)
    )
    return chain


def run_booking(
    spark: SparkSession,
    source: Source,
    output: str,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each valid, parsed transaction exactly once to a log that other streams can read.

    Malformed rows go to `quarantine` with their raw value and a rejection reason. Deduplication is by record
    id and keeps the delivery with the lowest seq in the first batch that contains that id.
    """
    log = open_log(spark, source, TRANSACTIONS.schema, options)
    return _run_booking(
        log, lambda batch, df: batch.append(df, output), quarantine, checkpoint, options
    )


def book_transactions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_booking`, with restarts.

    Returns the valid, deduplicated transactions: `seq`, `account`, `amount`, the payload `time` and `sent_at`.
    """
    paths = replay_folders(
        spark, work_dir, "transactions", "booked", "quarantine", "checkpoint"
    )
    source, output, quarantine, checkpoint = paths
    application = partial(run_booking, spark, source, output, quarantine, checkpoint)
    replay({source: TRANSACTIONS.read(spark, data_dir)}, application)
    return read_log(spark, output, BOOKED_SCHEMA)
