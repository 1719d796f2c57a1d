"""Ingest records into typed logs from a multi-topic binary stream and from JSON Lines files."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import JSON_TIMESTAMP_OPTIONS
from logfold.operators.combine import union_with_label
from logfold.operators.deliveries import get_new_deliveries, with_delivery_counts
from logfold.plans.archive import (
    RECORD_ID_COLUMNS,
    decoded_columns,
    is_decodable,
    topic_folder,
)
from logfold.plans.records import sent_day
from logfold.sources.datasets import ARCHIVE, LOG_SCHEMA, PURCHASES
from logfold.sources.folders import StagedWrite
from logfold.sources.outputs import read_log
from logfold.streaming.micro_batch import MicroBatch
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    file_reader,
    open_log,
    run_appends,
    run_batches,
)

ROUTED_SCHEMA = "topic STRING, partition_id BIGINT, log_offset BIGINT, logged_at TIMESTAMP, record_key STRING, record_value STRING"
DAILY_LOG_SCHEMA = f"{LOG_SCHEMA}, sent_day DATE"


def run_router(
    spark: SparkSession,
    source: Source,
    output: str,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate and decode a multi-topic stream of binary records, appending each to `<output>/log=<topic>`.

    Records that are not valid UTF-8 go to `quarantine` with their raw bytes.
    """

    def process_batch(batch: MicroBatch) -> None:
        records = get_new_deliveries(
            batch.stored_rows(), RECORD_ID_COLUMNS, order="logged_at"
        )
        decoded = records.filter(is_decodable()).select(
            *RECORD_ID_COLUMNS, "logged_at", *decoded_columns()
        )
        batch.append(
            decoded.withColumn("log", topic_folder()), output, fan_out_by="log"
        )
        batch.append(records.filter(~is_decodable()), quarantine)

    counted_deliveries = with_delivery_counts(
        open_log(spark, source, ARCHIVE.schema, options), RECORD_ID_COLUMNS
    )
    return run_batches(counted_deliveries, process_batch, checkpoint, options)


def route_archive_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the archive through `run_router`, with restarts.

    Returns every distinct record's `topic`, `partition_id`, `log_offset` and `logged_at`, and its `status`:
    `routed`, with `record_key` and `record_value` as text, or `quarantined`, with both null.
    """
    paths = replay_folders(
        spark, work_dir, "archive", "logs", "quarantine", "checkpoint"
    )
    source, output, quarantine, checkpoint = paths
    application = partial(run_router, spark, source, output, quarantine, checkpoint)
    replay(
        {source: ARCHIVE.read(spark, data_dir)},
        application,
        position=F.unix_micros("logged_at"),
    )
    records_by_status = {
        "routed": read_log(spark, output, ROUTED_SCHEMA),
        "quarantined": read_log(spark, quarantine, ARCHIVE.schema),
    }
    return union_with_label("status", records_by_status).select(
        *RECORD_ID_COLUMNS, "logged_at", "status", "record_key", "record_value"
    )


def export_json_lines(log: DataFrame, folder: str) -> None:
    """Append a log's records to `folder` as JSON Lines, partitioned by UTC day."""
    by_day = log.select("*", sent_day()).hint("rebalance", "sent_day")
    by_day.write.mode("append").partitionBy("sent_day").options(
        **JSON_TIMESTAMP_OPTIONS
    ).json(folder)


def run_json_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append records from new JSON Lines files in the daily partitions to a typed log.

    A malformed line fails the query, since skipping it would silently lose a record.
    """
    reader = file_reader(spark, DAILY_LOG_SCHEMA, options).options(
        mode="FAILFAST", **JSON_TIMESTAMP_OPTIONS
    )
    return run_appends(reader.json(folder), output, checkpoint, options)


def json_file_log_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Round-trip the purchase log through JSON Lines files and `run_json_ingest`, with a restart midway.

    The log is exported once, and its daily partitions are ingested in two halves. Returns the typed log:
    every row's `seq`, `record_key`, `record_value` and `sent_at` unchanged, and the `sent_day` partition column.
    """
    folder, output, checkpoint = replay_folders(
        spark, work_dir, "json", "log", "checkpoint"
    )
    staged_export = StagedWrite(
        spark, folder, partial(export_json_lines, PURCHASES.read(spark, data_dir))
    )
    partitions = staged_export.partitions()
    midpoint = math.ceil(len(partitions) / 2)
    for new_partitions in (partitions[:midpoint], partitions[midpoint:]):
        for partition in new_partitions:
            staged_export.commit(f"{folder}/{partition}", partition)
        run_json_ingest(spark, folder, output, checkpoint)
    return read_log(spark, output, DAILY_LOG_SCHEMA)
