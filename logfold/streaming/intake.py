"""The ingestion stage of every application that reads raw broker records: deduplicate, order and decode them.

A broker orders records only within a partition, by offset, and their timestamps may come from the producer's clock.
A record's *log time* is therefore the maximum timestamp in its partition up to its own offset. Ordering by log time,
topic, partition and offset merges the partitions while preserving offset order within each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.deliveries import get_new_deliveries, with_delivery_counts
from logfold.operators.ordered import running_max, with_running_aggregates
from logfold.plans.archive import (
    PARTITION_KEYS,
    RECORD_ID_COLUMNS,
    decoded_columns,
    is_decodable,
)
from logfold.streaming.micro_batch import MicroBatch
from logfold.streaming.relay import QueryChain
from logfold.streaming.runner import StreamOptions, run_batches

_PARTITION_TIME_SCHEMA = "topic STRING, partition_id BIGINT, log_time TIMESTAMP"
_DECODED_SCHEMA = (
    "seq STRUCT<log_time: TIMESTAMP, topic: STRING, partition_id: BIGINT, log_offset: BIGINT>, "
    "record_key STRING, record_value STRING, sent_at TIMESTAMP, record_id BIGINT"
)


def with_log_time(
    records: DataFrame, partition_times: DataFrame | None = None
) -> DataFrame:
    """Add `log_time`, the running maximum timestamp per partition, initialized from `partition_times`."""
    return with_running_aggregates(
        records,
        PARTITION_KEYS,
        ["log_offset"],
        {"log_time": running_max(F.col("logged_at"))},
        opening=partition_times,
    )


class RecordIngestor(QueryChain):
    """Ingests a stream of broker records into a log ordered by `seq`. Each partition must arrive in offset order.

    Redelivered records are dropped, however late they arrive. Records that are not valid UTF-8 go to `quarantine`
    with their raw bytes.
    """

    def __init__(self, records: DataFrame, quarantine: str, checkpoint: str) -> None:
        super().__init__(records.sparkSession, f"{checkpoint}/decoded", _DECODED_SCHEMA)
        self._records = records
        self._quarantine = quarantine
        self._checkpoint = f"{checkpoint}/fetching"

    def fetch(self, options: StreamOptions) -> StreamingQuery:
        """Ingest the available records, and keep running if a trigger interval is set."""
        delivery_counts = with_delivery_counts(self._records, RECORD_ID_COLUMNS)
        return run_batches(delivery_counts, self._handle, self._checkpoint, options)

    def start(self, options: StreamOptions) -> None:
        """Run `fetch` and register it as the application's first query."""
        self.writers.append(self.fetch(options))

    def _handle(self, batch: MicroBatch) -> None:
        records = batch.cache(
            get_new_deliveries(
                batch.stored_rows(), RECORD_ID_COLUMNS, order="logged_at"
            )
        )
        partition_times = batch.previous(batch.state("clocks"), _PARTITION_TIME_SCHEMA)
        timestamps = partition_times.union(records.select(*PARTITION_KEYS, "logged_at"))
        seq = F.struct("log_time", *RECORD_ID_COLUMNS).alias("seq")
        sent_at = F.col("logged_at").alias("sent_at")
        decodable_records = with_log_time(records, partition_times).filter(
            is_decodable()
        )
        self.append(
            batch,
            decodable_records.select(seq, *decoded_columns(), sent_at, "record_id"),
        )
        batch.append(records.filter(~is_decodable()), self._quarantine)
        batch.replace(
            timestamps.groupBy(*PARTITION_KEYS).agg(
                F.max("log_time").alias("log_time")
            ),
            batch.state("clocks"),
        )
