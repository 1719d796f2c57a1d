"""Kafka sources and sinks, with a file-based alternative for deployments without a broker."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.sources.datasets import BROKER_RECORDS
from logfold.sources.outputs import append_batch
from logfold.streaming.runner import AVAILABLE_NOW, StreamOptions, open_log

KAFKA_RECORD_SCHEMA = "key BINARY, value BINARY"
# The extra columns order a key's records within a batch: by revision, then by the input record that produced each.
PRODUCED_RECORD_SCHEMA = f"{KAFKA_RECORD_SCHEMA}, revision BIGINT, log_time TIMESTAMP, partition_id BIGINT, log_offset BIGINT"

# The header in which producers store the record id, as a decimal string.
RECORD_ID_HEADER = "record_id"


def from_connector(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the broker record schema. If the id header repeats, use the last one."""
    id_headers = F.filter("headers", lambda header: header["key"] == RECORD_ID_HEADER)
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("logged_at"),
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
        F.try_element_at(id_headers, F.lit(-1))["value"]
        .cast("string")
        .try_cast("bigint")
        .alias("record_id"),
    )


def to_connector(records: DataFrame) -> DataFrame:
    """Prepare records for Spark's Kafka sink. A key's records stay ordered only if one task sends them sequentially."""
    sort_columns = [
        column for column in records.columns if column not in ("key", "value")
    ]
    return (
        records.repartition("key").sortWithinPartitions(*sort_columns)
        if sort_columns
        else records
    ).select("key", "value")


@dataclass(frozen=True)
class KafkaBroker:
    """Reads and writes topics through Spark's Kafka connector, whose package must be on the classpath.

    The sink is at-least-once: a batch replayed after a failure is sent again, with the same records.
    `settings`, such as `kafka.security.protocol`, are passed to both the source and the sink.
    """

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, topic: str, options: StreamOptions = AVAILABLE_NOW
    ) -> dict[str, str]:
        defaults = {
            "startingOffsets": "earliest",
            "kafka.isolation.level": "read_committed",
            "includeHeaders": "true",
        }
        if options.max_records_per_batch:
            defaults["maxOffsetsPerTrigger"] = str(options.max_records_per_batch)
        return {
            **defaults,
            **self.settings,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
        }

    def sink_options(self, topic: str) -> dict[str, str]:
        defaults = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return {
            **defaults,
            **self.settings,
            "kafka.bootstrap.servers": self.servers,
            "topic": topic,
        }

    def subscribe(
        self, spark: SparkSession, topic: str, options: StreamOptions
    ) -> DataFrame:
        """Read a topic as a stream of broker records, starting from the earliest offsets on the first run."""
        return from_connector(
            spark.readStream.format("kafka")
            .options(**self.source_options(topic, options))
            .load()
        )

    def send(self, records: DataFrame, topic: str, batch_id: int) -> None:
        """Publish one batch of records with some or all of the columns of `PRODUCED_RECORD_SCHEMA`."""
        to_connector(records).write.format("kafka").options(
            **self.sink_options(topic)
        ).save()


@dataclass(frozen=True)
class FolderBroker:
    """Reads input topics from broker record files arriving in `inbox` and writes output topics as logs under `outbox`.

    `settings` are passed to the Parquet reader and writer.
    """

    inbox: str
    outbox: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, topic: str, options: StreamOptions
    ) -> DataFrame:
        return open_log(
            spark, self.inbox, BROKER_RECORDS.schema, options, self.settings
        ).filter(F.col("topic") == topic)

    def send(self, records: DataFrame, topic: str, batch_id: int) -> None:
        append_batch(records, f"{self.outbox}/{topic}", batch_id, **self.settings)


Broker = KafkaBroker | FolderBroker


def broker_at(address: str) -> Broker:
    """Return a `KafkaBroker` for `HOST:PORT`, or a `FolderBroker` on `in` and `out` under an address with a slash."""
    return (
        FolderBroker(f"{address}/in", f"{address}/out")
        if "/" in address
        else KafkaBroker(address)
    )
