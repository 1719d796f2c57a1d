"""Run the four applications with message-broker topics as their sources and sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import timestamp_literal
from logfold.functions.payloads import decode_count, encode_count
from logfold.operators.combine import union_with_label
from logfold.plans.archive import APP_TOPICS, APPS, validate_apps, get_input_topics
from logfold.session import materialize, run_concurrently
from logfold.sources.datasets import ARCHIVE, BROKER_RECORDS
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import read_log
from logfold.streaming.balances import run_balance_history, run_balances
from logfold.streaming.broker import (
    PRODUCED_RECORD_SCHEMA,
    KAFKA_RECORD_SCHEMA,
    Broker,
    FolderBroker,
)
from logfold.streaming.colors import run_color_history, run_favorite_color
from logfold.streaming.enrichment import enrich_streams
from logfold.streaming.intake import RecordIngestor, with_log_time
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import AVAILABLE_NOW, StreamOptions
from logfold.streaming.words import run_word_count, run_word_history

COUNT_TOPICS = ("words", "colors")
TOTAL_TOPICS = (*COUNT_TOPICS, "balances")
JOIN_TOPICS = ("inner", "left")


def _serialize_records(df: DataFrame, topic: str) -> DataFrame:
    """Serialize output rows as binary records, with the source position for rows derived from one input record."""
    key = F.col("record_key")
    value = F.col("record_value")
    revision = F.lit(None)
    if "seq" not in df.columns:
        return df.select(
            key.cast("binary").alias("key"), value.cast("binary").alias("value")
        )
    if topic == "words":
        key = F.col("word")
        value = encode_count(F.col("count"))
        revision = F.col("count")
    elif topic == "colors":
        key = F.col("color")
        value = encode_count(F.col("count"))
        revision = F.col("revision")
    elif topic == "balances":
        revision = F.get_json_object(value, "$.count")
    binary_columns = key.cast("binary").alias("key"), value.cast("binary").alias(
        "value"
    )
    lineage_columns = "seq.log_time", "seq.partition_id", "seq.log_offset"
    return df.select(
        *binary_columns, revision.cast("bigint").alias("revision"), *lineage_columns
    )


def _effective_read_time(log_time_column: str, started_at: str | None) -> Column:
    """Return the time a record is read, treating the whole backlog as read one microsecond before `started_at`."""
    if started_at is None:
        return F.col(log_time_column)
    return F.greatest(
        log_time_column,
        F.timestamp_micros(F.unix_micros(timestamp_literal(started_at)) - 1),
    )


@dataclass(frozen=True)
class _Deployment:
    """A deployment's topics and its working directory for outputs, quarantined records and checkpoints."""

    spark: SparkSession
    broker: Broker
    work_dir: str
    topic_names: Mapping[str, str]
    options: StreamOptions

    def output(self, topic: str) -> str:
        return f"{self.work_dir}/outputs/{topic}"

    def checkpoint(self, name: str) -> str:
        return f"{self.work_dir}/checkpoints/{name}"

    def intake(self, topic: str) -> RecordIngestor:
        records = self.broker.subscribe(
            self.spark, self.topic_names.get(topic, topic), self.options
        )
        quarantine = f"{self.work_dir}/quarantine/undecodable/{topic}"
        return RecordIngestor(
            records.withColumn("topic", F.lit(topic)),
            quarantine,
            self.checkpoint(topic),
        )

    def sending(self) -> StreamOptions:
        """Return stream options with a post-commit hook that publishes each output batch to its topic."""

        def publish_batch(path: str, df: DataFrame, batch_id: int) -> None:
            topic = path.removeprefix(self.output(""))
            if topic != path:
                self.broker.send(
                    _serialize_records(df, topic),
                    self.topic_names.get(topic, topic),
                    batch_id,
                )

        return replace(self.options, after_commit=publish_batch)

    def run_totals(self, app: str, every_revision: bool) -> list[StreamingQuery]:
        quarantine_kwargs = {"quarantine": f"{self.work_dir}/quarantine/unreadable"}
        per_batch, per_record = {
            "words": (run_word_count, run_word_history),
            "colors": (
                partial(run_favorite_color, stage=f"{self.work_dir}/staged_votes"),
                run_color_history,
            ),
            "balances": (
                partial(run_balances, **quarantine_kwargs),
                partial(run_balance_history, **quarantine_kwargs),
            ),
        }[app]
        run_app = per_record if every_revision else per_batch
        ingestor = self.intake(*APP_TOPICS[app])
        ingestor.start(self.options)
        start_query = partial(
            run_app,
            self.spark,
            ingestor.rows,
            output=self.output(app),
            checkpoint=self.checkpoint(app),
        )
        return ingestor.feed(start_query, self.sending())

    def run_enricher(self, started_at: str | None, wait: bool) -> list[StreamingQuery]:
        purchases = self.intake("purchases")
        profiles = self.intake("profiles")
        purchases.start(self.options)
        if wait:
            # Profiles release buffered purchases, so keep ingesting profiles even when no purchase triggers a fetch.
            purchases.writers.append(profiles.fetch(self.options))
        start_query = partial(
            enrich_streams,
            purchases.rows.withColumn(
                "seq",
                F.col("seq").withField(
                    "log_time", _effective_read_time("seq.log_time", started_at)
                ),
            ),
            profiles.rows,
            *map(self.output, JOIN_TOPICS),
            self.checkpoint("enricher"),
            wait=wait,
            fetch_profiles=(
                None
                if wait
                else partial(profiles.fetch, replace(self.options, interval=None))
            ),
        )
        return purchases.feed(partial(profiles.feed, start_query), self.sending())


def run_between_topics(
    spark: SparkSession,
    broker: Broker,
    work_dir: str,
    apps: Sequence[str] = APPS,
    topic_names: Mapping[str, str] | None = None,
    client_settings: Mapping[str, str] | None = None,
    every_revision: bool = True,
    started_at: str | None = None,
    wait: bool = False,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Run the named applications, consuming their input topics and publishing to their output topics.

    Topics are read from their earliest offsets on the first run, and records are ordered by offset within a partition.
    Duplicate deliveries and producer retries are dropped. Undecodable records and unparseable transactions go to
    `quarantine` in `work_dir`, which also holds the checkpoints. Each batch is committed to `work_dir` before it is
    published, so a retry publishes the same records.

    topic_names: deployment-specific names for any of the input topics (lines, votes, transactions, profiles,
        purchases) and output topics (words, colors, balances, inner, left).
    client_settings: options for every topic reader and writer, such as security settings.
    every_revision: publish a total after each record rather than after each batch.
    started_at: purchases logged before this timestamp are joined against all profiles logged before it, even
        those logged after the purchase.
    wait: see `run_enricher`.
    """
    validate_apps(apps)
    broker = replace(
        broker, settings={**broker.settings, **dict(client_settings or {})}
    )
    deployment = _Deployment(spark, broker, work_dir, dict(topic_names or {}), options)

    def start_app(app: str) -> list[StreamingQuery]:
        return (
            deployment.run_enricher(started_at, wait)
            if app == "enricher"
            else deployment.run_totals(app, every_revision)
        )

    return [
        query
        for queries in run_concurrently(
            spark, (partial(start_app, app) for app in apps)
        )
        for query in queries
    ]


def _replay_topics(
    records: DataFrame,
    work_dir: str | None,
    apps: Sequence[str],
    every_revision: bool = True,
    started_at: str | None = None,
) -> str:
    """Replay stored records through `run_between_topics` in log-time order and return the output topics' directory."""
    spark = records.sparkSession
    input_dir, output_dir, work_dir = replay_folders(
        spark, work_dir, "in", "out", "work"
    )
    timestamped_records = materialize(
        with_log_time(records.filter(F.col("topic").isin(get_input_topics(apps))))
    )
    app_kwargs = {"every_revision": every_revision, "started_at": started_at}
    application = partial(
        run_between_topics,
        spark,
        FolderBroker(input_dir, output_dir),
        work_dir,
        apps,
        **app_kwargs,
    )
    replay(
        {input_dir: timestamped_records},
        application,
        position=F.unix_micros(_effective_read_time("log_time", started_at)),
    )
    return output_dir


def _decode_key_value(topic: str) -> tuple[Column, Column]:
    value = decode_count(F.col("value")) if topic in COUNT_TOPICS else F.col("value")
    return F.col("key").cast("string").alias("record_key"), value.cast("string").alias(
        "record_value"
    )


def broker_topics_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the archive through all four applications of `run_between_topics`, with per-batch totals and restarts.

    Returns the output topics decoded as `output_name`, `record_key` and `record_value`: the latest record
    for each total, and every enriched purchase.
    """
    output_dir = _replay_topics(
        ARCHIVE.read(spark, data_dir), work_dir, APPS, every_revision=False
    )
    published = {
        topic: KeyedTable(
            spark, f"{output_dir}/{topic}", ["key"], KAFKA_RECORD_SCHEMA
        ).read()
        for topic in TOTAL_TOPICS
    }
    published |= {
        topic: read_log(spark, f"{output_dir}/{topic}", KAFKA_RECORD_SCHEMA)
        for topic in JOIN_TOPICS
    }
    return union_with_label(
        "output_name",
        {
            topic: records.select(*_decode_key_value(topic))
            for topic, records in published.items()
        },
    )


def topic_revisions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay broker records through the word, color and balance applications, with per-record totals and restarts.

    Returns the three output topics decoded: the `output_name`, the `record_key`, its 1-based `revision`, the new
    total as `record_value`, and the `partition_id` and `log_offset` of the source record.
    """
    output_dir = _replay_topics(
        BROKER_RECORDS.read(spark, data_dir), work_dir, TOTAL_TOPICS
    )

    def read_topic(topic: str) -> DataFrame:
        key, value = _decode_key_value(topic)
        published = read_log(spark, f"{output_dir}/{topic}", PRODUCED_RECORD_SCHEMA)
        return published.select(key, "revision", value, "partition_id", "log_offset")

    return union_with_label(
        "output_name", {topic: read_topic(topic) for topic in TOTAL_TOPICS}
    )


def enrich_after_catch_up_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    started_at: str = "2024-03-18T00:00:00Z",
) -> DataFrame:
    """Replay broker records through the enricher, treating everything before `started_at` as its backlog.

    Each purchase is joined against the whole profile backlog, plus later profiles up to its own log time. Returns
    both output topics decoded: the `join_type`, the purchase's `partition_id`, `log_offset` and `record_key`, and the
    published text as `record_value`.
    """
    output_dir = _replay_topics(
        BROKER_RECORDS.read(spark, data_dir),
        work_dir,
        ["enricher"],
        started_at=started_at,
    )

    def read_topic(topic: str) -> DataFrame:
        return read_log(spark, f"{output_dir}/{topic}", PRODUCED_RECORD_SCHEMA).select(
            "partition_id", "log_offset", *_decode_key_value(topic)
        )

    return union_with_label(
        "join_type", {topic: read_topic(topic) for topic in JOIN_TOPICS}
    )
