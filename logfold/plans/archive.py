"""Validate, sequence and replay a binary archive of broker topics.

Records are identified by topic, partition and offset, and repeated exports are deduplicated.
Across partitions, records are ordered by log timestamp, then by topic, partition and offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.payloads import is_text
from logfold.operators.combine import union_all, union_with_label
from logfold.operators.ordered import row_count, with_running_aggregates, with_previous
from logfold.plans.balances import balance_value, aggregate_balances
from logfold.plans.colors import count_colors
from logfold.plans.enrichment import enrich
from logfold.plans.records import rejected_rows, typed_transactions, valid_rows
from logfold.plans.words import count_words
from logfold.session import materialize, run_concurrently
from logfold.sources.datasets import ARCHIVE
from logfold.sources.outputs import publish_all

PARTITION_KEYS = ("topic", "partition_id")
RECORD_ID_COLUMNS = (*PARTITION_KEYS, "log_offset")
LOG_ORDER = ("logged_at", *RECORD_ID_COLUMNS)

# Input topics for each application.
APP_TOPICS = {
    "words": ("lines",),
    "colors": ("votes",),
    "balances": ("transactions",),
    "enricher": ("profiles", "purchases"),
}
APPS = tuple(APP_TOPICS)


def validate_apps(apps: Sequence[str]) -> None:
    """Raise ValueError if `apps` is empty or contains an unknown application."""
    if not apps or not set(apps) <= set(APPS):
        raise ValueError(
            f"Name one or more of the applications {APPS}, not {tuple(apps)}."
        )


def get_input_topics(apps: Sequence[str]) -> list[str]:
    """Return the input topics of the given applications."""
    validate_apps(apps)
    return [topic for app in apps for topic in APP_TOPICS[app]]


def is_decodable() -> Column:
    """Return whether the record's key and value are each valid UTF-8 or null."""
    return is_text(F.col("key_bytes")) & is_text(F.col("value_bytes"))


def decoded_columns() -> list[Column]:
    """Return the key and value of a decodable record as string columns."""
    return [
        F.col(f"{field}_bytes").cast("string").alias(f"record_{field}")
        for field in ("key", "value")
    ]


def topic_folder() -> Column:
    """Return the topic name, or its MD5 hash if the name is not portable across file systems."""
    return F.when(F.col("topic").rlike(r"\A[\w.-]{1,249}\z"), F.col("topic")).otherwise(
        F.md5("topic")
    )


def decode_to_log(records: DataFrame) -> DataFrame:
    """Convert binary records to the stored log schema, dropping any that cannot be decoded.

    Jobs only use `seq` for comparisons, so a struct of the ordering columns is enough and avoids
    global row numbering. `record_id` is null because binary records have no producer-assigned ID.
    """
    return records.filter(is_decodable()).select(
        F.struct(*LOG_ORDER).alias("seq"),
        *decoded_columns(),
        F.col("logged_at").alias("sent_at"),
        F.lit(None).cast("bigint").alias("record_id"),
    )


def archive_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived partition for missing and duplicate records before a replay.

    Returns one row per `topic` and `partition_id` with `first_offset`, `last_offset`, the counts of
    distinct `records` and duplicates (`repeats`), the number of offset `gaps`, the total number of
    `missing` offsets, and the `longest_gap`.
    """
    offsets = materialize(
        ARCHIVE.read(spark, data_dir).groupBy(*RECORD_ID_COLUMNS).count()
    )
    gap = F.coalesce(F.col("log_offset") - F.col("previous.log_offset") - 1, F.lit(0))
    return (
        with_previous(offsets, PARTITION_KEYS, ["log_offset"], ["log_offset"])
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(gap > 0).alias("gaps"),
            F.sum(gap).alias("missing"),
            F.max(gap).alias("longest_gap"),
        )
    )


def sequence_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a global sequence number to each archived record for use by order-sensitive jobs.

    Writes the raw records, partitioned by topic, with a contiguous `seq` starting at 1.
    Returns `topic`, `partition_id`, `log_offset` and `seq`. Records are split into sorted ranges that are
    numbered in parallel.
    """
    records = materialize(ARCHIVE.read(spark, data_dir).distinct())
    sequenced = with_running_aggregates(
        records, [], LOG_ORDER, {"seq": row_count()}
    ).withColumn("log", topic_folder())
    return ARCHIVE.publish(sequenced, output_dir, partition_by="log").select(
        *RECORD_ID_COLUMNS, "seq"
    )


def _rebuild_app_outputs(
    records: DataFrame, app: str
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Return an application's outputs by name, as string key-value records, along with any rejected records."""

    def decode_topic(topic: str) -> DataFrame:
        return decode_to_log(records.filter(F.col("topic") == topic))

    def to_key_value(df: DataFrame, key: str, value: Column) -> DataFrame:
        return df.select(
            F.col(key).alias("record_key"), value.cast("string").alias("record_value")
        )

    if app == "words":
        return {
            app: to_key_value(
                count_words(decode_topic("lines")), "word", F.col("count")
            )
        }, []
    if app == "colors":
        return {
            app: to_key_value(
                count_colors(decode_topic("votes")), "color", F.col("count")
            )
        }, []
    if app == "balances":
        parsed = materialize(typed_transactions(decode_topic("transactions")))
        rejected = rejected_rows(parsed).select(
            "seq.*", "record_key", "record_value", "reject_reason"
        )
        return {
            app: to_key_value(
                aggregate_balances(valid_rows(parsed)), "account", balance_value()
            )
        }, [rejected]
    enriched = materialize(
        enrich(decode_topic("purchases"), decode_topic("profiles")).drop("seq")
    )
    return {
        "left": enriched.drop("matched"),
        "inner": enriched.filter("matched").drop("matched"),
    }, []


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apps: Sequence[str] = APPS,
) -> DataFrame:
    """Rebuild the given applications' outputs from the archive, for example to recover from state loss.

    Each output is a table of string key-value records: `words`, `colors`, `balances`, `left` and `inner`.
    Undecodable records and malformed transactions go to `quarantine`, other topics are ignored, and a
    rerun overwrites every table. Returns all outputs as `output_name`, `record_key` and `record_value`.
    """
    archive = ARCHIVE.read(spark, data_dir).filter(
        F.col("topic").isin(get_input_topics(apps))
    )
    records = materialize(archive.distinct(), partition_by="topic")

    outputs, quarantined = {}, [
        records.filter(~is_decodable()).withColumn("reject_reason", F.lit("not_utf8"))
    ]
    for tables, rejected in run_concurrently(
        spark, (partial(_rebuild_app_outputs, records, app) for app in apps)
    ):
        outputs |= tables
        quarantined += rejected
    published = publish_all(
        outputs | {"quarantine": union_all(quarantined)}, output_dir
    )
    return union_with_label("output_name", {name: published[name] for name in outputs})
