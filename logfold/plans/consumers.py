"""Committed consumer offsets: resuming consumption, applying archive retention, and reporting lag and rewinds.

A commit holds the first offset of a partition that its application has not processed. The commit with
the highest id takes precedence, even if its offset is lower, and a null offset resets the position.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.instants import duration_to_micros, micros_between, utc_date
from logfold.functions.nulls import all_not_null
from logfold.operators.changelog import latest_by_key
from logfold.operators.combine import union_all, union_with_label
from logfold.operators.joins import lookup_join
from logfold.operators.ordered import (
    running_max,
    with_running_aggregates,
    total,
    with_previous,
)
from logfold.plans.archive import (
    APP_TOPICS,
    APPS,
    PARTITION_KEYS,
    RECORD_ID_COLUMNS,
    topic_folder,
    get_input_topics,
)
from logfold.session import materialize, scratch_dir
from logfold.sources.datasets import ARCHIVE, COMMITS
from logfold.sources.outputs import (
    append_batch,
    next_version,
    publish,
    read_log,
    read_table,
)

CONSUMER_KEYS = ("app", *PARTITION_KEYS)
POSITION_SCHEMA = "app STRING, topic STRING, partition_id BIGINT, next_offset BIGINT"

# Maximum number of topic partitions for which the start offsets are broadcast.
MAX_BROADCAST_PARTITIONS = 500_000


def start_offsets(archive: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each application's start offset per partition: its saved position, or else the earliest offset."""
    app_by_topic = F.create_map(
        *(
            F.lit(name)
            for app in APPS
            for topic in APP_TOPICS[app]
            for name in (topic, app)
        )
    )
    partitions = archive.groupBy(*PARTITION_KEYS).agg(
        F.min("log_offset").alias("first_offset")
    )
    return (
        partitions.withColumn("app", app_by_topic[F.col("topic")])
        .join(positions, list(CONSUMER_KEYS), "left")
        .select(
            *CONSUMER_KEYS,
            F.coalesce("next_offset", "first_offset").alias("start_offset"),
        )
    )


def with_start_offset(archive: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add `app` and `start_offset` to each record, broadcasting the offsets if small enough to avoid a shuffle."""
    if offsets.count() <= MAX_BROADCAST_PARTITIONS:
        return archive.join(F.broadcast(offsets), list(PARTITION_KEYS))
    return lookup_join(
        materialize(archive.distinct()),
        offsets,
        PARTITION_KEYS,
        spread_by=["log_offset"],
    )


def pending_records(archive: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the deduplicated records at or after their partition's start offset, with their `app`."""
    pending = with_start_offset(archive, offsets).filter(
        F.col("log_offset") >= F.col("start_offset")
    )
    return pending.select(*archive.columns, "app").distinct()


def _advance_offsets(offsets: DataFrame, delivered: DataFrame) -> DataFrame:
    progress = delivered.groupBy(*CONSUMER_KEYS).agg(
        F.count("*").alias("delivered"), F.max("log_offset").alias("last_offset")
    )
    next_offset = F.coalesce(F.col("last_offset") + 1, "start_offset")
    joined = offsets.join(progress, list(CONSUMER_KEYS), "left").fillna(0, "delivered")
    return joined.select(
        *offsets.columns, "delivered", next_offset.alias("next_offset")
    )


def resume_from_commits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver unprocessed archived records to each stopped application, then save its positions.

    Records are deduplicated and appended unchanged to `inputs/app=<name>`. The `positions` table is derived
    from the written records and overrides the archived commits on later runs, so if a run fails between
    the two writes, the next run completes it without losing or duplicating records.

    Returns that table: per `app`, `topic` and `partition_id`, the `start_offset`, the number of records
    `delivered` and the `next_offset`.
    """
    output_dir = output_dir or scratch_dir(spark, "takeover")
    inputs_dir = f"{output_dir}/inputs"
    positions_dir = f"{output_dir}/positions"
    batch_id = next_version(spark, positions_dir)

    saved_positions = read_table(spark, positions_dir, POSITION_SCHEMA).withColumn(
        "is_saved", F.lit(True)
    )
    latest_position = F.max_by("next_offset", F.struct("is_saved", "commit_id")).alias(
        "next_offset"
    )
    positions = (
        union_all([COMMITS.read(spark, data_dir), saved_positions])
        .groupBy(*CONSUMER_KEYS)
        .agg(latest_position)
    )

    archive = ARCHIVE.read(spark, data_dir).filter(
        F.col("topic").isin(get_input_topics(APPS))
    )
    offsets = materialize(start_offsets(archive, positions))
    append_batch(
        pending_records(archive, offsets), inputs_dir, batch_id, fan_out_by="app"
    )

    written_by_app = {
        app: read_log(spark, f"{inputs_dir}/app={app}/batch={batch_id}", ARCHIVE.schema)
        for app in APPS
    }
    return publish(
        _advance_offsets(offsets, union_with_label("app", written_by_app)),
        positions_dir,
    )


def trim_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: timedelta = timedelta(days=14),
    keep_topics: Sequence[str] = ("profiles",),
) -> DataFrame:
    """Write a deduplicated copy of the archive without the records that are both expired and no longer pending.

    A record is kept if it was logged within `retention` of the latest record, if its application has not yet
    processed it, or if its topic is in `keep_topics`, whose full history is needed for lookups. Returns per
    `topic` and `partition_id` the number of rows `removed` and the number `kept`, counted from the written copy.
    """
    archive = ARCHIVE.read(spark, data_dir)
    positions = latest_by_key(
        COMMITS.read(spark, data_dir), CONSUMER_KEYS, ["commit_id"]
    )
    offsets = materialize(
        start_offsets(
            archive.filter(F.col("topic").isin(get_input_topics(APPS))), positions
        )
    )

    age_micros = micros_between(
        F.col("logged_at"), archive.select(F.max("logged_at")).scalar()
    )
    is_retained = (age_micros <= duration_to_micros(retention)) | F.col("topic").isin(
        list(keep_topics)
    )
    pending = pending_records(archive.filter(~is_retained), offsets).drop("app")
    trimmed = archive.filter(is_retained).distinct().unionByName(pending)
    published = ARCHIVE.publish(
        trimmed.withColumn("log", topic_folder()), output_dir, partition_by="log"
    )

    counts_before = archive.groupBy(*PARTITION_KEYS).agg(F.count("*").alias("rows"))
    counts_after = published.groupBy(*PARTITION_KEYS).agg(F.count("*").alias("kept"))
    counts = counts_before.join(counts_after, list(PARTITION_KEYS), "left").fillna(
        0, "kept"
    )
    return counts.select(
        *PARTITION_KEYS, (F.col("rows") - F.col("kept")).alias("removed"), "kept"
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumer lag for each application and topic.

    A commit's lag is the partition's log end offset at commit time minus the committed offset,
    floored at 0. Commits that reset a position are excluded. Returns one row per `app`, `topic` and
    `commit_day`: the number of `commits`, how many were `behind`, and the `mean_lag` and `worst_lag`.

    Commits are unioned into their partition's timeline, where a running maximum gives the end offset at each commit.
    """
    records_by_timestamp = ARCHIVE.read(spark, data_dir).groupBy(
        *PARTITION_KEYS, F.col("logged_at").alias("moment")
    )
    end_offsets = materialize(
        records_by_timestamp.agg((F.max("log_offset") + 1).alias("end"))
    )
    commits = (
        COMMITS.read(spark, data_dir)
        .filter(all_not_null("next_offset"))
        .withColumnRenamed("committed_at", "moment")
    )
    # Records have a null commit_id, so they sort before commits with the same timestamp.
    timeline = with_running_aggregates(
        union_all([end_offsets, commits]),
        PARTITION_KEYS,
        ["moment", "commit_id"],
        {"end": running_max(F.col("end"))},
    )
    lag = F.greatest(F.col("end") - F.col("next_offset"), F.lit(0))
    return (
        timeline.filter(all_not_null("commit_id"))
        .groupBy("app", "topic", utc_date(F.col("moment")).alias("commit_day"))
        .agg(
            F.count("*").alias("commits"),
            F.count_if(lag > 0).alias("behind"),
            F.avg(lag).alias("mean_lag"),
            F.max(lag).alias("worst_lag"),
        )
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the commits that rewound a position and count the records subject to reprocessing.

    Returns one row per rewind: `commit_id`, `app`, `topic`, `partition_id`, the previous position as
    `from_offset`, the new one as `to_offset`, and the number of archived records in between as `reread`.
    A null `to_offset` resets the position and so rewinds to the earliest offset.

    Both bounds of a rewind are sorted among the partition's offsets and their running record counts
    are subtracted, which avoids a range join between rewinds and records.
    """
    commits = with_previous(
        COMMITS.read(spark, data_dir), CONSUMER_KEYS, ["commit_id"], ["next_offset"]
    )
    previous_offset = F.col("previous.next_offset")
    current_offset = F.col("next_offset")
    rewind_commits = commits.filter(
        previous_offset.isNotNull()
        & (current_offset.isNull() | (current_offset < previous_offset))
    )
    rewinds = materialize(
        rewind_commits.select(
            "commit_id",
            *CONSUMER_KEYS,
            previous_offset.alias("from_offset"),
            current_offset.alias("to_offset"),
        )
    )

    def build_boundary_rows(column: str, sign: int) -> DataFrame:
        return rewinds.filter(all_not_null(column)).withColumns(
            {"log_offset": F.col(column), "sign": F.lit(sign)}
        )

    records = materialize(
        ARCHIVE.read(spark, data_dir).select(*RECORD_ID_COLUMNS).distinct()
    )
    entries = union_all(
        [
            records,
            build_boundary_rows("from_offset", 1),
            build_boundary_rows("to_offset", -1),
        ]
    )
    entries = entries.withColumn("is_record", F.col("commit_id").isNull())
    aggregates = {"records_below": total(F.col("is_record").cast("int"))}
    boundaries = with_running_aggregates(
        entries, PARTITION_KEYS, ["log_offset", "is_record", "commit_id"], aggregates
    ).filter(~F.col("is_record"))
    return boundaries.groupBy(*rewinds.columns).agg(
        F.sum(F.col("sign") * F.col("records_below")).alias("reread")
    )
