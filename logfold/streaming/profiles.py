"""Streaming jobs that maintain the profile table and its derived counts from the changelog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.profiles import mail_domain
from logfold.operators.changelog import filter_newer_changes
from logfold.plans.profiles import last_changes
from logfold.plans.records import profile_changes
from logfold.sources.datasets import PROFILES
from logfold.sources.keyed_table import KeyedTable
from logfold.streaming.counts import read_counts, run_group_counts
from logfold.streaming.micro_batch import MicroBatch
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

PROFILE_TABLE_SCHEMA = (
    "record_key STRING, seq BIGINT, record_value STRING, deleted BOOLEAN"
)


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that `run_profile_upserts` maintains."""
    return KeyedTable(spark, path, ["record_key"], PROFILE_TABLE_SCHEMA)


def run_profile_upserts(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert profile changes, which may arrive out of order, into the table that `profile_table` reads.

    A change applies only if its `seq` is greater than the stored one. Deletes are kept as tombstones, so that
    a late-arriving older change cannot restore a deleted user.
    """

    def process_batch(batch: MicroBatch) -> None:
        table = batch.table(output, ["record_key"], PROFILE_TABLE_SCHEMA)
        latest_df = batch.cache(last_changes(batch.rows))
        newer_df = filter_newer_changes(
            latest_df, table.lookup(latest_df), ["record_key"]
        )
        batch.upsert(
            newer_df.drop("replaced").withColumn(
                "deleted", F.col("record_value").isNull()
            ),
            table,
        )

    return run_batches(
        open_log(spark, source, PROFILES.schema, options),
        process_batch,
        checkpoint,
        options,
    )


def upsert_profiles_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the profile changelog, out of order, through `run_profile_upserts`, with restarts.

    Returns the stored table: every `record_key` ever seen, the `seq` and `record_value` of its latest
    change, and a `deleted` flag that is true if that change was a delete.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "changes", "profiles", "checkpoint"
    )
    application = partial(run_profile_upserts, spark, source, output, checkpoint)
    replay(
        {source: PROFILES.read(spark, data_dir)},
        application,
        position=F.xxhash64("seq"),
    )
    return profile_table(spark, output).read()


def run_mail_domain_counts(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish user counts per mail domain to a changelog, decrementing on every domain change and delete."""
    changes = profile_changes(open_log(spark, source, PROFILES.schema, options))
    domains = changes.select(
        "record_key", mail_domain(F.col("record_value")), "seq"
    ).toDF("member", "group", "seq")
    return run_group_counts(domains, output, checkpoint, options)


def users_per_mail_domain_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the profile changelog through `run_mail_domain_counts`, with restarts.

    Returns every `mail_domain` ever seen with its latest published `count`, which may be 0.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "changes", "counts", "checkpoint"
    )
    replay(
        {source: PROFILES.read(spark, data_dir)},
        partial(run_mail_domain_counts, spark, source, output, checkpoint),
    )
    return read_counts(spark, output, "mail_domain")
