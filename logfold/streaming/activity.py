"""Purchase sessionization and idle account alerts. Late records are never dropped; they update published results."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import duration_to_micros
from logfold.functions.nulls import all_not_null
from logfold.operators.changelog import diff_tables
from logfold.operators.combine import union_all
from logfold.operators.sessions import sessionize
from logfold.plans.records import valid_purchases
from logfold.sources.datasets import PURCHASES, TRANSACTIONS
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import publish
from logfold.streaming.micro_batch import MicroBatch
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

SESSION_KEYS = ("record_key", "first_at")
SESSION_SCHEMA = "record_key STRING, first_at TIMESTAMP, last_at TIMESTAMP, events BIGINT, superseded BOOLEAN"
IDLE_PERIOD_KEYS = ("account", "silent_since")
IDLE_PERIOD_SCHEMA = (
    "account STRING, silent_since TIMESTAMP, resumed_at TIMESTAMP, withdrawn BOOLEAN"
)


def _drop_flagged_rows(df: DataFrame, flag_column: str) -> DataFrame:
    return df.filter(~F.col(flag_column)).drop(flag_column)


def _merge_sessions(
    batch: MicroBatch, table: KeyedTable, gap: timedelta, affected_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the session table and return the old and new sessions for the keys in `affected_df`."""
    stored_sessions = table.lookup(
        batch.keys_of(affected_df, "record_key"), by=["record_key"]
    )
    old_sessions = batch.cache(_drop_flagged_rows(stored_sessions, "superseded"))
    new_sessions = batch.cache(
        sessionize(batch.rows, "record_key", "sent_at", gap, earlier=old_sessions)
    )
    batch.upsert(
        diff_tables(old_sessions, new_sessions, SESSION_KEYS, removed="superseded"),
        table,
    )
    return old_sessions, new_sessions


def run_purchase_sessions(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=30),
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of purchase sessions per buyer. A session ends after inactivity longer than `gap`.

    A late purchase can merge two sessions, in which case the replaced sessions are marked as superseded.
    """

    def process_batch(batch: MicroBatch) -> None:
        _merge_sessions(
            batch, batch.table(output, SESSION_KEYS, SESSION_SCHEMA), gap, batch.rows
        )

    purchases = valid_purchases(open_log(spark, source, PURCHASES.schema, options))
    return run_batches(
        purchases.select("record_key", "sent_at"), process_batch, checkpoint, options
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by `run_purchase_sessions`, excluding superseded sessions."""
    sessions = KeyedTable(spark, output, SESSION_KEYS, SESSION_SCHEMA).read()
    return _drop_flagged_rows(sessions, "superseded").withColumnRenamed(
        "events", "purchases"
    )


def purchase_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the purchase log through `run_purchase_sessions`, with restarts.

    Publishes and returns a final snapshot of the sessions, including open ones: the buyer's
    `record_key`, `first_at`, `last_at` and the number of `purchases`.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "purchases", "sessions", "checkpoint"
    )
    replay(
        {source: PURCHASES.read(spark, data_dir)},
        partial(run_purchase_sessions, spark, source, output, checkpoint),
    )
    return publish(read_sessions(spark, output), output_dir)


def _update_max_event_time(batch: MicroBatch) -> tuple[int | None, int | None]:
    """Update the stored maximum `sent_at` and return its old and new values in microseconds (None if unset)."""
    stored_time = batch.previous(batch.state("clock"), "clock BIGINT").withColumn(
        "is_stored", F.lit(True)
    )
    event_times = stored_time.union(
        batch.rows.select(F.unix_micros("sent_at"), F.lit(False))
    )
    max_times = batch.cache(
        event_times.agg(
            F.max(F.when(F.col("is_stored"), F.col("clock"))),
            F.max("clock").alias("clock"),
        )
    )
    batch.replace(max_times.select("clock"), batch.state("clock"))
    return tuple(max_times.first())


def _is_overdue(
    session_end: Column, max_event_time: int | None, limit: timedelta
) -> Column:
    return (
        F.lit(False)
        if max_event_time is None
        else session_end < max_event_time - duration_to_micros(limit)
    )


def _find_idle_periods(sessions: DataFrame, is_overdue: Column) -> DataFrame:
    """Return the idle period after each session that is followed by another session or has timed out."""
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("record_key").orderBy("first_at")
    )
    idle_periods = sessions.withColumn("resumed_at", resumed_at).filter(
        F.col("resumed_at").isNotNull() | is_overdue
    )
    return idle_periods.select(
        F.col("record_key").alias("account"),
        F.col("last_at").alias("silent_since"),
        "resumed_at",
    )


def run_idle_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    limit: timedelta = timedelta(days=7),
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Alert when an account is idle for longer than `limit`, without waiting for its next event.

    Timeouts are measured against the maximum event time (`sent_at`). The state holds each account's sessions
    with `limit` as the session gap, so idle periods start where sessions end. An alert is updated when activity
    resumes, and retracted if a late event falls within its idle period. Sessions are also indexed by end time,
    so a batch reads only its own accounts and those that have just timed out.
    """

    def process_batch(batch: MicroBatch) -> None:
        session_table = batch.table(
            batch.state("sessions"), SESSION_KEYS, SESSION_SCHEMA
        )
        end_index = batch.table(
            batch.state("ends"),
            ["ended", "record_key"],
            "ended BIGINT, record_key STRING",
        )
        ended = F.col("ended")
        last_at = F.unix_micros("last_at")
        old_max_time, new_max_time = _update_max_event_time(batch)

        newly_overdue = end_index.versions().filter(
            _is_overdue(ended, new_max_time, limit)
            & ~_is_overdue(ended, old_max_time, limit)
        )
        old_sessions, new_sessions = _merge_sessions(
            batch, session_table, limit, union_all([batch.rows, newly_overdue])
        )
        new_session_ends = new_sessions.join(
            old_sessions, ["record_key", "last_at"], "left_anti"
        )
        batch.upsert(
            new_session_ends.select(last_at.alias("ended"), "record_key"), end_index
        )

        old_alerts = _find_idle_periods(
            old_sessions, _is_overdue(last_at, old_max_time, limit)
        )
        new_alerts = _find_idle_periods(
            new_sessions, _is_overdue(last_at, new_max_time, limit)
        )
        batch.publish_changes(
            diff_tables(old_alerts, new_alerts, IDLE_PERIOD_KEYS, "withdrawn"),
            output,
            IDLE_PERIOD_KEYS,
        )

    activity = open_log(spark, source, TRANSACTIONS.schema, options).filter(
        all_not_null("record_key")
    )
    return run_batches(
        activity.select("record_key", "sent_at"), process_batch, checkpoint, options
    )


def read_idle_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of each alert from `run_idle_alerts`, excluding retracted alerts."""
    return _drop_flagged_rows(
        KeyedTable(spark, output, IDLE_PERIOD_KEYS, IDLE_PERIOD_SCHEMA).read(),
        "withdrawn",
    )


def idle_accounts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_idle_alerts`, with restarts.

    Any record with a non-null key counts as activity, even if malformed. Returns the non-retracted alerts:
    `account`, `silent_since` (last activity before going idle) and `resumed_at` (null if still idle).
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "transactions", "alerts", "checkpoint"
    )
    replay(
        {source: TRANSACTIONS.read(spark, data_dir)},
        partial(run_idle_alerts, spark, source, output, checkpoint),
    )
    return read_idle_alerts(spark, output)
