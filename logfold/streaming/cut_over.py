"""Migrate the stopped word, color and balance applications without republishing their history.

A record is *processed* if its offset is below the one its application last committed for that partition, and
*pending* otherwise. One batch job aggregates the processed records into a state snapshot. A stream bootstraps its
state from that snapshot and continues with the pending records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.nulls import all_not_null
from logfold.operators.changelog import latest_by_key
from logfold.operators.combine import union_all, union_with_label
from logfold.plans.archive import (
    PARTITION_KEYS,
    decode_to_log,
    is_decodable,
    get_input_topics,
)
from logfold.plans.colors import count_colors
from logfold.plans.consumers import CONSUMER_KEYS, start_offsets, with_start_offset
from logfold.plans.records import (
    line_tokens,
    rejected_rows,
    typed_transactions,
    valid_rows,
    valid_votes,
)
from logfold.plans.words import count_words
from logfold.session import materialize
from logfold.sources.datasets import ARCHIVE, COMMITS, BROKER_RECORDS
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import publish_all, read_table
from logfold.streaming.counts import membership_deltas
from logfold.streaming.intake import RecordIngestor
from logfold.streaming.keyed_state import (
    update_state_by_key,
    decode_versioned_value,
    encode_versioned_value,
)
from logfold.streaming.micro_batch import MicroBatch, multiplex_streams
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

MIGRATED_APPS = ("words", "colors", "balances")
TOTAL_KEYS = ("app", "record_key")
TOTAL_SCHEMA = "app STRING, record_key STRING, total BIGINT"
_VOTER_SCHEMA = "user_key STRING, color STRING"


def _is_pending() -> Column:
    return F.coalesce(F.col("log_offset") >= F.col("start_offset"), F.lit(True))


def hand_over_applications(
    spark: SparkSession, archive_dir: str, handover: str
) -> DataFrame:
    """Snapshot the applications' state at their committed offsets to the tables `positions`, `totals` and `voters`.

    `archive_dir` is the directory containing the archive and the commits. Processed records that are undecodable or
    are malformed transactions go to the `quarantine` table. Returns the totals: `app`, `record_key` and `total`.
    """
    archive = ARCHIVE.read(spark, archive_dir).filter(
        F.col("topic").isin(get_input_topics(MIGRATED_APPS))
    )
    latest_commits = latest_by_key(
        COMMITS.read(spark, archive_dir), CONSUMER_KEYS, ["commit_id"]
    )
    offsets = materialize(start_offsets(archive, latest_commits))
    processed = (
        with_start_offset(archive, offsets)
        .filter(~_is_pending())
        .select(*archive.columns)
        .distinct()
    )
    processed = materialize(processed, partition_by="topic")
    lines, votes, transactions = (
        decode_to_log(processed.filter(F.col("topic") == topic))
        for topic in get_input_topics(MIGRATED_APPS)
    )
    parsed_transactions = materialize(typed_transactions(transactions))
    totals = (
        count_words(lines),
        count_colors(votes),
        valid_rows(parsed_transactions).groupBy("account").sum("amount"),
    )
    totals_by_app = {
        app: df.toDF("record_key", "total")
        for app, df in zip(MIGRATED_APPS, totals, strict=True)
    }
    rejected_transactions = rejected_rows(parsed_transactions).select(
        "seq.*", "record_key", "record_value", "reject_reason"
    )
    tables = {
        "positions": offsets,
        "totals": union_with_label("app", totals_by_app),
        "voters": latest_by_key(valid_votes(votes), ["user_key"]).select(
            "user_key", "color"
        ),
        "quarantine": union_all(
            [processed.filter(~is_decodable()), rejected_transactions]
        ),
    }
    return publish_all(tables, handover)["totals"]


def _color_count_deltas(
    votes: DataFrame, initial_voters: DataFrame, checkpoint: str
) -> DataFrame:
    """Return (record_key, step) deltas for pending votes. A user's first pending vote retracts their snapshot color."""
    parsed_votes = valid_votes(votes).withColumn(
        "seq", F.struct("sent_at", "seq.partition_id", "seq.log_offset")
    )
    state_updates = union_all(
        [
            parsed_votes.select(
                "user_key",
                encode_versioned_value(parsed_votes, "color").alias("choice"),
            ),
            initial_voters,
        ]
    )
    voter_state = update_state_by_key(
        state_updates,
        "user_key",
        checkpoint,
        maxima=["choice", "color"],
        feeds_aggregation=True,
    )
    updated_voters = voter_state.filter(
        ~F.col("choice").eqNullSafe(F.col("previous_choice"))
    )
    deltas = membership_deltas(
        updated_voters,
        F.coalesce(decode_versioned_value("previous_choice"), "color"),
        decode_versioned_value("choice"),
    )
    return deltas.union(parsed_votes.select("color", F.lit(0)))


def run_cut_over(
    spark: SparkSession,
    source: Source,
    handover: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Resume from the `hand_over_applications` snapshot, processing the pending records in a raw broker stream.

    `output` is a changelog of (app, record_key, total) containing only the keys affected by pending records.
    Records are deduplicated and may arrive in any order. Undecodable records and malformed transactions go
    to separate logs under `quarantine`.
    """
    count_checkpoint = f"{checkpoint}/counting"
    records = open_log(spark, source, BROKER_RECORDS.schema, options).filter(
        F.col("topic").isin(get_input_topics(MIGRATED_APPS))
    )
    records_with_offsets = records.join(
        read_table(spark, f"{handover}/positions"), list(PARTITION_KEYS), "left"
    )
    ingestor = RecordIngestor(
        records_with_offsets.filter(_is_pending()).select(*records.columns),
        f"{quarantine}/undecodable",
        checkpoint,
    )
    ingestor.start(options)

    lines, votes, transactions = (
        ingestor.rows.filter(F.col("seq.topic") == topic)
        for topic in get_input_topics(MIGRATED_APPS)
    )
    parsed_transactions = typed_transactions(transactions)
    deltas_by_app = {
        "words": line_tokens(lines).select("word", F.lit(1)),
        "colors": _color_count_deltas(
            votes,
            open_log(spark, f"{handover}/voters", _VOTER_SCHEMA),
            count_checkpoint,
        ),
        "balances": valid_rows(parsed_transactions).select("account", "amount"),
    }
    pending_deltas = union_with_label(
        "app", {app: df.toDF("record_key", "step") for app, df in deltas_by_app.items()}
    )
    totals = (
        union_all([pending_deltas, open_log(spark, f"{handover}/totals", TOTAL_SCHEMA)])
        .groupBy(*TOTAL_KEYS)
        .agg(
            F.sum(F.coalesce("step", "total")).alias("total"),
            F.sum("step").alias("pending"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        updated_totals, rejected_transactions = batch.sides()
        batch.publish_changes(updated_totals, output, TOTAL_KEYS)
        batch.append(rejected_transactions, f"{quarantine}/unreadable")

    stream = multiplex_streams(
        changed=totals.filter(all_not_null("pending")).drop("pending"),
        unreadable=rejected_rows(parsed_transactions),
    )
    return ingestor.feed(
        partial(run_batches, stream, process_batch, count_checkpoint), options
    )


def cut_over_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot the archived applications, then replay their pending records through `run_cut_over`, with restarts.

    Returns, per `app` and `record_key`, the snapshot total as `handed_over` (null if absent), the final `total`,
    and whether the stream `published` it.
    """
    paths = replay_folders(
        spark, work_dir, "pending", "handover", "totals", "quarantine", "checkpoint"
    )
    source, handover, output, *_ = paths
    archive = ARCHIVE.read(spark, data_dir)
    snapshot_totals = hand_over_applications(
        spark, data_dir, handover
    ).withColumnRenamed("total", "handed_over")
    records_with_offsets = with_start_offset(
        archive, read_table(spark, f"{handover}/positions")
    )
    pending = records_with_offsets.filter(_is_pending()).select(*archive.columns)
    replay(
        {source: pending},
        partial(run_cut_over, spark, *paths),
        position=F.unix_micros("logged_at"),
    )

    joined_totals = snapshot_totals.join(
        KeyedTable(spark, output, TOTAL_KEYS, TOTAL_SCHEMA).read(),
        list(TOTAL_KEYS),
        "full",
    )
    total = F.coalesce("total", "handed_over").alias("total")
    is_published = all_not_null("total").alias("published")
    return joined_totals.select(*TOTAL_KEYS, "handed_over", total, is_published)
