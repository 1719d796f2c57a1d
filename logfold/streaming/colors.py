"""The favorite-color application and its variants."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.nulls import all_not_null
from logfold.operators.changelog import latest_by_key, build_group_count_history
from logfold.plans.records import COLORS, valid_votes
from logfold.sources.datasets import LOG_SCHEMA, VOTES
from logfold.sources.outputs import read_log
from logfold.streaming.counts import read_counts, run_group_counts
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
    run_appends,
    run_batches,
)

COLOR_REVISION_SCHEMA = "seq BIGINT, sub INT, color STRING, count BIGINT"


def _rekey_votes(votes: DataFrame, colors: Sequence[str]) -> DataFrame:
    return valid_votes(votes, colors).withColumnsRenamed(
        {"user_key": "record_key", "color": "record_value"}
    )


def run_vote_staging(
    spark: SparkSession,
    source: Source,
    stage: str,
    checkpoint: str,
    colors: Sequence[str] = COLORS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the valid votes, keyed by user, to a log that other jobs can read as a stream."""
    return run_appends(
        _rekey_votes(open_log(spark, source, VOTES.schema, options), colors),
        stage,
        checkpoint,
        options,
    )


def stage_rekeyed_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the vote log through `run_vote_staging`, with restarts.

    Returns the staged log: every valid vote's `seq` and `sent_at`, its user as `record_key` and its color
    as `record_value`.
    """
    source, stage, checkpoint = replay_folders(
        spark, work_dir, "votes", "stage", "checkpoint"
    )
    replay(
        {source: VOTES.read(spark, data_dir)},
        partial(run_vote_staging, spark, source, stage, checkpoint),
    )
    return read_log(spark, stage, LOG_SCHEMA)


def run_favorite_color(
    spark: SparkSession,
    source: Source,
    stage: str,
    output: str,
    checkpoint: str,
    colors: Sequence[str] = COLORS,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Count users per current color, decrementing the previous color's count when a user switches.

    One query appends the valid votes, keyed by user, to the log at `stage`. Another reads that log as a
    table of each user's latest color and publishes the changed counts, including zeros. `output` is a changelog
    keyed by color, with each count encoded as 8 big-endian bytes; `read_counts` decodes it.
    """
    votes = open_log(spark, source, VOTES.schema, options)
    staging_query = run_vote_staging(
        spark, votes, stage, f"{checkpoint}/staging", colors, options
    )
    staged_votes = open_log(spark, stage, _rekey_votes(votes, colors).schema)
    membership_changes = staged_votes.select("record_key", "record_value", "seq").toDF(
        "member", "group", "seq"
    )
    return [
        staging_query,
        run_group_counts(membership_changes, output, f"{checkpoint}/counting", options),
    ]


def favorite_color_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the vote log through `run_favorite_color`, with restarts.

    Returns the latest published `count` for each `color` that has ever received a vote.
    """
    source, stage, output, checkpoint = replay_folders(
        spark, work_dir, "votes", "stage", "counts", "checkpoint"
    )
    replay(
        {source: VOTES.read(spark, data_dir)},
        partial(run_favorite_color, spark, source, stage, output, checkpoint),
    )
    return read_counts(spark, output, "color")


def run_color_history(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    colors: Sequence[str] = COLORS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every retraction from and addition to a color's count. Votes must arrive in log order.

    Users' colors are kept in the state store. The counts are stored in a small table with one row per color.
    """
    votes = valid_votes(open_log(spark, source, VOTES.schema, options), colors).drop(
        "sent_at"
    )
    versioned_votes = votes.withColumn("choice", encode_versioned_value(votes, "color"))
    existing_voters = update_state_by_key(
        versioned_votes, "user_key", checkpoint, maxima=["choice"]
    ).filter(all_not_null("previous_choice"))
    previous_colors = existing_voters.select(
        "user_key", decode_versioned_value("previous_choice").alias("color")
    )

    def process_batch(batch: MicroBatch) -> None:
        new_votes, initial_colors = batch.sides()
        counts = batch.previous(
            batch.state("counts"), "color STRING, count BIGINT, revision BIGINT"
        )
        initial_state = {"opening_groups": initial_colors, "opening_counts": counts}
        revisions = batch.cache(
            build_group_count_history(
                new_votes, "user_key", "color", keep=batch.cache, **initial_state
            )
        )
        updated_counts = latest_by_key(
            counts.union(revisions.select(*counts.columns)), ["color"], ["revision"]
        )
        batch.append(revisions, output)
        batch.replace(updated_counts, batch.state("counts"))

    return run_batches(
        multiplex_streams(votes=votes, held=previous_colors),
        process_batch,
        checkpoint,
        options,
    )


def color_count_history_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the vote log through `run_color_history`, with restarts.

    Returns every revision: the vote's `seq`, `sub` (0 for a retraction, 1 for an addition), the `color` and
    its `count` after that update.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "votes", "revisions", "checkpoint"
    )
    replay(
        {source: VOTES.read(spark, data_dir)},
        partial(run_color_history, spark, source, output, checkpoint),
    )
    return read_log(spark, output, COLOR_REVISION_SCHEMA)
