"""User counts by favorite color: current totals, changelog, daily snapshots and forecast.

A user's color comes from their valid vote with the highest `seq`. Invalid records are filtered out
first, so they never override an earlier vote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.nulls import all_not_null
from logfold.operators.changelog import (
    latest_by_key,
    count_by_latest_group,
    build_group_count_history,
)
from logfold.operators.ordered import with_previous
from logfold.plans.records import COLORS, sent_day, valid_votes
from logfold.sources.datasets import VOTES
from logfold.sources.outputs import publish


def count_colors(votes: DataFrame, colors: Sequence[str] = COLORS) -> DataFrame:
    """Count users by current color, as (color, count). Colors with no remaining users have a count of 0."""
    return count_by_latest_group(
        valid_votes(votes, colors), "user_key", "color", colors
    )


def get_vote_transitions(votes: DataFrame, colors: Sequence[str] = COLORS) -> DataFrame:
    """Return each valid vote as (user_key, from_color, to_color). `from_color` is null for a user's first vote."""
    lagged_votes = with_previous(
        valid_votes(votes, colors), ["user_key"], ["seq"], ["color"]
    )
    return lagged_votes.select(
        "user_key",
        F.col("previous.color").alias("from_color"),
        F.col("color").alias("to_color"),
    )


def favorite_color(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    colors: Sequence[str] = COLORS,
) -> DataFrame:
    """Backfill the number of users per current favorite color from the full vote log.

    Writes and returns one row per allowed `color` that ever received a vote, with its current user
    `count`, which may be 0. A rerun overwrites the table.
    """
    return publish(count_colors(VOTES.read(spark, data_dir), colors), output_dir)


def latest_color_by_user(
    spark: SparkSession, data_dir: str, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Read the vote log as a table of each user's current color.

    Returns one row per `user_key`, with the `color` and `seq` of their latest valid vote.
    """
    votes = valid_votes(VOTES.read(spark, data_dir), colors)
    return latest_by_key(votes.select("user_key", "color", "seq"), ["user_key"])


def color_count_history(
    spark: SparkSession, data_dir: str, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Rebuild the full color-count changelog, with every retraction and addition.

    Each vote decrements the user's previous color, if any (`sub` 0), then increments the new one (`sub` 1),
    even if the color is unchanged. Returns each update's `seq`, `sub`, `color` and resulting `count`.
    """
    return build_group_count_history(
        valid_votes(VOTES.read(spark, data_dir), colors), "user_key", "color"
    ).drop("revision")


def color_counts_daily(
    spark: SparkSession, data_dir: str, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Compute end-of-day snapshots of the color counts, with each day's net change.

    Returns one row per `vote_day` with a valid vote and `color` that ever received one. `count` is the number
    of users whose latest vote sent by that day is for the color; `net_change` is the difference from the
    previous snapshot. Votes are pre-aggregated to one row per user, day and color, so window size scales
    with the number of days rather than the number of votes.
    """
    votes = valid_votes(VOTES.read(spark, data_dir), colors)
    daily_votes = votes.groupBy("user_key", sent_day().alias("vote_day"), "color").agg(
        F.max("seq").alias("seq")
    )

    def get_latest_color(frame_end: int) -> Column:
        user_window = Window.partitionBy("user_key").orderBy("vote_day", "seq")
        return F.max_by("color", "seq").over(
            user_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def count_matches(column: str) -> Column:
        return F.count_if(F.col(column) == F.col("color"))

    transitions = daily_votes.select(
        "vote_day",
        F.col("color").alias("voted"),
        get_latest_color(-1).alias("before"),
        get_latest_color(0).alias("after"),
    )
    daily_changes = (
        transitions.withColumn(
            "color", F.explode(F.array_distinct(F.lit(list(colors))))
        )
        .groupBy("vote_day", "color")
        .agg(
            (count_matches("after") - count_matches("before")).alias("net_change"),
            count_matches("voted").alias("votes"),
        )
    )
    color_window = Window.partitionBy("color")
    return (
        daily_changes.withColumn(
            "count", F.sum("net_change").over(color_window.orderBy("vote_day"))
        )
        .withColumn("ever_voted", F.max("votes").over(color_window) > 0)
        .filter("ever_voted")
        .select("vote_day", "color", "count", "net_change")
    )


def color_transitions(
    spark: SparkSession, data_dir: str, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Summarize color transitions between each user's consecutive votes.

    Repeat votes for the same color count as transitions. Returns one row per `from_color` and `to_color`:
    the transition count (`moves`), the number of distinct `users`, and the pair's `share` of all
    transitions from `from_color`.
    """
    return (
        get_vote_transitions(VOTES.read(spark, data_dir), colors)
        .filter(all_not_null("from_color"))
        .groupBy("from_color", "to_color")
        .agg(F.count("*").alias("moves"), F.count_distinct("user_key").alias("users"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_color")),
        )
    )


def _build_markov_chain(transitions: DataFrame, colors: Sequence[str]) -> DataFrame:
    """Return one row of current `shares` and the transition matrix `inflows[to][from]`; empty if there are no votes."""
    source = F.col("from_color")
    target = F.col("to_color")

    def count_votes(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def compute_share(color: str) -> Column:
        user_count = count_votes(target == color) - count_votes(source == color)
        return F.try_divide(user_count, count_votes(source.isNull()))

    def estimate_probability(from_color: str, to_color: str) -> Column:
        probability = F.try_divide(
            count_votes((source == from_color) & (target == to_color)),
            count_votes(source == from_color),
        )
        return F.coalesce(probability, F.lit(float(from_color == to_color)))

    shares = F.array(*map(compute_share, colors))
    transition_matrix = F.array(
        *(
            F.array(
                *(estimate_probability(from_color, to_color) for from_color in colors)
            )
            for to_color in colors
        )
    )
    chain = (
        transitions.groupBy(source, target)
        .count()
        .agg(shares.alias("shares"), transition_matrix.alias("inflows"))
    )
    return chain.filter(F.col("shares")[0].isNotNull())


def color_share_forecast(
    spark: SparkSession, data_dir: str, steps: int = 20, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Forecast color shares with a Markov chain estimated from the observed transitions.

    Returns each `color`'s `share` of users after everyone has voted `round_no` more times, from 0 (current)
    to `steps`. A color with no outgoing transitions is an absorbing state. The log is aggregated in one pass
    to a count per color pair, and the chain is evaluated as a column expression over those counts.
    """

    def dot(left: Column, right: Column) -> Column:
        return sum(left[index] * right[index] for index in range(len(colors)))

    def add_step(history: Column, _: Column) -> Column:
        latest_shares = F.element_at(history, -1)
        return F.array_append(
            history,
            F.transform(
                "inflows", lambda probabilities: dot(probabilities, latest_shares)
            ),
        )

    chain = _build_markov_chain(
        get_vote_transitions(VOTES.read(spark, data_dir), colors), colors
    )
    history = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        F.array("shares").cast("array<array<double>>"),
        add_step,
    )
    color_shares = F.explode(F.map_from_arrays(F.lit(list(colors)), "shares")).alias(
        "color", "share"
    )
    return chain.select(F.posexplode(history).alias("round_no", "shares")).select(
        "round_no", color_shares
    )
