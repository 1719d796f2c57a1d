"""Sessionization of events per key, based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfold.functions.instants import duration_to_micros, micros_between, period_index


def sessionize(
    events: DataFrame,
    key: str,
    timestamp_column: str,
    gap: timedelta,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Group events into (key, first_at, last_at, events) sessions and merge them with any `earlier` sessions.

    Only inactivity longer than `gap` splits a session, so events are pre-aggregated to one span per key and
    time bucket of that length. A key's window partition therefore scales with its time range, not its event count.
    """
    spans = (
        events.groupBy(key, period_index(F.col(timestamp_column), gap).alias("period"))
        .agg(
            F.min(timestamp_column).alias("first_at"),
            F.max(timestamp_column).alias("last_at"),
            F.count("*").alias("events"),
        )
        .drop("period")
    )
    if earlier is not None:
        spans = spans.unionByName(earlier)
    window = Window.partitionBy(key).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            micros_between(previous_end, F.col("first_at")) > duration_to_micros(gap),
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
