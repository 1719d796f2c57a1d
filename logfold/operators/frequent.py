"""A Misra-Gries summary of the most frequent items, stored as one row of bounded size.

Merging follows Agarwal et al., "Mergeable Summaries" (2012). With `capacity` counters, no count
is underestimated by more than `shortfall`, which is at most total / (capacity + 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.operators.combine import union_and_sum

SUMMARY_SCHEMA = "counters ARRAY<STRUCT<item: STRING, count: BIGINT>>, total BIGINT, shortfall BIGINT"


def merge_summary(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge exact (item, count) rows into a summary, which may be empty.

    Counting is distributed; only the top `capacity` + 1 counters are collected in one task. If there are
    more than `capacity`, the smallest is subtracted from all of them.
    """

    def sum_column(df: DataFrame, column: str) -> Column:
        return F.coalesce(df.select(F.sum(column)).scalar(), F.lit(0))

    combined = union_and_sum([counts, summary.select(F.inline("counters"))], "item")
    top_counters = combined.orderBy(F.desc("count"), "item").limit(capacity + 1)
    collected = top_counters.agg(
        F.collect_list(F.struct("item", "count")).alias("counters"),
        F.when(F.count("*") > capacity, F.min("count")).otherwise(0).alias("cut"),
    )
    decremented = F.transform(
        "counters",
        lambda counter: counter.withField("count", counter["count"] - F.col("cut")),
    )
    return collected.select(
        F.filter(decremented, lambda counter: counter["count"] > 0).alias("counters"),
        (sum_column(summary, "total") + sum_column(counts, "count")).alias("total"),
        (sum_column(summary, "shortfall") + F.col("cut")).alias("shortfall"),
    )


def find_frequent_items(summary: DataFrame, support_denominator: int) -> DataFrame:
    """Return (item, count, total) for every item whose frequency may be at least 1 / `support_denominator`."""
    counters = summary.select(F.inline("counters"), "total", "shortfall")
    return counters.filter(
        (F.col("count") + F.col("shortfall")) * support_denominator >= F.col("total")
    ).drop("shortfall")
