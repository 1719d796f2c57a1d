"""Running aggregates per key in log order, with hot keys split across tasks.

These operators read their input up to three times: to sample keys, to compute totals for hot keys,
and to process all rows. Materialize any input that is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logfold.operators.skew import Sampler, find_hot_key_ranges

_BUCKET = "_piece"
_IS_DATA_ROW = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate: a partial result can be used as another input value.

    `in_order` aggregates over an ordered window; `unordered` computes the same result in a `groupBy`,
    given each value's sort key.
    """

    value: Column
    in_order: Callable[[Column], Column]
    unordered: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum."""
    return RunningAggregate(value, F.sum, lambda values, _: F.sum(values))


def row_count() -> RunningAggregate:
    """Build a running row count."""
    return total(F.lit(1).cast("bigint"))


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values))


def last_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    opening: DataFrame | None = None,
    inclusive: bool = True,
    thin: Sampler | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over each key's rows up to the current row.

    `order` must be unique within a key. `opening` holds at most one row per key with an initial
    value for each aggregate; streaming jobs pass their state there. `inclusive=False` excludes
    the current row. `thin` is a sampler that avoids the cost of computing the full input.

    A non-skewed key is one window partition. A hot key is split into consecutive buckets that run in
    parallel, each starting from a seed row that holds the aggregate of the preceding buckets.
    Those aggregates are combined on the map side, so the data rows are shuffled only once.
    """

    def apply_aggregates(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {
                name: agg.in_order(F.col(name)).over(window)
                for name, agg in aggregates.items()
            }
        )

    hot_ranges = find_hot_key_ranges(df, keys, order, thin)
    bucketed = (
        hot_ranges.with_piece(df, _BUCKET)
        if hot_ranges
        else df.withColumn(_BUCKET, F.lit(0))
    )
    values = bucketed.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
        | {_IS_DATA_ROW: F.lit(True)}
    )
    seeds = (values.limit(0) if opening is None else opening).select(
        *keys, *aggregates, F.lit(0).alias(_BUCKET)
    )
    if hot_ranges:
        bucket_totals = (
            values.filter(hot_ranges.is_hot())
            .groupBy(*keys, _BUCKET)
            .agg(
                *(
                    agg.unordered(F.col(name), F.struct(*order)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .unionByName(seeds.filter(hot_ranges.is_hot()))
        )
        preceding_buckets = (
            Window.partitionBy(*keys)
            .orderBy(_BUCKET)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeds = seeds.unionByName(apply_aggregates(bucket_totals, preceding_buckets))

    running_window = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(_IS_DATA_ROW, *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    seeded = values.unionByName(
        seeds.withColumn(_IS_DATA_ROW, F.lit(False)), allowMissingColumns=True
    )
    return (
        apply_aggregates(seeded, running_window)
        .filter(_IS_DATA_ROW)
        .drop(_BUCKET, _IS_DATA_ROW)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    *,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's previous row, or null for its first row.

    `opening` has the same `columns` and supplies the previous values for each key's first row.
    """
    current = F.struct(*columns)
    if opening is not None:
        opening = opening.withColumn("previous", current)
    return with_running_aggregates(
        df,
        keys,
        order,
        {"previous": last_non_null(current)},
        opening=opening,
        inclusive=False,
    )
