"""Helpers for unioning multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend `label_column` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def union_and_sum(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Union DataFrames and sum every non-key column per key."""
    combined = union_all(dfs)
    return combined.groupBy(key).agg(
        *(F.sum(column).alias(column) for column in combined.columns if column != key)
    )
