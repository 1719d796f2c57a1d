"""Top-N rankings and exact medians per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.operators.ordered import with_running_aggregates, total

_PRELIMINARY_GROUPS = 256


def global_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their 1-based rank as `place`. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key with their 1-based rank as `place`.

    Spark applies a small limit in every map task before the shuffle (`WindowGroupLimit`). Above
    the threshold for that optimization, a salted first pass prunes the candidates.
    """

    def select_top_n(
        candidates: DataFrame, *partition_columns: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_n(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_PRELIMINARY_GROUPS))
        )
    return select_top_n(df, *keys)


def lower_medians(
    histogram: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return each key's lower median, the value at position ceiling(n/2) in ascending order, as `output_column`.

    `histogram` has one row per key and value with its `count`. Twice the running count, offset
    by -n, first becomes non-negative at the median, so no task needs to hold all of a key's values.
    """
    offsets = histogram.groupBy(*keys).agg((-F.sum("count")).alias("surplus"))
    cumulative = with_running_aggregates(
        histogram,
        keys,
        [value_column],
        {"surplus": total(2 * F.col("count"))},
        opening=offsets,
    )
    return (
        cumulative.filter(F.col("surplus") >= 0)
        .groupBy(*keys)
        .agg(F.min(value_column).alias(output_column))
    )
