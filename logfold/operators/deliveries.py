"""Deduplication of records that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.nulls import all_not_null
from logfold.operators.joins import lookup_join
from logfold.session import materialize

# Maximum number of duplicate keys to broadcast. Each takes one or two numeric values.
MAX_BROADCAST_REPEATS = 2_000_000

_TOTAL_DELIVERIES_COLUMN = "_deliveries_ever"


def deduplicate_deliveries(
    df: DataFrame, keys: Sequence[str], order: str = "seq", **extra_aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`, with its `deliveries` count and any named aggregates.

    Rows with a null in their key are separate records, distinguished by `order`. Duplicates are
    combined before the shuffle, so a retry storm does not overload one task. Each column is
    aggregated separately, which lets Catalyst prune those that the caller does not use.
    """
    null_key_id = F.when(~all_not_null(*keys), F.col(order))
    payload_columns = [column for column in df.columns if column not in (*keys, order)]
    deduplicated = df.groupBy(*keys, null_key_id.alias("_anonymous")).agg(
        F.min(order).alias(order),
        *(F.min_by(column, order).alias(column) for column in payload_columns),
        F.count(order).alias("deliveries"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    return deduplicated.select(*df.columns, "deliveries", *extra_aggregates)


def drop_retries(
    df: DataFrame, key: str = "record_id", order: str = "seq"
) -> DataFrame:
    """Deduplicate on a numeric key, keeping the first row by `order` and all null-key rows. Reads the input twice.

    Duplicate keys are found by a hash aggregation of just those two columns. If they are few enough to
    broadcast, the full rows are neither sorted nor shuffled; otherwise, only rows with a non-null key are.
    """
    keyed_rows = df.filter(all_not_null(key))
    key_stats = keyed_rows.groupBy(key).agg(
        F.min(order).alias("_first"), F.count("*").alias(_TOTAL_DELIVERIES_COLUMN)
    )
    duplicate_keys = materialize(
        key_stats.filter(F.col(_TOTAL_DELIVERIES_COLUMN) > 1).drop(
            _TOTAL_DELIVERIES_COLUMN
        )
    )
    if duplicate_keys.count() <= MAX_BROADCAST_REPEATS:
        joined = df.join(F.broadcast(duplicate_keys), key, "left")
    else:
        joined = lookup_join(
            keyed_rows, duplicate_keys, [key], "left", spread_by=[order]
        )
        joined = joined.unionByName(
            df.filter(~all_not_null(key)), allowMissingColumns=True
        )
    return joined.filter(
        F.col("_first").isNull() | (F.col("_first") == F.col(order))
    ).select(*df.columns)


def with_delivery_counts(
    stream: DataFrame, keys: Sequence[str], counted: DataFrame | None = None
) -> DataFrame:
    """Add to each micro-batch a cumulative count row for every key in it that has ever been duplicated.

    Run the stream in update mode and read its batches with `get_new_deliveries`. The state store holds
    one count per key and never expires it, since a retry can arrive at any time. Unlike
    `dropDuplicates`, this combines duplicates before the shuffle and keeps the earliest delivery.
    `counted` is a cheaper stream of the same records to count, such as the unparsed input.
    """
    keyed_rows = (stream if counted is None else counted).filter(all_not_null(*keys))
    delivery_counts = keyed_rows.groupBy(*keys).agg(
        F.count("*").alias(_TOTAL_DELIVERIES_COLUMN)
    )
    return stream.unionByName(
        delivery_counts.filter(F.col(_TOTAL_DELIVERIES_COLUMN) > 1),
        allowMissingColumns=True,
    )


def get_all_deliveries(batch: DataFrame) -> DataFrame:
    """Return all records of a micro-batch, including duplicates, without its count rows."""
    return batch.filter(F.col(_TOTAL_DELIVERIES_COLUMN).isNull()).drop(
        _TOTAL_DELIVERIES_COLUMN
    )


def get_new_deliveries(
    batch: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the first delivery of each record not seen in an earlier micro-batch. Materialize the batch first.

    A record is new if it has no count row, or if its deliveries in this batch equal its cumulative count.
    If the duplicate keys are few enough to broadcast, only the records with those keys are shuffled.
    """

    def deduplicate_and_drop_seen(df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_deliveries(
            df, keys, order, _tally=F.max(_TOTAL_DELIVERIES_COLUMN)
        )
        is_new = F.col("_tally").isNull() | (F.col("_tally") == F.col("deliveries"))
        return deduplicated.filter(is_new).drop(
            _TOTAL_DELIVERIES_COLUMN, "deliveries", "_tally"
        )

    duplicate_hashes = batch.filter(all_not_null(_TOTAL_DELIVERIES_COLUMN)).select(
        F.xxhash64(*keys).alias("_repeated")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_REPEATS:
        return deduplicate_and_drop_seen(batch)
    hash_matches = F.xxhash64(*keys) == F.col("_repeated")
    possible_duplicates, unique_rows = (
        batch.join(F.broadcast(duplicate_hashes), hash_matches, how)
        for how in ("left_semi", "left_anti")
    )
    return unique_rows.drop(_TOTAL_DELIVERIES_COLUMN).unionByName(
        deduplicate_and_drop_seen(possible_duplicates)
    )
