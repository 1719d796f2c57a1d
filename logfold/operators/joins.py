"""Lookup joins against static tables and as-of joins against changelogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions.nulls import all_not_null
from logfold.operators.ordered import last_non_null, with_running_aggregates
from logfold.operators.skew import find_hot_keys

_SALT = "_salt"
_SALT_INDEX = "_turn"
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    events: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Join possibly skewed events to a lookup table of any size with one row per key.

    Events with a hot key are salted by `spread_by`, columns that vary within a key, and only the lookup
    rows of hot keys are replicated. Spark broadcasts the table only if it is small enough.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup is one of {_LOOKUP_JOIN_TYPES}, not {how!r}.")
    hot_keys = find_hot_keys(events, keys, spread_by)
    if hot_keys is None:
        return events.join(lookup_table, list(keys), how)
    salted_table = lookup_table.withColumn(_SALT, F.explode(hot_keys.all_salts()))
    return (
        events.withColumn(_SALT, hot_keys.salt(spread_by))
        .join(salted_table, [*keys, _SALT], how)
        .drop(_SALT)
    )


def asof_join(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    name: str,
    order: Sequence[str] = ("seq",),
    *,
    ties: Sequence[str] = (),
    inclusive: bool = True,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add a struct `name` to each event with its key's latest change at or before it in `order`, or null.

    The struct holds the change's non-key columns. A change with a null payload still
    matches, so a delete supersedes older versions. Null keys never match.

    ties: tie-breaker columns, present on both sides, for rows of the same side that are equal in `order`.
    inclusive: whether an event matches a change with the same `order` values.
    opening: the initial version of each key, in effect before all input rows; same schema as `changes`.

    Both sides are unioned into one ordered log, so each event matches at most one change.
    """
    version = F.struct(
        *(column for column in changes.columns if column not in keys)
    ).alias(name)
    event_sort_key = 1 if inclusive else -1
    versions = changes.filter(all_not_null(*keys)).select(
        *keys, *order, *ties, version, F.lit(0).alias(_SALT_INDEX)
    )
    combined = events.withColumn(_SALT_INDEX, F.lit(event_sort_key)).unionByName(
        versions, allowMissingColumns=True
    )
    if opening is not None:
        opening = opening.select(*keys, version)
    matched = with_running_aggregates(
        combined,
        keys,
        [*order, _SALT_INDEX, *ties],
        {name: last_non_null(F.col(name))},
        opening=opening,
    )
    return matched.filter(F.col(_SALT_INDEX) == event_sort_key).drop(_SALT_INDEX)


def next_join(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    name: str,
    order: Sequence[str] = ("seq",),
    *,
    ties: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Like `asof_join`, but match the first change at or after each event. `order` and `ties` must hold integers."""

    def get_reversed_names(columns: Sequence[str]) -> list[str]:
        return [f"_reversed_{column}" for column in columns]

    # Unlike negation, the bitwise complement reverses the order of all integers without overflow.
    sort_columns = [*order, *ties]
    reversed_columns = dict(
        zip(
            get_reversed_names(sort_columns),
            map(F.bitwise_not, sort_columns),
            strict=True,
        )
    )
    sides = (
        events.withColumns(reversed_columns),
        changes.withColumns(reversed_columns),
    )
    matched = asof_join(
        *sides,
        keys,
        name,
        get_reversed_names(order),
        ties=get_reversed_names(ties),
        inclusive=inclusive,
    )
    return matched.withColumn(name, F.col(name).dropFields(*reversed_columns)).drop(
        *reversed_columns
    )
