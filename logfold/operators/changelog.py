"""Reading a changelog as a table, and counting the table's members per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.nulls import present
from logfold.operators.ordered import row_count, running, total, with_previous
from logfold.session import materialize


def latest_by_key(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    **extras: Column,
) -> DataFrame:
    """Each key's row with the highest `order`, deletes included, plus any named aggregates.

    `order` must tell a key's rows apart. Every task reduces its rows to one per key before the shuffle.
    """
    position = F.struct(*order) if len(order) > 1 else F.col(order[0])
    latest = changes.groupBy(*keys).agg(
        *(
            F.max_by(column, position).alias(column)
            for column in changes.columns
            if column not in keys
        ),
        *(aggregate.alias(name) for name, aggregate in extras.items()),
    )
    return latest.select(*changes.columns, *extras)


def newer_changes(
    changes: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The changes whose `seq` is above that of their key's stored row, which is added as `replaced`.

    Both sides hold one row per key. `replaced` is null for a new key.
    """
    replaced = stored.select(*keys, F.struct(*stored.columns).alias("replaced"))
    is_newer = F.col("replaced").isNull() | (F.col("seq") > F.col("replaced.seq"))
    return changes.join(replaced, list(keys), "left").filter(is_newer)


def regroup_count(
    changes: DataFrame, key: str, group: str, groups: Sequence[str]
) -> DataFrame:
    """Per group ever named, the `count` of keys whose latest change names it; 0 if all have left.

    Every change names one of the few `groups`. A key is reduced to its last seq in each of them,
    which one hash aggregation can do, and belongs to the group with the greatest.
    """
    last_seqs = (
        F.max(F.when(F.col(group) == name, F.col("seq")))
        for name in dict.fromkeys(groups)
    )
    members = changes.groupBy(key).agg(F.array(*last_seqs).alias("last_seqs"))
    by_group = F.map_from_arrays(F.array_distinct(F.lit(list(groups))), "last_seqs")
    return (
        members.select(
            F.array_max("last_seqs").alias("latest"),
            F.explode(by_group).alias(group, "seq"),
        )
        .filter(present("seq"))
        .groupBy(group)
        .agg(F.count_if(F.col("seq") == F.col("latest")).alias("count"))
    )


def regroup_history(
    changes: DataFrame,
    key: str,
    group: str,
    *,
    opening_groups: DataFrame | None = None,
    opening_counts: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Every revision of `regroup_count`, as (seq, sub, group, count) and the group's `revision` number from 1.

    A change first lowers its key's previous group (`sub` 0), then raises the new one (`sub` 1),
    even if both are the same. To continue earlier work, pass each key's group and each group's
    count and revision as they stood. `keep` stores the steps, which are read more than once.
    """
    moves = with_previous(
        changes.select(key, group, "seq"),
        [key],
        ["seq"],
        [group],
        opening=opening_groups,
    )
    steps = moves.select(
        "seq", F.posexplode(F.array(f"previous.{group}", group)).alias("sub", group)
    )
    steps = keep(steps.filter(present(group)))
    folds = {
        "count": total(F.when(F.col("sub") == 0, -1).otherwise(1)),
        "revision": row_count(),
    }
    return running(steps, [group], ["seq", "sub"], folds, opening=opening_counts)


def table_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], removed: str
) -> DataFrame:
    """The changelog from one table to another: new and altered rows, and those that are gone.

    A row that is gone keeps only its keys and has the added column `removed` set.
    """
    payload = F.struct(*(column for column in after.columns if column not in keys))
    old = before.select(*keys, payload.alias("_old"))
    new = after.select(*keys, payload.alias("_new"))
    changed = old.join(new, list(keys), "full").filter(
        ~F.col("_old").eqNullSafe(F.col("_new"))
    )
    return changed.select(*keys, "_new.*", F.col("_new").isNull().alias(removed))
