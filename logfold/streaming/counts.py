"""Count changelogs and their incremental maintenance as group membership changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.nulls import all_not_null
from logfold.functions.payloads import decode_count, encode_count
from logfold.sources.keyed_table import KeyedTable
from logfold.streaming.keyed_state import (
    update_state_by_key,
    decode_versioned_value,
    encode_versioned_value,
)
from logfold.streaming.micro_batch import MicroBatch
from logfold.streaming.runner import StreamOptions, run_batches

COUNT_RECORD_SCHEMA = "record_key STRING, record_value BINARY"


def encode_count_records(counts: DataFrame, key: str) -> DataFrame:
    """Encode counts as keyed records with 8-byte big-endian values."""
    return counts.select(
        F.col(key).alias("record_key"),
        encode_count(F.col("count")).alias("record_value"),
    )


def _decode_count_records(records: DataFrame, key: str) -> DataFrame:
    return records.select(
        F.col("record_key").alias(key),
        decode_count(F.col("record_value")).alias("count"),
    )


def read_counts(spark: SparkSession, output: str, key: str) -> DataFrame:
    """Read the latest count for each key from a changelog, as (key, count)."""
    return _decode_count_records(
        KeyedTable(spark, output, ["record_key"], COUNT_RECORD_SCHEMA).read(), key
    )


def membership_deltas(
    member_state: DataFrame, old_group: Column, new_group: Column
) -> DataFrame:
    """Return (record_key, step) deltas for each member: -1 for `old_group` and +1 for `new_group`, skipping nulls."""
    exploded_groups = member_state.select(
        F.posexplode(F.array(old_group, new_group)).alias("enters", "record_key")
    )
    return exploded_groups.filter(all_not_null("record_key")).select(
        "record_key", (2 * F.col("enters") - 1).alias("step")
    )


def run_group_counts(
    changes: DataFrame, output: str, checkpoint: str, options: StreamOptions
) -> StreamingQuery:
    """Publish the member count per group from a stream of (member, group, seq) changes, which may be out of order.

    A member's latest change removes it from its old group and adds it to the new one, unless that is null.
    A group's count is published whenever a batch references the group or removes a member from it, even if the
    count is 0. Both group membership and the counts are kept in the state store.
    """
    versioned_changes = changes.select(
        "member", encode_versioned_value(changes, "group").alias("choice")
    )
    member_state = update_state_by_key(
        versioned_changes,
        "member",
        checkpoint,
        maxima=["choice"],
        feeds_aggregation=True,
    )
    updated_members = member_state.filter(
        ~F.col("choice").eqNullSafe(F.col("previous_choice"))
    )
    zero_deltas = changes.filter(all_not_null("group")).select("group", F.lit(0))
    deltas = membership_deltas(
        updated_members,
        decode_versioned_value("previous_choice"),
        decode_versioned_value("choice"),
    ).union(zero_deltas)

    def process_batch(batch: MicroBatch) -> None:
        batch.publish_changes(
            encode_count_records(batch.rows, "record_key"), output, ["record_key"]
        )

    return run_batches(
        deltas.groupBy("record_key").agg(F.sum("step").alias("count")),
        process_batch,
        checkpoint,
        options,
    )
