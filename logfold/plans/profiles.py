"""Build a current snapshot, a compacted log, a version history and an audit trail from the profile changelog.

Each record replaces the user's entire profile, and a null value (tombstone) deletes the user. An empty
string is a valid profile. Records with a null key are ignored.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.instants import duration_to_micros, micros_between
from logfold.functions.nulls import all_not_null
from logfold.functions.profiles import fields
from logfold.operators.changelog import latest_by_key
from logfold.operators.ordered import with_running_aggregates, total, with_previous
from logfold.plans.records import profile_changes
from logfold.session import materialize
from logfold.sources.datasets import PROFILES
from logfold.sources.outputs import publish


def last_changes(profiles: DataFrame) -> DataFrame:
    """Return each user's latest change as (record_key, record_value, seq), including deletes."""
    return latest_by_key(
        profile_changes(profiles).select("record_key", "record_value", "seq"),
        ["record_key"],
    )


def effective_changes(profiles: DataFrame) -> DataFrame:
    """Return profile changes with the previous value as `old_value`, excluding no-op changes."""
    changes = with_previous(
        profile_changes(profiles), ["record_key"], ["seq"], ["record_value"]
    )
    changes = changes.select(
        "seq",
        "record_key",
        "record_value",
        F.col("previous.record_value").alias("old_value"),
    )
    return changes.filter(~F.col("record_value").eqNullSafe(F.col("old_value")))


def current_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup table of current user profiles.

    Returns each `record_key` whose latest change is not a delete, with that change's `record_value` and `seq`.
    """
    return publish(
        last_changes(PROFILES.read(spark, data_dir)).filter(
            all_not_null("record_value")
        ),
        output_dir,
    )


def compact_profile_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_deletes: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compact the changelog to the latest record per key and publish it atomically as a new version.

    Tombstones sent within `keep_deletes` of the log's newest record are retained so that lagging consumers
    still see the delete. Returns the retained rows, each with the number of rows it `superseded`.
    """
    profiles = PROFILES.read(spark, data_dir)
    age = micros_between(F.col("sent_at"), profiles.select(F.max("sent_at")).scalar())
    latest = latest_by_key(
        profile_changes(profiles), ["record_key"], superseded=F.count("*") - 1
    )
    return publish(
        latest.filter(
            F.col("record_value").isNotNull()
            | (age <= duration_to_micros(keep_deletes))
        ),
        output_dir,
    )


def profile_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every profile version with its validity range (SCD Type 2), for point-in-time lookups.

    Returns one row per `record_key` and 1-based `version_no`, with the `record_value` valid over
    [`from_seq`, `to_seq`) and whether it was `ended_by` an `update` or a `delete`. Both `to_seq` and
    `ended_by` are null for a current version. No-op updates do not create a version.

    Each change closes the previous version, if any, and opens a new one unless it is a delete. Grouping by
    version number combines each version's start and end into one row.
    """
    opens_version = F.col("record_value").isNotNull()
    closes_version = F.col("old_value").isNotNull()
    changes = materialize(
        effective_changes(PROFILES.read(spark, data_dir))
        .withColumn("ends", closes_version)
        .drop("old_value")
    )
    numbered = with_running_aggregates(
        changes, ["record_key"], ["seq"], {"started": total(opens_version.cast("int"))}
    )

    opened_version = F.when(opens_version, F.col("started"))
    closed_version = F.when(F.col("ends"), F.col("started") - opens_version.cast("int"))
    bounds = numbered.select(
        "*",
        F.posexplode(F.array(opened_version, closed_version)).alias(
            "is_end", "version_no"
        ),
    )
    is_end = F.col("is_end") == 1
    versions = (
        bounds.filter(all_not_null("version_no"))
        .groupBy("record_key", "version_no")
        .agg(
            F.min("seq").alias("from_seq"),
            F.max(F.when(is_end, F.col("seq"))).alias("to_seq"),
            F.min_by("record_value", "seq").alias("record_value"),
            F.max(
                F.when(is_end & opens_version, "update").when(is_end, "delete")
            ).alias("ended_by"),
        )
    )
    columns = (
        "record_key",
        "from_seq",
        "to_seq",
        "version_no",
        "record_value",
        "ended_by",
    )
    return publish(versions.select(*columns), output_dir)


def profile_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each user's consecutive profiles to build an audit trail of added, changed and removed fields.

    Returns one row per change and differing field: `seq`, `field_name`, `record_key`, `old_text` and
    `new_text`. The last two are null where the field is absent. A delete removes every field.
    """
    field_pairs = F.map_zip_with(
        fields(F.col("old_value")),
        fields(F.col("record_value")),
        lambda _, old, new: F.struct(old.alias("old_text"), new.alias("new_text")),
    )
    return (
        effective_changes(PROFILES.read(spark, data_dir))
        .select(
            "seq", "record_key", F.explode(field_pairs).alias("field_name", "texts")
        )
        .select("seq", "field_name", "record_key", "texts.*")
        .filter(~F.col("old_text").eqNullSafe(F.col("new_text")))
    )
