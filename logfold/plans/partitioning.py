"""Key distribution across topic partitions, and co-partitioning of topics.

A broker guarantees ordering only within a partition. Ledgers and lookups need all records for a key in one
partition, and partition-wise joins need that partition to be the same in every topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.nulls import all_not_null
from logfold.operators.ordered import row_count, with_running_aggregates
from logfold.plans.archive import topic_folder
from logfold.session import materialize
from logfold.sources.datasets import ARCHIVE

# Topics keyed by user. Keys in the other topics are not meaningful.
KEYED_TOPICS = ("transactions", "profiles", "purchases")


def partition_for_key(key: Column, partitions: int) -> Column:
    """Hash a key to a partition using the first four bytes of its MD5, which producers in any language can compute."""
    return F.conv(F.md5(key).substr(1, 8), 16, 10).cast("bigint") % partitions


def key_placement_stats(records: DataFrame) -> DataFrame:
    """Count distinct `records` per topic and non-null key, and those outside its most common partition (`strays`)."""
    return (
        records.filter(all_not_null("key_bytes"))
        .groupBy("topic", "key_bytes", "partition_id")
        .agg(F.count_distinct("log_offset").alias("held"))
        .groupBy("topic", "key_bytes")
        .agg(
            F.sum("held").alias("records"),
            (F.sum("held") - F.max("held")).alias("strays"),
        )
    )


def key_placement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic for keys that span multiple partitions and therefore have no ordering guarantee.

    Returns one row per `topic` with non-null keys, with counts of `keys`, their `records`, keys that span
    partitions (`split_keys`), and records outside their key's most common partition (`strays`). The last two
    are 0 in a correctly partitioned topic.
    """
    by_topic = key_placement_stats(ARCHIVE.read(spark, data_dir)).groupBy("topic")
    return by_topic.agg(
        F.count("*").alias("keys"),
        F.sum("records").alias("records"),
        F.count_if(F.col("strays") > 0).alias("split_keys"),
        F.sum("strays").alias("strays"),
    )


def copartition_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 12,
    topics: Sequence[str] = KEYED_TOPICS,
) -> DataFrame:
    """Repartition keyed topics so that each key maps to the same single partition in every topic.

    Writes and returns an archive with the standard schema, in one directory per topic. Records are deduplicated
    and keep their timestamps and bytes. Offsets are reassigned from 0 in log order, so a replay produces the
    same balances and lookups. Records with a null key are distributed by their original offset.
    """
    if partitions < 1:
        raise ValueError(f"A topic needs at least one partition, not {partitions}.")
    archive = ARCHIVE.read(spark, data_dir).filter(F.col("topic").isin(list(topics)))
    target = F.coalesce(
        partition_for_key(F.col("key_bytes"), partitions),
        F.pmod("log_offset", F.lit(partitions)),
    )
    assigned = materialize(archive.distinct().withColumn("target", target))
    numbered = with_running_aggregates(
        assigned,
        ["topic", "target"],
        ["logged_at", "partition_id", "log_offset"],
        {"place": row_count()},
    )
    repartitioned = numbered.withColumns(
        {"partition_id": F.col("target"), "log_offset": F.col("place") - 1}
    )
    return ARCHIVE.publish(
        repartitioned.select(*archive.columns, topic_folder().alias("log")),
        output_dir,
        "log",
    ).drop("log")
