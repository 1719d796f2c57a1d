"""Export tables as keyed records in the formats that existing consumers read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.instants import timestamp_literal
from logfold.functions.payloads import encode_count, format_transaction_json
from logfold.operators.combine import union_with_label
from logfold.plans.colors import count_colors
from logfold.plans.records import booked_transactions, profile_changes
from logfold.plans.words import count_words
from logfold.sources.datasets import LINES, PROFILES, TRANSACTIONS, VOTES
from logfold.sources.outputs import publish, publish_all


def export_count_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the word and color counts as binary records.

    Writes the tables `word_counts` and `color_counts`, with UTF-8 keys and 8-byte big-endian counts.
    Returns the records as read back: their `topic`, and their bytes as `key_hex` and `value_hex`.
    """

    def serialize_counts(counts: DataFrame, key_col: str) -> DataFrame:
        return counts.select(
            F.col(key_col).cast("binary").alias("key"),
            encode_count(F.col("count")).alias("value"),
        )

    topics = {
        "word_counts": serialize_counts(
            count_words(LINES.read(spark, data_dir)), "word"
        ),
        "color_counts": serialize_counts(
            count_colors(VOTES.read(spark, data_dir)), "color"
        ),
    }
    published = union_with_label("topic", publish_all(topics, output_dir))
    return published.select(
        "topic", F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex")
    )


def export_transaction_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the booked transactions as normalized JSON records in the producers' format.

    Writes and returns `seq`, `record_key` and a `record_value` whose name is the account, whose amount is
    an integer, and whose time is the payload timestamp at millisecond precision.
    """
    account = F.col("account")
    payload = format_transaction_json(account, F.col("amount"), F.col("time"))
    transactions = booked_transactions(TRANSACTIONS.read(spark, data_dir))
    return publish(
        transactions.select(
            "seq", account.alias("record_key"), payload.alias("record_value")
        ),
        output_dir,
    )


def export_profile_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2024-03-18T00:00:00Z",
) -> DataFrame:
    """Export the changes needed to update a snapshot of the profile table taken at `since`.

    Writes and returns one row per `record_key` whose profile differs: a `change_type` of `insert`, `update`
    or `delete`, and the new `record_value`, null for a delete. A single aggregation computes both the
    snapshot value and the current value of each key.
    """
    snapshot_seq = F.when(F.col("sent_at") < timestamp_literal(since), F.col("seq"))
    states = (
        profile_changes(PROFILES.read(spark, data_dir))
        .groupBy("record_key")
        .agg(
            F.max_by("record_value", snapshot_seq).alias("old"),
            F.max_by("record_value", "seq").alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed = states.filter(~old.eqNullSafe(new))
    records = changed.select(
        "record_key", change_type.alias("change_type"), new.alias("record_value")
    )
    return publish(records, output_dir)
