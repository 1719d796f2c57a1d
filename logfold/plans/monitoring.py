"""Monitoring reports for the input logs: data quality, late records and key distribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.instants import micros_between, utc_date
from logfold.functions.nulls import all_not_null
from logfold.functions.text import has_tokens
from logfold.operators.combine import union_with_label
from logfold.operators.deliveries import deduplicate_deliveries
from logfold.operators.ordered import running_max, with_running_aggregates
from logfold.operators.ranking import top_n_per_key
from logfold.plans.records import (
    COLORS,
    line_tokens,
    parse_transactions,
    sent_day,
    valid_transactions,
    valid_votes,
    vote_color,
)
from logfold.sources.datasets import (
    KEYED_LOGS,
    LINES,
    LOGS,
    PROFILES,
    PURCHASES,
    TRANSACTIONS,
    VOTES,
)

LATENESS_LIMITS = {
    "over_minute": timedelta(minutes=1),
    "over_hour": timedelta(hours=1),
    "over_day": timedelta(days=1),
}


def _transaction_outcomes(log: DataFrame) -> DataFrame:
    """Return (sent_day, outcome, records) count deltas that sum to the transaction log's quality report.

    Every row is counted as a retry, then each first delivery is subtracted from the retries and added to its
    actual outcome. This avoids a join back to the log.
    """
    outcome = (
        F.when(F.col("record_value").isNull(), "null_value")
        .when(F.col("reject_reason").isNotNull(), "unreadable")
        .when(F.col("record_key").isNull(), "null_key")
        .otherwise("used")
    )
    classified = parse_transactions(log).select(
        "seq", "record_id", sent_day(), outcome.alias("outcome")
    )
    all_as_retries = log.select(
        sent_day(), F.lit("retry").alias("outcome"), F.lit(1).alias("records")
    )
    correction = F.create_map(F.lit("retry"), F.lit(-1), F.col("outcome"), F.lit(1))
    return all_as_retries.union(
        deduplicate_deliveries(classified, ["record_id"]).select(
            "sent_day", F.explode(correction)
        )
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used and dropped input records per log and day, broken down by drop reason.

    Returns the number of `records` per `log_name`, `sent_day` and `outcome`. A record's outcome is the first
    matching reason for its log, or `used` if none matches:

        text_lines         null_value, no_tokens
        color_votes        null_value, no_comma, bad_color
        bank_transactions  retry, null_value, unreadable, null_key
        user_profiles      null_key, delete
        user_purchases     null_key, null_value
    """
    key_is_null = F.col("record_key").isNull()
    value = F.col("record_value")
    reasons = {
        LINES: F.when(value.isNull(), "null_value").when(
            ~has_tokens(value), "no_tokens"
        ),
        VOTES: (
            F.when(value.isNull(), "null_value")
            .when(~value.contains(","), "no_comma")
            .when(~vote_color().isin(*COLORS), "bad_color")
        ),
        PROFILES: F.when(key_is_null, "null_key").when(value.isNull(), "delete"),
        PURCHASES: F.when(key_is_null, "null_key").when(value.isNull(), "null_value"),
    }
    count_deltas = {
        log.name: log.read(spark, data_dir).select(
            sent_day(),
            reason.otherwise("used").alias("outcome"),
            F.lit(1).alias("records"),
        )
        for log, reason in reasons.items()
    }
    count_deltas[TRANSACTIONS.name] = _transaction_outcomes(
        TRANSACTIONS.read(spark, data_dir)
    )
    grouped = union_with_label("log_name", count_deltas).groupBy(
        "log_name", "sent_day", "outcome"
    )
    return grouped.agg(F.sum("records").alias("records")).filter(F.col("records") > 0)


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-time lateness in each log, to help choose a grace period for windows.

    Lateness is the gap between a record's `sent_at` and the running maximum in its log. Returns one row
    per `log_name` and `sent_day`: the number of `records`, the late counts `over_minute`, `over_hour` and
    `over_day`, and the maximum lateness as `worst_ms`.
    """
    records = union_with_label(
        "log_name",
        {log.name: log.read(spark, data_dir).select("seq", "sent_at") for log in LOGS},
    )
    with_max_time = with_running_aggregates(
        records, ["log_name"], ["seq"], {"clock": running_max(F.col("sent_at"))}
    )
    late_ms = F.call_function(
        "div", micros_between(F.col("sent_at"), F.col("clock")), F.lit(1000)
    )
    late_counts = (
        F.count_if(late_ms > limit // timedelta(milliseconds=1)).alias(name)
        for name, limit in LATENESS_LIMITS.items()
    )
    grouped = with_max_time.groupBy("log_name", sent_day())
    return grouped.agg(
        F.count("*").alias("records"), *late_counts, F.max(late_ms).alias("worst_ms")
    )


def hot_keys(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Find the most frequent grouping or join keys in each application's input.

    Tokens are keyed by word, valid votes by user, and other records by `record_key`.
    Returns the top `size` keys per `log_name`: `place`, `record_key`, `records` and their `share` of the log.
    """
    keys = {
        LINES.name: line_tokens(LINES.read(spark, data_dir)).select(
            F.col("word").alias("record_key")
        ),
        VOTES.name: valid_votes(VOTES.read(spark, data_dir)).select(
            F.col("user_key").alias("record_key")
        ),
    } | {
        log.name: log.read(spark, data_dir)
        .select("record_key")
        .filter(all_not_null("record_key"))
        for log in KEYED_LOGS
    }
    counts = (
        union_with_label("log_name", keys)
        .groupBy("log_name", "record_key")
        .agg(F.count("*").alias("records"))
    )
    totals = counts.groupBy("log_name").agg(F.sum("records").alias("total"))
    return (
        top_n_per_key(
            counts, ["log_name"], [F.desc("records"), F.asc("record_key")], size
        )
        .join(totals, "log_name")
        .select(
            "log_name",
            "place",
            "record_key",
            "records",
            (F.col("records") / F.col("total")).alias("share"),
        )
    )


def new_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily growth in distinct words, voters and accounts, since their tables never evict keys.

    Returns one row per `kind` (`word`, `voter` or `account`) and `first_day` on which any key was first sent:
    that day's `new_keys` and the cumulative `total_keys`.
    """
    occurrences = {
        "word": line_tokens(LINES.read(spark, data_dir)).select("word", "sent_at"),
        "voter": valid_votes(VOTES.read(spark, data_dir)).select("user_key", "sent_at"),
        "account": valid_transactions(TRANSACTIONS.read(spark, data_dir)).select(
            "account", "sent_at"
        ),
    }
    return (
        union_with_label(
            "kind",
            {kind: df.toDF("key", "sent_at") for kind, df in occurrences.items()},
        )
        .groupBy("kind", "key")
        .agg(utc_date(F.min("sent_at")).alias("first_day"))
        .groupBy("kind", "first_day")
        .agg(F.count("*").alias("new_keys"))
        .withColumn(
            "total_keys",
            F.sum("new_keys").over(Window.partitionBy("kind").orderBy("first_day")),
        )
    )
