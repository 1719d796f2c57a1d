"""Jobs that parse the transaction log, repair rejected records and detect anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.binding import bind_once
from logfold.functions.instants import parse_lenient_timestamp
from logfold.functions.json_values import get_member_types
from logfold.functions.nulls import all_not_null
from logfold.functions.payloads import format_transaction_json
from logfold.operators.combine import union_all
from logfold.operators.deliveries import drop_retries
from logfold.operators.joins import lookup_join
from logfold.operators.ranking import lower_medians
from logfold.plans.records import (
    CANONICAL_TRANSACTION_PATTERN,
    parse_transactions,
    rejected_rows,
    sent_day,
    transaction_payload,
    typed_transactions,
    valid_transactions,
)
from logfold.session import cached, materialize
from logfold.sources.datasets import TRANSACTIONS
from logfold.sources.outputs import publish, publish_all

# The payload fields that producers are expected to write, with their JSON types.
EXPECTED_FIELD_TYPES = {"name": "string", "amount": "number", "time": "string"}


def ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw JSON log into a typed table and a quarantine table.

    Well-formed rows go to `transactions`. Malformed rows go to `quarantine` with their raw value and never
    fail the job. Retries and null keys are kept, as this step only checks whether a value can be parsed.
    Returns the union of both tables: `seq`, `account`, and either `name`, `amount` and `time` or a `reject_reason`.
    """
    parsed = parse_transactions(TRANSACTIONS.read(spark, data_dir)).withColumnRenamed(
        "record_key", "account"
    )
    is_rejected = F.col("reject_reason").isNotNull()
    with cached(
        parsed.withColumn("record_value", F.when(is_rejected, F.col("record_value")))
    ) as df:
        accepted = df.filter(~is_rejected).drop("record_value", "reject_reason")
        tables = publish_all(
            {"transactions": accepted, "quarantine": rejected_rows(df)}, output_dir
        )
    return union_all(tables.values()).select(
        "seq", "account", "name", "amount", "time", "reject_reason"
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling the fields and types in the transaction JSON per day.

    Ingestion ignores new fields and coerces any amount, so producer schema changes are only visible here. Every
    JSON object is counted, even if rejected, and an absent expected field has the kind `missing`. Returns one
    row per `sent_day`, `member_name` and `kind`: the number of `records`, their `first_seq`, and whether the
    field and type are `expected`.
    """

    def build_field(name: str, json_type: str) -> Column:
        return F.struct(
            F.lit(name).alias("member_name"), F.lit(json_type).alias("kind")
        )

    def add_missing_fields(observed: Column) -> Column:
        missing = F.array(
            *(build_field(name, "missing") for name in EXPECTED_FIELD_TYPES)
        )
        names = observed["member_name"]
        return F.concat(
            observed,
            F.filter(
                missing, lambda field: ~F.array_contains(names, field["member_name"])
            ),
        )

    value = F.col("record_value")
    expected = F.array(*(build_field(*entry) for entry in EXPECTED_FIELD_TYPES.items()))
    parsed = bind_once(get_member_types(value), add_missing_fields)
    fields = F.when(value.rlike(CANONICAL_TRANSACTION_PATTERN), expected).otherwise(
        parsed
    )
    return (
        TRANSACTIONS.read(spark, data_dir)
        .select(sent_day(), "seq", F.inline(fields))
        .groupBy("sent_day", "member_name", "kind")
        .agg(F.count("*").alias("records"), F.min("seq").alias("first_seq"))
        .withColumn(
            "expected", F.array_contains(expected, F.struct("member_name", "kind"))
        )
    )


def salvage_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair transactions that were rejected only because of a non-standard timestamp format.

    Writes and returns them as clean records, ready to resend: the original `seq`, `record_key` and
    the repaired `record_value`. Retries and null keys are excluded. Resend them with new record ids,
    or they will be dropped as duplicates.
    """
    deduplicated = typed_transactions(drop_retries(TRANSACTIONS.read(spark, data_dir)))
    repaired_value = format_transaction_json(
        F.col("record_key"), F.col("payload.amount"), F.col("time")
    )
    records = (
        deduplicated.filter(
            all_not_null("record_key") & (F.col("reject_reason") == "bad_time")
        )
        .withColumn("payload", transaction_payload(with_name=False))
        .withColumn("time", parse_lenient_timestamp(F.col("payload.time")))
        .filter(all_not_null("time"))
        .select("seq", "record_key", repaired_value.alias("record_value"))
    )
    return publish(records, output_dir)


def misrouted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked transactions whose record key differs from the account name in the payload.

    Balances are aggregated by record key, so they never reveal that a producer set the wrong key. Returns one
    row per `account` and mismatched `name`: the number of booked `transactions`, their `total` and the `last_seq`.
    """
    deduplicated = parse_transactions(drop_retries(TRANSACTIONS.read(spark, data_dir)))
    return (
        deduplicated.filter(F.col("name") != F.col("record_key"))
        .groupBy(F.col("record_key").alias("account"), "name")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("total"),
            F.max("seq").alias("last_seq"),
        )
    )


def _absolute_deviation() -> Column:
    """Return the amount's absolute deviation from the median, as a decimal to avoid 64-bit overflow."""
    return F.abs(F.col("amount").cast("decimal(20,0)") - F.col("typical"))


def compute_median_and_mad(transactions: DataFrame, min_transactions: int) -> DataFrame:
    """Compute the median amount (`typical`) and median absolute deviation (`spread`) per account.

    Accounts with fewer than `min_transactions` transactions are excluded. Both medians are exact and are
    computed from a histogram of the account's amounts.
    """
    histogram = materialize(transactions.groupBy("account", "amount").count())
    eligible = (
        histogram.groupBy("account")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_transactions)
    )
    medians = lower_medians(histogram, ["account"], "amount", "typical").join(
        eligible, "account", "left_semi"
    )
    deviations = (
        lookup_join(histogram, medians, ["account"], spread_by=["amount"])
        .groupBy("account", "typical", _absolute_deviation().alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    return lower_medians(
        materialize(deviations), ["account", "typical"], "distance", "spread"
    )


def unusual_amounts(
    spark: SparkSession, data_dir: str, min_transactions: int = 10, tolerance: int = 10
) -> DataFrame:
    """Flag outlier amounts per account using the median absolute deviation (MAD).

    Returns each valid transaction, including retries, that deviates from its account's median by more than
    `tolerance * max(MAD, 1)`: `seq`, `account`, `amount`, `typical` (the median) and `spread` (the MAD).
    """
    valid = valid_transactions(TRANSACTIONS.read(spark, data_dir))
    transactions = materialize(valid.select("seq", "account", "amount"))
    return (
        lookup_join(
            transactions,
            compute_median_and_mad(transactions, min_transactions),
            ["account"],
        )
        .filter(_absolute_deviation() > tolerance * F.greatest("spread", F.lit(1)))
        .select("seq", "account", "amount", "typical", F.col("spread").cast("bigint"))
    )
