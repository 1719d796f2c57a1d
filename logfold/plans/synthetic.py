"""Deterministic synthetic transaction logs in the producer format, for load testing the balance jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.instants import timestamp_literal
from logfold.functions.payloads import format_transaction_json
from logfold.sources.datasets import TRANSACTIONS

LOAD_TEST_ACCOUNTS = ("acct_a", "acct_b", "acct_c")


def transactions_from_ticks(
    ticks: DataFrame, seed: int, accounts: Sequence[str]
) -> DataFrame:
    """Generate one transaction per (seq, sent_at) row of a batch or streaming DataFrame.

    Accounts are assigned round-robin. Amounts range from 0 to 99 and are derived from a hash of seed
    and seq, so they do not depend on partitioning or task retries.
    """
    seq = F.col("seq")
    account = F.lit(list(accounts))[(seq % len(accounts)).cast("int")]
    amount = F.pmod(F.xxhash64(F.lit(seed), seq), F.lit(100))
    value = format_transaction_json(account, amount, F.col("sent_at"))
    return ticks.select(
        "seq", account.alias("record_key"), value.alias("record_value"), "sent_at"
    )


def synthetic_transactions(
    spark: SparkSession,
    size: int,
    seed: int = 0,
    accounts: Sequence[str] = LOAD_TEST_ACCOUNTS,
    start: str = "2024-01-01T00:00:00Z",
    interval_ms: int = 100,
) -> DataFrame:
    """Generate a log of `size` records, numbered from 0 and timestamped at fixed intervals from `start`."""
    sent_at = F.timestamp_millis(
        F.unix_millis(timestamp_literal(start)) + F.col("seq") * interval_ms
    )
    return transactions_from_ticks(
        spark.range(size).toDF("seq").withColumn("sent_at", sent_at), seed, accounts
    )


def write_synthetic_transactions(
    spark: SparkSession, size: int, seed: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Write a load-test log of `size` records.

    Returns it as `seq`, `record_key`, `record_value` and `sent_at`. The same seed produces the same rows
    on any cluster.
    """
    return TRANSACTIONS.publish(synthetic_transactions(spark, size, seed), output_dir)


def generate_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a load-test log with as many rows as the stored transaction log, which is read only for its row count."""
    return write_synthetic_transactions(
        spark, TRANSACTIONS.read(spark, data_dir).count(), seed, output_dir
    )
