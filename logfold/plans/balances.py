"""Account balances from the transaction log: totals, ledgers, statements and incremental loads.

Accounts are identified by the exact record key; the name in the JSON payload is ignored. Only *booked*
transactions are included: those that have a key and a parsable value and are not retries. Sums are
64-bit integers, and balances can be negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.instants import EPOCH, timestamp_literal, utc_date
from logfold.functions.payloads import format_balance_json
from logfold.operators.ordered import (
    running_max,
    last_non_null,
    row_count,
    with_running_aggregates,
    total,
)
from logfold.plans.records import (
    booked,
    booked_transactions,
    rejected_rows,
    typed_transactions,
)
from logfold.session import cached, materialize, scratch_dir
from logfold.sources.datasets import TRANSACTIONS
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import publish, publish_all

BALANCE_SCHEMA = "account STRING, count BIGINT, balance BIGINT, time TIMESTAMP"


def _balance_time() -> Column:
    """Clamp `time` to the epoch or later, since an account's timestamp starts there and never decreases."""
    return F.greatest("time", timestamp_literal(EPOCH))


def sum_amount_where(condition: Column) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col("amount")).otherwise(0))


def aggregate_balances(transactions: DataFrame) -> DataFrame:
    """Compute each account's count, balance and latest time from batch or streaming transactions."""
    return transactions.groupBy("account").agg(
        F.count("*").alias("count"),
        F.sum("amount").alias("balance"),
        F.max(_balance_time()).alias("time"),
    )


def combine_balances(
    existing: DataFrame, deltas: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Merge two sets of partial balances by account, also computing any `extra_aggregates`."""
    aggregates = (
        F.sum("count").alias("count"),
        F.sum("balance").alias("balance"),
        F.max("time").alias("time"),
    )
    return (
        existing.unionByName(deltas)
        .groupBy("account")
        .agg(*aggregates, *extra_aggregates)
    )


def ledger(
    transactions: DataFrame, opening_balances: DataFrame | None = None
) -> DataFrame:
    """Return each transaction with its account's running count, balance and time, starting from `opening_balances`."""
    aggregates = {
        "count": row_count(),
        "balance": total(F.col("amount")),
        "time": running_max(_balance_time()),
    }
    entries = with_running_aggregates(
        transactions, ["account"], ["seq"], aggregates, opening=opening_balances
    )
    return entries.select("seq", "account", "amount", *aggregates)


def balance_value() -> Column:
    """Serialize a balance row to its published JSON `record_value`."""
    return format_balance_json(F.col("count"), F.col("balance"), F.col("time")).alias(
        "record_value"
    )


def bank_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill every account's balance from the full transaction log.

    Writes and returns the `balances` table: per `account`, the `count` of booked transactions, their
    sum as `balance`, and the latest payload `time` (no earlier than the Unix epoch). Malformed rows go to
    the `quarantine` table with their raw value and a reject reason. A rerun overwrites both tables.
    """
    with cached(typed_transactions(TRANSACTIONS.read(spark, data_dir))) as parsed:
        tables = {
            "balances": aggregate_balances(booked(parsed)),
            "quarantine": rejected_rows(parsed),
        }
        return publish_all(tables, output_dir)["balances"]


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every account's ledger.

    Returns one row per booked transaction with its `seq`, `account` and `amount`, and the account's running
    `count`, `balance` and `time`. Late-arriving transactions are applied in log order.
    """
    return ledger(
        materialize(
            booked_transactions(TRANSACTIONS.read(spark, data_dir)).drop("sent_at")
        )
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive ledger entries with a negative running balance.

    Returns one row per episode: `account`, `start_seq`, the number of `transactions`, the `lowest`
    balance, and the `recovered_seq` that ended it (null if the account is still overdrawn).
    """
    is_overdrawn = F.col("balance") < 0
    was_overdrawn = F.col("balance") < F.col("amount")
    entries = balance_history(spark, data_dir).select(
        "account", "seq", "amount", "balance"
    )
    overdraft_entries = materialize(entries.filter(is_overdrawn | was_overdrawn))
    start_seq = last_non_null(F.when(~was_overdrawn, F.col("seq")))
    return (
        with_running_aggregates(
            overdraft_entries, ["account"], ["seq"], {"start_seq": start_seq}
        )
        .groupBy("account", "start_seq")
        .agg(
            F.count_if(is_overdrawn).alias("transactions"),
            F.min("balance").alias("lowest"),
            F.max(F.when(~is_overdrawn, F.col("seq"))).alias("recovered_seq"),
        )
    )


def daily_account_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily statements per account, grouping transactions by the UTC date of their payload time.

    Returns one row per `account` and `statement_day` with any `transactions`: the `opening` balance,
    `credits`, `debits` (zero or negative) and the `closing` balance. Each account's window partition has
    one row per day, regardless of transaction volume.
    """
    amount = F.col("amount")
    daily_totals = (
        booked_transactions(TRANSACTIONS.read(spark, data_dir))
        .groupBy("account", utc_date(F.col("time")).alias("statement_day"))
        .agg(
            F.count("*").alias("transactions"),
            sum_amount_where(amount > 0).alias("credits"),
            sum_amount_where(amount < 0).alias("debits"),
        )
    )
    net_change = F.col("credits") + F.col("debits")
    statements = (
        daily_totals.withColumn(
            "closing",
            F.sum(net_change).over(
                Window.partitionBy("account").orderBy("statement_day")
            ),
        )
        .withColumn("opening", F.col("closing") - net_change)
        .select(
            "account",
            "statement_day",
            "transactions",
            "opening",
            "credits",
            "debits",
            "closing",
        )
    )
    return publish(statements, output_dir)


def restated_balances(
    spark: SparkSession, data_dir: str, close: str = "2024-03-01T00:00:00Z"
) -> DataFrame:
    """Compute balances at period close, both as originally reported and as restated for backdated transactions.

    Returns one row per `account` with a payload time before `close`: the `reported` sum of transactions sent
    before the close, the `restated` sum including those sent later, and the count of `backdated` transactions.
    """
    sent_before_close = F.col("sent_at") < timestamp_literal(close)
    return (
        booked_transactions(TRANSACTIONS.read(spark, data_dir))
        .filter(F.col("time") < timestamp_literal(close))
        .groupBy("account")
        .agg(
            sum_amount_where(sent_before_close).alias("reported"),
            F.sum("amount").alias("restated"),
            F.count_if(~sent_before_close).alias("backdated"),
        )
    )


def balance_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `merge_load`. Its batch IDs are the IDs of the applied loads."""
    return KeyedTable(
        spark, path, ["account"], f"{BALANCE_SCHEMA}, first_load INT, last_load INT"
    )


def merge_load(table: KeyedTable, transactions: DataFrame, load_id: int) -> bool:
    """Merge one load of booked transactions into the balance table. Return False if it was already applied."""
    last_load_id = table.last_batch() or 0
    if 1 <= load_id <= last_load_id:
        return False
    if load_id != last_load_id + 1:
        raise ValueError(
            f"Loads are numbered from 1 without gaps; the next is {last_load_id + 1}, not {load_id}."
        )
    load_totals = aggregate_balances(transactions).withColumns(
        {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
    )
    audit_aggregates = (
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    with cached(load_totals) as deltas:
        table.upsert(
            combine_balances(table.lookup(deltas), deltas, *audit_aggregates), load_id
        )
    return True


def merge_balance_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[str] = ("2024-03-18T00:00:00Z", "2024-03-25T00:00:00Z"),
    resent_loads: Sequence[int] = (2,),
) -> DataFrame:
    """Build the balance table from incremental loads, without recomputing history.

    Load 1 contains the transactions sent before the first of `load_starts`, and so on. Each load is an atomic
    upsert that inserts new accounts, increments existing ones and records the load ID as applied.
    `resent_loads` are resubmitted at the end to simulate scheduler retries, and have no effect.

    Returns the stored table: `account`, `count`, `balance`, `time`, and the `first_load` and `last_load`
    that modified the account.
    """
    table = balance_table(spark, output_dir or scratch_dir(spark, "balances"))
    load_id_expr = sum(
        (
            (F.col("sent_at") >= timestamp_literal(start)).cast("int")
            for start in load_starts
        ),
        F.lit(1),
    )
    transactions = booked_transactions(TRANSACTIONS.read(spark, data_dir))
    loads = materialize(
        transactions.select("account", "amount", "time", load_id_expr.alias("load")),
        "load",
    )
    for load_id in (*range(1, len(load_starts) + 2), *resent_loads):
        merge_load(table, loads.filter(F.col("load") == load_id), load_id)
    return table.read()
