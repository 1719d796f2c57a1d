"""Streaming account balance applications. Each deduplicates retried transactions, however late they arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.ranking import global_top_n
from logfold.plans.balances import balance_value, ledger, aggregate_balances
from logfold.sources.datasets import TRANSACTIONS
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import read_log, read_table
from logfold.streaming.booking import start_booking
from logfold.streaming.keyed_state import (
    update_state_by_key,
    decode_versioned_value,
    encode_versioned_value,
)
from logfold.streaming.micro_batch import MicroBatch, multiplex_streams
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import AVAILABLE_NOW, Source, StreamOptions, run_batches

BALANCE_RECORD_SCHEMA = "record_key STRING, record_value STRING"
OVERDRAFT_ALERT_SCHEMA = "seq BIGINT, account STRING, alert STRING, balance BIGINT"
LEADERBOARD_SCHEMA = "place INT, account STRING, balance BIGINT"

# Number of ranked accounts buffered beyond the top N to replace any that drop off the leaderboard.
RUNNERS_UP = 1000


def _balance_records(balances: DataFrame, *extra_columns: str) -> DataFrame:
    return balances.select(
        *extra_columns, F.col("account").alias("record_key"), balance_value()
    )


def run_balances(
    spark: SparkSession,
    source: Source,
    output: str,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Publish each account's updated balance as JSON, counting every transaction exactly once.

    `output` is a changelog keyed by account. One query writes deduplicated transactions to a log under
    the checkpoint, and another aggregates that log. Spark allows only one update-mode aggregation per
    query, so splitting them lets both use the state store.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.publish_changes(_balance_records(batch.rows), output, ["record_key"])

    booked = start_booking(spark, source, quarantine, checkpoint, options)
    return booked.feed(
        partial(
            run_batches,
            aggregate_balances(booked.rows),
            process_batch,
            f"{checkpoint}/totals",
        ),
        options,
    )


def read_balances(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest record per account from the `run_balances` changelog and parse its count and balance."""
    records = KeyedTable(spark, output, ["record_key"], BALANCE_RECORD_SCHEMA).read()
    parsed_df = records.withColumn(
        "totals", F.from_json("record_value", "count BIGINT, balance BIGINT")
    )
    return parsed_df.select(
        F.col("record_key").alias("account"), "totals.*", "record_value"
    )


def exactly_once_balance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_balances`, with restarts and one crash before a commit.

    Returns each `account` with its `count`, its `balance` and its last published JSON as `record_value`.
    """
    paths = replay_folders(
        spark, work_dir, "transactions", "balances", "quarantine", "checkpoint"
    )
    source, output, quarantine, checkpoint = paths
    start_queries = partial(run_balances, spark, source, output, quarantine, checkpoint)
    replay({source: TRANSACTIONS.read(spark, data_dir)}, start_queries, crash_on=output)
    return read_balances(spark, output)


def _run_ledgers(
    booked: DataFrame,
    publish: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Transform each batch's ledger entries with `publish` and append the result to `output`.

    Opening balances come from the state store.
    """
    versioned_time = encode_versioned_value(booked, F.unix_micros("time"), order="time")
    deltas = booked.select(
        "account",
        F.lit(1).alias("count"),
        F.col("amount").alias("balance"),
        versioned_time.alias("time"),
    )
    opening_balances = update_state_by_key(
        deltas, "account", checkpoint, sums=["count", "balance"], maxima=["time"]
    ).select(
        "account",
        F.col("previous_count").alias("count"),
        F.col("previous_balance").alias("balance"),
        F.timestamp_micros(
            decode_versioned_value("previous_time").cast("bigint")
        ).alias("time"),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(publish(ledger(*batch.sides())), output)

    return run_batches(
        multiplex_streams(
            transactions=booked.drop("sent_at"), opening=opening_balances
        ),
        process_batch,
        checkpoint,
        options,
    )


def run_balance_history(
    spark: SparkSession,
    source: Source,
    output: str,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append the running balance as JSON for every booked transaction, exactly once.

    Each batch's ledger starts from the stored balances, so the log should arrive in order.
    """

    def build_balance_updates(entries: DataFrame) -> DataFrame:
        return _balance_records(entries, "seq")

    booked = start_booking(spark, source, quarantine, checkpoint, options)
    return booked.feed(
        partial(
            _run_ledgers,
            booked.rows,
            build_balance_updates,
            output,
            f"{checkpoint}/ledgers",
        ),
        options,
    )


def balance_history_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_balance_history`, with restarts and one crash before a commit.

    Returns every balance update: the transaction's `seq` and `record_key`, and the JSON balance as `record_value`.
    """
    paths = replay_folders(
        spark, work_dir, "transactions", "ledger", "quarantine", "checkpoint"
    )
    source, output, quarantine, checkpoint = paths
    start_queries = partial(
        run_balance_history, spark, source, output, quarantine, checkpoint
    )
    replay({source: TRANSACTIONS.read(spark, data_dir)}, start_queries, crash_on=output)
    return read_log(spark, output, f"seq BIGINT, {BALANCE_RECORD_SCHEMA}")


def run_overdraft_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append an alert whenever a transaction takes an account into or out of overdraft.

    Every ledger entry is checked, so an overdraft that clears within the same batch is also reported.
    """
    is_overdrawn = F.col("balance") < 0
    was_overdrawn = F.col("balance") < F.col("amount")
    alert = F.when(is_overdrawn, "overdrawn").otherwise("recovered").alias("alert")

    def build_alerts(entries: DataFrame) -> DataFrame:
        return entries.filter(is_overdrawn != was_overdrawn).select(
            "seq", "account", alert, "balance"
        )

    booked = start_booking(spark, source, quarantine, checkpoint, options)
    return booked.feed(
        partial(
            _run_ledgers, booked.rows, build_alerts, output, f"{checkpoint}/ledgers"
        ),
        options,
    )


def overdraft_alerts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_overdraft_alerts`, with restarts.

    Returns every `alert` (`overdrawn` or `recovered`) with the transaction's `seq`, its `account` and the
    resulting `balance`.
    """
    paths = replay_folders(
        spark, work_dir, "transactions", "alerts", "quarantine", "checkpoint"
    )
    source, output, *_ = paths
    replay(
        {source: TRANSACTIONS.read(spark, data_dir)},
        partial(run_overdraft_alerts, spark, *paths),
    )
    return read_log(spark, output, OVERDRAFT_ALERT_SCHEMA)


def _upsert_balances(balances: DataFrame, changed: DataFrame) -> DataFrame:
    return (
        balances.join(changed, "account", "left_anti")
        .select(*changed.columns)
        .union(changed)
    )


def _leaderboard_candidates(batch: MicroBatch, checkpoint: str, size: int) -> DataFrame:
    """Apply a batch of updates and return the top balances with consecutive ranks: at least `size`, if available.

    `others_follow` indicates whether any accounts are omitted. All omitted accounts rank below the last
    candidate, so an updated balance has an exact rank unless it also falls below that cutoff.
    """
    previous_candidates = batch.previous(
        batch.state("front"), f"{LEADERBOARD_SCHEMA}, others_follow BOOLEAN"
    )
    changed = batch.stored_rows()
    cutoff_row = previous_candidates.orderBy(F.desc("place")).first()
    candidates = _upsert_balances(previous_candidates, changed)
    is_truncated = bool(cutoff_row and cutoff_row.others_follow)
    if is_truncated:
        wins_tie = (F.col("balance") == cutoff_row.balance) & (
            F.col("account") <= cutoff_row.account
        )
        candidates = candidates.filter(
            (F.col("balance") > cutoff_row.balance) | wins_tie
        )
        if candidates.count() < size:
            state_df = (
                batch.spark.read.format("statestore")
                .option("batchId", batch.number - 1)
                .load(checkpoint)
            )
            candidates = _upsert_balances(
                state_df.select("key.account", F.col("value.sum").alias("balance")),
                changed,
            )
    ranked_df = global_top_n(
        candidates, [F.desc("balance"), F.asc("account")], size + RUNNERS_UP
    )
    return ranked_df.withColumn(
        "others_follow", F.lit(is_truncated or candidates.count() > size + RUNNERS_UP)
    )


def run_top_balances(
    spark: SparkSession,
    source: Source,
    output: str,
    quarantine: str,
    checkpoint: str,
    size: int = 100,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain a leaderboard of the top `size` accounts by balance.

    Balances are aggregated in the state store. Each batch ranks only its updated balances against the current
    leaders and a buffer of `RUNNERS_UP` accounts. The full store is scanned only when debits exhaust that buffer.
    """
    totals_checkpoint = f"{checkpoint}/totals"

    def process_batch(batch: MicroBatch) -> None:
        candidates = batch.cache(
            _leaderboard_candidates(batch, totals_checkpoint, size)
        )
        batch.replace(candidates, batch.state("front"))
        batch.replace(
            candidates.filter(F.col("place") <= size).drop("others_follow"), output
        )

    booked = start_booking(spark, source, quarantine, checkpoint, options)
    totals = booked.rows.groupBy("account").agg(F.sum("amount").alias("balance"))
    return booked.feed(
        partial(run_batches, totals, process_batch, totals_checkpoint), options
    )


def top_balances_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction log through `run_top_balances`, with restarts.

    Returns the stored leaderboard: `place` (1-based rank), `account` and `balance`. Ties are broken by account.
    """
    paths = replay_folders(
        spark, work_dir, "transactions", "leaders", "quarantine", "checkpoint"
    )
    source, output, quarantine, checkpoint = paths
    start_queries = partial(
        run_top_balances, spark, source, output, quarantine, checkpoint
    )
    replay({source: TRANSACTIONS.read(spark, data_dir)}, start_queries)
    return read_table(spark, output, LEADERBOARD_SCHEMA)
