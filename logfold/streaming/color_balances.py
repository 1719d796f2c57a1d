"""A streaming table-table join of account balances with their owners' favorite colors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.combine import union_and_sum, union_all
from logfold.plans.records import COLORS, valid_votes
from logfold.sources.datasets import TRANSACTIONS, VOTES
from logfold.sources.keyed_table import KeyedTable
from logfold.streaming.booking import start_booking
from logfold.streaming.keyed_state import (
    update_state_by_key,
    decode_versioned_value,
    encode_versioned_value,
)
from logfold.streaming.micro_batch import MicroBatch, multiplex_streams
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

COLOR_BALANCE_SCHEMA = "color STRING, accounts BIGINT, balance BIGINT"


def _owner_totals(events: DataFrame) -> DataFrame:
    """Compute running totals per owner (null `account`) and per account. A vote also emits its user's row."""
    grouping_levels = F.explode(
        F.array_distinct(F.array("account", F.lit(None)))
    ).alias("level")
    return (
        events.select("*", grouping_levels)
        .groupBy("user_key", F.col("level").alias("account"))
        .agg(
            F.count("amount").alias("transactions"),
            F.zeroifnull(F.sum("amount")).alias("balance"),
            F.size(F.collect_set("account")).alias("accounts"),
        )
    )


def _color_balance_deltas(
    transactions_df: DataFrame, totals: DataFrame, color_state: DataFrame
) -> DataFrame:
    """Return per-color deltas that retract each affected owner's pre-batch totals and add their post-batch totals."""
    account_deltas = transactions_df.groupBy("account").agg(
        F.count("*").alias("added"), F.sum("amount").alias("moved")
    )
    is_new_account = F.col("transactions") == F.col("added")
    deltas_by_owner = totals.join(account_deltas, "account").groupBy("user_key")
    owners = (
        totals.filter(F.col("account").isNull())
        .join(
            deltas_by_owner.agg(
                F.count_if(is_new_account).alias("opened"),
                F.sum("moved").alias("moved"),
            ),
            "user_key",
            "left",
        )
        .fillna(0, ["opened", "moved"])
        .join(color_state, "user_key")
    )

    def build_delta(choice_column: str, accounts: Column, balance: Column) -> Column:
        color = F.coalesce(decode_versioned_value(choice_column), F.lit("none"))
        return F.struct(
            color.alias("color"),
            accounts.cast("bigint").alias("accounts"),
            balance.alias("balance"),
        )

    retraction = build_delta(
        "previous_choice",
        F.col("opened") - F.col("accounts"),
        F.col("moved") - F.col("balance"),
    )
    return owners.select(
        F.inline(
            F.array(
                retraction, build_delta("choice", F.col("accounts"), F.col("balance"))
            )
        )
    )


def run_balance_by_color(
    spark: SparkSession,
    transactions: Source,
    votes: Source,
    output: str,
    quarantine: str,
    checkpoint: str,
    colors: Sequence[str] = COLORS,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Publish the account count and total balance per current favorite color, updated when either input changes.

    An account's owner is its lowercased key, and is grouped under `none` until they vote. For each owner
    in a batch, the previous totals are retracted and the updated ones added, so a color change moves the
    owner's entire balance. Owners' totals and colors are kept in the state store.
    """

    def process_batch(batch: MicroBatch) -> None:
        totals = batch.table(output, ["color"], COLOR_BALANCE_SCHEMA).read()
        batch.publish_changes(
            union_and_sum([totals, _color_balance_deltas(*batch.sides())], "color"),
            output,
            ["color"],
        )

    booking_chain = start_booking(spark, transactions, quarantine, checkpoint, options)
    join_checkpoint = f"{checkpoint}/joining"
    votes_df = valid_votes(open_log(spark, votes, VOTES.schema, options), colors)
    transactions_df = booking_chain.rows.select(
        F.lower("account").alias("user_key"), "account", "amount"
    )
    events = union_all(
        [
            transactions_df,
            votes_df.select(
                "user_key", encode_versioned_value(votes_df, "color").alias("choice")
            ),
        ]
    )
    color_state = update_state_by_key(
        events, "user_key", join_checkpoint, maxima=["choice"], feeds_aggregation=True
    )
    stream = multiplex_streams(
        booked=transactions_df, totals=_owner_totals(events), choices=color_state
    )
    return booking_chain.feed(
        partial(run_batches, stream, process_batch, join_checkpoint), options
    )


def balance_by_color_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the transaction and vote logs through `run_balance_by_color`, with restarts.

    Returns the final `accounts` count and total `balance` for each `color` with at least one account.
    """
    paths = replay_folders(
        spark, work_dir, "transactions", "votes", "totals", "quarantine", "checkpoint"
    )
    transactions, votes, output, *_ = paths
    logs = {
        transactions: TRANSACTIONS.read(spark, data_dir),
        votes: VOTES.read(spark, data_dir),
    }
    replay(logs, partial(run_balance_by_color, spark, *paths))
    return (
        KeyedTable(spark, output, ["color"], COLOR_BALANCE_SCHEMA)
        .read()
        .filter(F.col("accounts") > 0)
    )
