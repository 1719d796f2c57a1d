"""Point-in-time enrichment of events with the user's profile, balance or color.

Lookups are as of the event's seq, which is comparable across logs. A change with the same seq applies, a
delete hides earlier profiles, and a later change never revises a result. Purchases without a buyer
or a product are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.instants import duration_to_micros, micros_between
from logfold.functions.nulls import all_not_null
from logfold.functions.payloads import format_enriched_purchase
from logfold.operators.combine import union_all
from logfold.operators.joins import asof_join, lookup_join, next_join
from logfold.operators.ordered import with_running_aggregates, total
from logfold.operators.ranking import top_n_per_key
from logfold.plans.profiles import last_changes
from logfold.plans.records import (
    COLORS,
    booked_transactions,
    profile_changes,
    valid_purchases,
    valid_votes,
)
from logfold.session import materialize, scratch_dir
from logfold.sources.datasets import PROFILES, PURCHASES, TRANSACTIONS, VOTES
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import publish

ENRICHED_SCHEMA = "seq BIGINT, record_key STRING, record_value STRING, matched BOOLEAN"


def with_profile(
    events: DataFrame, profiles: DataFrame, initial_profiles: DataFrame | None = None
) -> DataFrame:
    """Add the `profile` as of each event's seq (null if none) and the `profile_seq` of the matching change.

    `initial_profiles` holds each user's latest change from before the start of `profiles`.
    """
    columns = ("record_key", "seq", "record_value")
    initial_state = (
        None if initial_profiles is None else initial_profiles.select(*columns)
    )
    joined = asof_join(
        events,
        profiles.select(*columns),
        ["record_key"],
        "change",
        opening=initial_state,
    )
    return joined.select(
        *events.columns,
        F.col("change.record_value").alias("profile"),
        F.col("change.seq").alias("profile_seq"),
    )


def enriched_records(purchases: DataFrame) -> DataFrame:
    """Format purchases and their `profile` as left-join output records. Filter on `matched` for the inner join."""
    payload = format_enriched_purchase(F.col("record_value"), F.col("profile"))
    return purchases.select(
        "seq",
        "record_key",
        payload.alias("record_value"),
        F.col("profile").isNotNull().alias("matched"),
    )


def enrich(
    purchases: DataFrame, profiles: DataFrame, initial_profiles: DataFrame | None = None
) -> DataFrame:
    """Return the left-join output for a purchase log and a profile changelog that share a seq ordering."""
    return enriched_records(
        with_profile(valid_purchases(purchases), profiles, initial_profiles)
    )


def enrich_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill both enriched outputs, joining each purchase to the profile that was current when it was logged.

    Writes all purchases to the `left` table and matched purchases to the `inner` table; a rerun overwrites both.
    Returns `left`: `seq`, `record_key`, the published text as `record_value`, and whether a profile `matched`.
    """
    output_dir = output_dir or scratch_dir(spark, "enriched")
    left = publish(
        enrich(PURCHASES.read(spark, data_dir), PROFILES.read(spark, data_dir)),
        f"{output_dir}/left",
    )
    publish(left.filter("matched"), f"{output_dir}/inner")
    return left


def enrich_votes_with_profile(
    spark: SparkSession, data_dir: str, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Join each vote to the voter's profile as of its seq, using the user in the vote's value as the join key.

    Returns each valid vote with a matching profile: its `seq`, `user_key` and `color`, the `profile` and
    the `profile_seq` of the change that set it. Profile keys are not lower-cased.
    """
    votes = valid_votes(VOTES.read(spark, data_dir), colors)
    rekeyed = votes.select("seq", F.col("user_key").alias("record_key"), "color")
    matched = with_profile(rekeyed, PROFILES.read(spark, data_dir)).filter(
        all_not_null("profile")
    )
    return matched.withColumnRenamed("record_key", "user_key")


def enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase's profile lookup by why it missed or whether the matched profile has since changed.

    Returns each purchase's `seq` and `record_key`, the `profile_seq` of the change in effect at that seq, and an
    `outcome`. A miss is `unknown_user`, `not_yet` or `deleted`; a hit is `deleted_since`, `changed_since`
    or `current`. Outcomes are computed per change, so purchases are shuffled once, without the profile payload.
    """
    changes = profile_changes(PROFILES.read(spark, data_dir))
    latest = materialize(
        last_changes(changes).select(
            "record_key", F.col("record_value").alias("final_value")
        )
    )
    outcome = (
        F.when(F.col("record_value").isNull(), "deleted")
        .when(F.col("final_value").isNull(), "deleted_since")
        .when(F.col("final_value") != F.col("record_value"), "changed_since")
        .otherwise("current")
    )
    classified = lookup_join(changes, latest, ["record_key"]).select(
        "record_key", "seq", outcome.alias("outcome")
    )
    defaults = latest.select(
        "record_key",
        F.lit(None).cast("bigint").alias("seq"),
        F.lit("not_yet").alias("outcome"),
    )
    purchases = valid_purchases(PURCHASES.read(spark, data_dir)).select(
        "seq", "record_key"
    )
    return asof_join(
        purchases, materialize(classified), ["record_key"], "change", opening=defaults
    ).select(
        *purchases.columns,
        F.col("change.seq").alias("profile_seq"),
        F.coalesce("change.outcome", F.lit("unknown_user")).alias("outcome"),
    )


def lookup_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose profile lookup differs between log order and event-time (`sent_at`) order.

    A late-arriving record may have made these lookups incorrect. In event-time order, a purchase matches the
    latest profile sent at or before it, with ties broken by the highest seq. Returns the purchase's `seq` and
    `record_key`, and the differing `profile_by_log` and `profile_by_clock`, either of which may be null.
    """
    profiles = PROFILES.read(spark, data_dir)
    purchases = valid_purchases(PURCHASES.read(spark, data_dir)).select(
        "seq", "record_key", "sent_at"
    )
    enriched_by_seq = materialize(with_profile(purchases, profiles).drop("profile_seq"))
    joined = asof_join(
        enriched_by_seq,
        profiles,
        ["record_key"],
        "sent",
        order=["sent_at"],
        ties=["seq"],
    )
    by_seq = F.col("profile")
    by_time = F.col("sent.record_value")
    mismatches = joined.filter(~by_seq.eqNullSafe(by_time))
    return mismatches.select(
        "seq",
        "record_key",
        by_seq.alias("profile_by_log"),
        by_time.alias("profile_by_clock"),
    )


def repair_near_misses(
    enriched: DataFrame, profiles: DataFrame, grace: timedelta
) -> DataFrame:
    """Return corrected rows for lookup misses where the user's next change is a profile sent within `grace`."""
    misses = enriched.filter(F.col("status") == "miss")
    joined = next_join(misses, profiles, ["record_key"], "next", inclusive=False)
    within_grace = micros_between(
        F.col("sent_at"), F.col("next.sent_at")
    ) <= duration_to_micros(grace)
    profile = F.col("next.record_value")
    corrections = {
        "record_value": format_enriched_purchase(F.col("product"), profile),
        "status": F.lit("repaired"),
    }
    return (
        joined.filter(profile.isNotNull() & within_grace)
        .withColumns(corrections)
        .select(*enriched.columns)
    )


def repair_missed_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Repair the stored left-join output for purchases that arrived shortly before the user's profile.

    A new table is first initialized with the unrepaired output. Each miss is then enriched with the user's next
    change if it is a profile sent at most `grace` later, and only those rows are upserted by seq. Returns the
    table as read back: `seq`, `record_key`, `record_value` and a `status` of `hit`, `repaired` or `miss`.
    """
    profiles = PROFILES.read(spark, data_dir)
    unrepaired = with_profile(
        valid_purchases(PURCHASES.read(spark, data_dir)), profiles
    ).select(
        "seq",
        "record_key",
        format_enriched_purchase(F.col("record_value"), F.col("profile")).alias(
            "record_value"
        ),
        F.when(F.col("profile").isNull(), "miss").otherwise("hit").alias("status"),
        F.col("record_value").alias("product"),
        "sent_at",
    )
    table = KeyedTable(
        spark, output_dir or scratch_dir(spark, "enriched"), ["seq"], unrepaired.schema
    )
    if table.last_batch() is None:
        table.upsert(unrepaired, 0)
    table.upsert(
        repair_near_misses(table.read(), profiles, grace), table.last_batch() + 1
    )
    return table.read().drop("product", "sent_at")


def purchases_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the buyer's point-in-time account balance.

    Returns the purchase's `seq` and `record_key` with the account's `count` and `balance` as of that seq, both
    null before the first booked transaction. Purchases are unioned into the ledger with a null amount, so
    the running sum also performs the lookup.
    """
    purchases = valid_purchases(PURCHASES.read(spark, data_dir)).select(
        "seq", "record_key"
    )
    transactions = booked_transactions(TRANSACTIONS.read(spark, data_dir))
    payments = materialize(
        transactions.select("seq", F.col("account").alias("record_key"), "amount")
    )
    entries = union_all([purchases, payments]).withColumn(
        "is_purchase", F.col("amount").isNull()
    )
    aggregates = {
        "count": total(F.when(~F.col("is_purchase"), 1)),
        "balance": total(F.col("amount")),
    }
    running_totals = with_running_aggregates(
        entries, ["record_key"], ["seq", "is_purchase"], aggregates
    )
    return running_totals.filter("is_purchase").select("seq", "record_key", *aggregates)


def top_products_by_color(
    spark: SparkSession, data_dir: str, size: int = 10, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Rank products by purchase count per color, using the buyer's latest vote as of each purchase.

    Buyers are joined to votes on their lower-cased key and grouped under `none` until they vote. Returns the top
    `size` products per `color`: `place`, `product`, `purchases` and distinct `buyers`. Ties are broken by product.
    """
    purchases = valid_purchases(PURCHASES.read(spark, data_dir)).withColumn(
        "user_key", F.lower("record_key")
    )
    votes = valid_votes(VOTES.read(spark, data_dir), colors).drop("sent_at")
    sales = (
        asof_join(purchases, votes, ["user_key"], "vote")
        .groupBy(
            F.coalesce("vote.color", F.lit("none")).alias("color"),
            F.col("record_value").alias("product"),
        )
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("record_key").alias("buyers"),
        )
    )
    ranked = top_n_per_key(
        sales, ["color"], [F.desc("purchases"), F.asc("product")], size
    )
    return ranked.select("color", "place", "product", "purchases", "buyers")
