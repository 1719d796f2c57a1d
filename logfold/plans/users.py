"""User-level jobs across the logs: overview, identity resolution, sampling and erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.nulls import all_not_null
from logfold.functions.profiles import extract_email
from logfold.operators.combine import union_all, union_with_label
from logfold.operators.graph import connected_components
from logfold.operators.joins import lookup_join
from logfold.plans.profiles import last_changes
from logfold.plans.records import (
    booked_transactions,
    profile_changes,
    valid_purchases,
    valid_votes,
    vote_user,
)
from logfold.session import materialize
from logfold.sources.datasets import (
    KEYED_LOGS,
    PROFILES,
    PURCHASES,
    TRANSACTIONS,
    VOTES,
)
from logfold.sources.folders import Folder
from logfold.sources.outputs import publish, publish_all

_SAMPLING_BUCKETS = 1 << 32


def user_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per user with their profile, favorite color, balance and purchases.

    Returns `user_key`, the current `profile` and `color` or nulls, the number of booked `transactions` and their
    `balance`, and the number of `purchases`. The four logs are unioned and aggregated once to avoid
    three full outer joins.
    """
    user = F.col("record_key").alias("user_key")
    profiles = profile_changes(PROFILES.read(spark, data_dir))
    transactions = booked_transactions(TRANSACTIONS.read(spark, data_dir))
    facts = [
        profiles.select(
            user,
            F.col("record_value").alias("profile"),
            F.col("seq").alias("profile_seq"),
        ),
        valid_votes(VOTES.read(spark, data_dir)).select(
            "user_key", "color", F.col("seq").alias("vote_seq")
        ),
        transactions.select(F.col("account").alias("user_key"), "amount"),
        valid_purchases(PURCHASES.read(spark, data_dir)).select(
            user, F.lit(True).alias("is_purchase")
        ),
    ]
    users = union_all(facts).groupBy("user_key")
    overview = users.agg(
        F.max_by("profile", "profile_seq").alias("profile"),
        F.max_by("color", "vote_seq").alias("color"),
        F.count("amount").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("balance"),
        F.count("is_purchase").alias("purchases"),
    )
    return publish(overview, output_dir)


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user keys that are linked, directly or transitively, by a current or past email address.

    Returns every `record_key` in the profile log with its group's minimum key (`group_key`) and `group_size`.
    Users who share an address are linked to its minimum user key rather than pairwise, so a widely shared
    placeholder address adds only one edge per user.
    """
    changes = profile_changes(PROFILES.read(spark, data_dir))
    email = extract_email(F.col("record_value")).alias("address")
    user_emails = materialize(
        changes.select(F.col("record_key").alias("node"), email).distinct()
    )

    users_with_email = user_emails.filter(all_not_null("address"))
    min_user_per_email = users_with_email.groupBy("address").agg(
        F.min("node").alias("neighbour")
    )
    members = connected_components(
        lookup_join(
            users_with_email, min_user_per_email, ["address"], spread_by=["node"]
        )
    )

    component_sizes = members.groupBy("root").agg((F.count("*") + 1).alias("size"))
    roots = component_sizes.withColumn("node", F.col("root"))
    components = lookup_join(
        members, component_sizes, ["root"], spread_by=["node"]
    ).unionByName(roots)
    users = user_emails.select("node").distinct()
    return users.join(components, "node", "left").select(
        F.col("node").alias("record_key"),
        F.coalesce("root", "node").alias("group_key"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Return whether a key is in the sample. Only the key and seed are hashed, so all logs sample the same keys."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SAMPLING_BUCKETS))
    return key.isNotNull() & (bucket < int(fraction * _SAMPLING_BUCKETS))


def sample_users_for_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Extract a deterministic sample of users from the keyed logs, for test replays.

    Sampled users keep their full history, so replays produce correct balances and lookups. Writes the three sampled
    logs, and returns each sampled `record_key` with its row counts in `transactions`, `profiles` and `purchases`.
    """
    in_sample = is_sampled(F.col("record_key"), fraction, seed)
    logs = publish_all(
        {log.name: log.read(spark, data_dir).filter(in_sample) for log in KEYED_LOGS},
        output_dir,
    )
    logs_by_column = {
        "transactions": TRANSACTIONS,
        "profiles": PROFILES,
        "purchases": PURCHASES,
    }
    counts = (
        F.count_if(F.col("log_name") == log.name).alias(column)
        for column, log in logs_by_column.items()
    )
    return union_with_label("log_name", logs).groupBy("record_key").agg(*counts)


def erase_deleted_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the profile, purchase and vote logs that exclude currently deleted users.

    Each user's latest tombstone is retained so that changelog consumers still see the deletion. Votes are
    matched to deleted users case-insensitively and removed whether or not they are valid. Returns each `log_name`
    with the number of rows `removed` and `kept`, the latter counted from the written copy. Raises `FileExistsError`
    if `output_dir` contains earlier copies, since the newly erased users would remain readable in those.
    """
    logs = {log.name: log.read(spark, data_dir) for log in (PROFILES, PURCHASES, VOTES)}
    if output_dir and any(
        name.removesuffix(".parquet") in logs
        for name in Folder(spark, output_dir).children()
    ):
        raise FileExistsError(
            f"{output_dir} holds earlier copies of the logs. Erase into a new folder."
        )
    tombstones = last_changes(logs[PROFILES.name]).filter(
        F.col("record_value").isNull()
    )
    deleted_users = materialize(
        tombstones.select("record_key", F.col("seq").alias("delete_seq"))
    )
    deleted_voters = deleted_users.select(
        F.lower("record_key").alias("voter")
    ).distinct()

    marked_profiles = lookup_join(
        logs[PROFILES.name], deleted_users, ["record_key"], "left"
    )
    votes = logs[VOTES.name].withColumn("voter", vote_user())
    cleaned = {
        PROFILES.name: marked_profiles.filter(
            F.col("delete_seq").isNull() | (F.col("delete_seq") == F.col("seq"))
        ),
        PURCHASES.name: lookup_join(
            logs[PURCHASES.name], deleted_users, ["record_key"], "left_anti"
        ),
        VOTES.name: lookup_join(votes, deleted_voters, ["voter"], "left_anti"),
    }
    copies = publish_all(
        {name: df.select(*logs[name].columns) for name, df in cleaned.items()},
        output_dir,
    )

    def count_rows(name: str) -> DataFrame:
        total = logs[name].select(F.count("*")).scalar()
        return (
            copies[name]
            .select(F.count("*").alias("kept"))
            .select((total - F.col("kept")).alias("removed"), "kept")
        )

    return union_with_label("log_name", {name: count_rows(name) for name in logs})
