"""The enricher application: join a stream of purchases with user profiles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.combine import union_with_label
from logfold.operators.joins import lookup_join
from logfold.plans.enrichment import ENRICHED_SCHEMA, enrich, enriched_records
from logfold.plans.profiles import current_profiles
from logfold.plans.records import profile_changes, valid_purchases
from logfold.sources.datasets import PROFILES, PURCHASES
from logfold.sources.folders import Folder, read_folders
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import BATCH_PREFIX, read_log, read_table
from logfold.streaming.micro_batch import MicroBatch, multiplex_streams
from logfold.streaming.profiles import profile_table, run_profile_upserts
from logfold.streaming.replay import replay, replay_folders, replay_live
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

_VERSION_KEYS = ("record_key", "seq")


def _release_ready_purchases(
    batch: MicroBatch,
    purchases: DataFrame,
    profile_seqs: DataFrame,
    buffer_path: str,
    wait: bool,
) -> DataFrame:
    """Return the new and buffered purchases whose seq the profile log has reached, or all of them if `wait` is false.

    A purchase that is not ready is written once to the log at `buffer_path`. A single state row tracks the profile
    log's high-water mark and the oldest batch that still has a buffered purchase beyond it.
    """
    progress_path = batch.state("progress")
    if not wait and not Folder(batch.spark, progress_path).exists():
        return purchases
    purchases = purchases.withColumn("held_in", F.lit(batch.number))
    previous_progress = batch.previous(
        progress_path, purchases.select("seq", "held_in").schema
    )
    start_batch_id = next(
        (row.held_in for row in previous_progress.collect()), batch.number
    )
    batch_paths = [
        f"{buffer_path}/{BATCH_PREFIX}{batch_id}"
        for batch_id in range(start_batch_id, batch.number)
    ]

    def is_reached(high_water_mark: DataFrame) -> Column:
        return F.coalesce(
            F.col("seq") <= high_water_mark.select("seq").scalar(), F.lit(False)
        )

    current_progress = batch.cache(
        profile_seqs.union(previous_progress.select("seq")).agg(
            F.max("seq").alias("seq")
        )
    )
    pending = (
        read_folders(batch.spark, batch_paths, purchases.schema)
        .filter(~is_reached(previous_progress))
        .union(purchases)
    )
    is_ready = is_reached(current_progress) if wait else F.lit(True)
    oldest_pending_batch = pending.filter(~is_ready).agg(
        F.coalesce(F.min("held_in"), F.lit(batch.number + 1))
    )
    batch.append(purchases.filter(~is_ready), buffer_path)
    batch.replace(
        current_progress.withColumn("held_in", oldest_pending_batch.scalar()),
        progress_path,
    )
    return pending.filter(is_ready).drop("held_in")


def enrich_streams(
    purchases: DataFrame,
    profiles: DataFrame,
    inner_output: str,
    left_output: str,
    checkpoint: str,
    options: StreamOptions,
    wait: bool = False,
    fetch_profiles: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Apply the `run_enricher` logic to streaming DataFrames. `fetch_profiles` refreshes the profile stream's source."""
    columns = ("seq", "record_key", "record_value")
    changes = profile_changes(profiles).select(*columns)
    versions_path = f"{checkpoint}/profile_versions"

    def upsert_versions(batch: MicroBatch) -> None:
        batch.upsert(
            batch.rows, batch.table(versions_path, _VERSION_KEYS, changes.schema)
        )

    def process_batch(batch: MicroBatch) -> None:
        if fetch_profiles:
            fetch_profiles()
        run_batches(
            changes,
            upsert_versions,
            f"{checkpoint}/profiles",
            replace(options, interval=None),
        )
        ready_purchases = _release_ready_purchases(
            batch, *batch.sides(), f"{checkpoint}/held", wait
        )
        buyer_keys = batch.keys_of(ready_purchases, "record_key")
        table = KeyedTable(batch.spark, versions_path, _VERSION_KEYS, changes.schema)
        enriched = enrich(
            ready_purchases,
            table.versions_near(buyer_keys, ["record_key"]).join(
                buyer_keys, "record_key", "left_semi"
            ),
        )
        # Reuse any left output from a failed attempt: more profiles may have arrived since, and both outputs must agree.
        left_joined = batch.already_appended(
            left_output, enriched.schema
        ) or batch.cache(enriched)
        batch.append(left_joined, left_output)
        batch.append(left_joined.filter("matched"), inner_output)

    stream = multiplex_streams(
        bought=valid_purchases(purchases).select(*columns),
        changes=profiles.select("seq"),
    )
    return run_batches(stream, process_batch, f"{checkpoint}/purchases", options)


def run_enricher(
    spark: SparkSession,
    purchases: Source,
    profiles: Source,
    inner_output: str,
    left_output: str,
    checkpoint: str,
    wait: bool = False,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Enrich purchases with a point-in-time join to profiles, writing both outputs from one lookup.

    The left output contains every purchase and the inner output only the matches. Before each batch of purchases,
    all available profile changes are upserted into a version table, in as many batches as needed. Each purchase is
    then joined to the version in effect at its seq. The result is independent of batch limits, restarts and arrival
    order, as long as no profile change arrives after a run has read a purchase that it precedes.

    Set `wait` if profile changes can arrive that late. A purchase is then buffered until the profile log, which must
    arrive in order, has reached its seq. A record with a null key serves as a heartbeat, and a batch run without
    `wait` flushes the buffer.
    """
    streams = open_log(spark, purchases, PURCHASES.schema, options), open_log(
        spark, profiles, PROFILES.schema, options
    )
    return enrich_streams(
        *streams, inner_output, left_output, checkpoint, options, wait
    )


def enrich_purchases_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the purchase and profile logs in their shared order through `run_enricher`, with restarts.

    Returns both outputs as written: the `join_type` (`inner` or `left`), the purchase's `seq` and
    `record_key`, and the published text as `record_value`.
    """
    paths = replay_folders(
        spark, work_dir, "purchases", "profiles", "inner", "left", "checkpoint"
    )
    purchases, profiles, inner_output, left_output, _ = paths
    logs = {
        purchases: PURCHASES.read(spark, data_dir),
        profiles: PROFILES.read(spark, data_dir),
    }
    replay(logs, partial(run_enricher, spark, *paths))
    outputs = {
        "inner": read_log(spark, inner_output, ENRICHED_SCHEMA),
        "left": read_log(spark, left_output, ENRICHED_SCHEMA),
    }
    return union_with_label("join_type", outputs).drop("matched")


def _run_lookups(
    spark: SparkSession,
    purchases: Source,
    get_profiles: Callable[[MicroBatch], DataFrame],
    output: str,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Left join each batch of purchases to the profiles returned by `get_profiles` and append the result."""

    def process_batch(batch: MicroBatch) -> None:
        profiles = get_profiles(batch).select(
            "record_key", F.col("record_value").alias("profile")
        )
        batch.append(
            enriched_records(lookup_join(batch.rows, profiles, ["record_key"], "left")),
            output,
        )

    purchases_df = valid_purchases(
        open_log(spark, purchases, PURCHASES.schema, options)
    )
    return run_batches(purchases_df, process_batch, checkpoint, options)


def run_snapshot_enricher(
    spark: SparkSession,
    purchases: Source,
    snapshot: str,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Enrich purchases from the snapshot written by `current_profiles`, as of the start of the query."""
    profiles = read_table(spark, snapshot)
    return _run_lookups(
        spark, purchases, lambda _: profiles, output, checkpoint, options
    )


def enrich_with_fixed_profiles_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot the final profiles, then replay the purchases through `run_snapshot_enricher`, with restarts.

    Returns the output log: each purchase's `seq` and `record_key`, the published text as `record_value`, and
    whether a profile `matched`. All of a user's purchases are joined to the same profile.
    """
    paths = replay_folders(
        spark, work_dir, "purchases", "snapshot", "enriched", "checkpoint"
    )
    purchases, snapshot, output, _ = paths
    current_profiles(spark, data_dir, snapshot)
    replay(
        {purchases: PURCHASES.read(spark, data_dir)},
        partial(run_snapshot_enricher, spark, *paths),
    )
    return read_log(spark, output, ENRICHED_SCHEMA)


def run_eager_enricher(
    spark: SparkSession,
    purchases: Source,
    profiles: Source,
    table: str,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Enrich purchases immediately with the available profiles, without synchronizing the two streams.

    One query upserts profile changes into `table`, and another joins each batch of purchases to its
    latest committed state. The result depends on timing: a purchase can miss an earlier
    profile or match a later one. Each purchase is still written exactly once.
    """

    def lookup_profiles(batch: MicroBatch) -> DataFrame:
        return profile_table(batch.spark, table).lookup(
            batch.keys_of(batch.rows, "record_key")
        )

    upsert_query = run_profile_upserts(
        spark, profiles, table, f"{checkpoint}/profiles", options
    )
    return [
        upsert_query,
        _run_lookups(
            spark,
            purchases,
            lookup_profiles,
            output,
            f"{checkpoint}/purchases",
            options,
        ),
    ]


def enrich_unsynchronized_streams(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the profile and purchase logs at independent rates into the two running queries of `run_eager_enricher`.

    Returns the output log: each purchase's `seq` and `record_key`, the published text as `record_value`, and
    whether a profile `matched`.
    """
    paths = replay_folders(
        spark, work_dir, "purchases", "changes", "profiles", "enriched", "checkpoint"
    )
    purchases, profiles, _, output, _ = paths
    logs = {
        profiles: PROFILES.read(spark, data_dir),
        purchases: PURCHASES.read(spark, data_dir),
    }
    replay_live(logs, partial(run_eager_enricher, spark, *paths))
    return read_log(spark, output, ENRICHED_SCHEMA)
