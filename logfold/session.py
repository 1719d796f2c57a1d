"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from logfold.sources.folders import Folder

Result = TypeVar("Result")


def build_session(
    app_name: str = "logfold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session in UTC. The master and resource settings come from `settings` or spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | dict(settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, since only there is a temporary folder shared.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder on storage that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logfold-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, namespaced by Spark application ID."""
    return f"{shared_root(spark)}/logfold/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back.

    This truncates lineage in a way that survives executor loss, and gives downstream queries
    column pruning and accurate size statistics. The files are deleted when the application exits.
    """
    path = scratch_dir(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    Folder(rows.sparkSession, path).remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed.

    With `eager`, the cache is populated up front so that concurrent readers do not each compute it.
    """
    rows.persist()
    try:
        if eager:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for the duration of a `with` block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
