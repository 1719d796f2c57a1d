"""Readers and writers for the two basic output layouts: versioned tables and append-only logs.

    table/version-0, table/version-1, ...   readers load the latest version
    log/batch=0, log/batch=1, ...           readers load all batches

Committed directories are immutable, so readers are isolated from later runs and a failed run
leaves no visible output.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logfold.session import run_concurrently, scratch_dir
from logfold.sources.folders import Folder, StagedWrite, read_folders

logger = logging.getLogger(__name__)

VERSION_PREFIX = "version-"
BATCH_PREFIX = "batch="


def next_version(spark: SparkSession, path: str) -> int:
    """Return the table's next version number, or 0 if it has no versions."""
    return max(Folder(spark, path).numbers(VERSION_PREFIX), default=-1) + 1


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the path of the table's latest version, or `path` itself if it has no versions."""
    next_number = next_version(spark, path)
    return f"{path}/{VERSION_PREFIX}{next_number - 1}" if next_number else path


def commit_version(staged_write: StagedWrite, path: str) -> str:
    """Commit a staged write as the table's next version and return that version's path."""
    version_path = f"{path}/{VERSION_PREFIX}{next_version(staged_write.spark, path)}"
    if not staged_write.commit(version_path):
        staged_write.discard()
        raise FileExistsError(f"Another run published {version_path} in the meantime.")
    logger.info("Published %s", version_path)
    return version_path


def publish(
    rows: DataFrame, path: str | None, partition_by: str | None = None
) -> DataFrame:
    """Publish `rows` as a new version of the table at `path` and read that version back.

    If no path is given, the table is written to a new directory under `spark.checkpoint.dir`.
    """
    spark = rows.sparkSession
    path = path or scratch_dir(spark, "table")
    version_path = commit_version(stage(rows, path, partition_by), path)
    return read_folders(spark, [version_path], rows.schema).select(*rows.columns)


def publish_all(
    tables: dict[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Publish the tables concurrently to `<output_dir>/<name>` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    output_dir = output_dir or scratch_dir(spark, "tables")
    actions = (
        partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, actions), strict=True))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    below: int | None = None,
) -> DataFrame:
    """Read the table's latest version, considering only versions less than `below` if set.

    If there is none, return an empty DataFrame when `schema` is given and raise FileNotFoundError otherwise.
    """
    versions_to_read = Folder(spark, path).numbers(VERSION_PREFIX, below)[-1:]
    if not versions_to_read and schema is None:
        raise FileNotFoundError(f"No table has been published at {path}.")
    return read_folders(
        spark,
        [f"{path}/{VERSION_PREFIX}{number}" for number in versions_to_read],
        schema,
    )


def stage(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> StagedWrite:
    """Stage `rows` for `path` without repartitioning, so a large output partition is written by many tasks."""
    writer = rows.write.options(**options)
    return StagedWrite(
        rows.sparkSession, path, partial(writer.parquet, partitionBy=partition_by)
    )


def commit_staged_folder(
    staged_write: StagedWrite, path: str, folder: str, fan_out: bool = False
) -> None:
    """Commit a staged write to `<path>/<folder>`, unless an earlier attempt already committed it.

    With `fan_out`, each staged partition is committed to its own log at `<path>/<column>=<value>`.
    """
    for partition in staged_write.partitions() if fan_out else [""]:
        staged_write.commit(f"{path}/{partition}/{folder}", partition)
    staged_write.discard()


def append_batch(
    rows: DataFrame,
    path: str,
    number: int,
    fan_out_by: str | None = None,
    **options: str,
) -> StagedWrite:
    """Idempotently append batch `number` to a log, or to one log per value of the `fan_out_by` column."""
    staged_write = stage(rows, path, fan_out_by, **options)
    commit_staged_folder(
        staged_write, path, f"{BATCH_PREFIX}{number}", fan_out=fan_out_by is not None
    )
    return staged_write


def read_log(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Recursively read all committed log records under `path`. For a versioned table, read its latest version."""
    paths = [current_folder(spark, path)] if Folder(spark, path).exists() else []
    return read_folders(spark, paths, schema, recursiveFileLookup="true")
