"""File system helpers and atomic directory writes.

Data is written to a hidden staging directory and renamed into place. As with Spark's streaming
checkpoints, the file system must support atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def scheme(self) -> str:
        """Return the file system's URI scheme, such as `file` or `hdfs`."""
        return self._files.getUri().getScheme()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        """Mark a directory just created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, prefix: str, below: int | None = None) -> list[int]:
        """Return the sorted numeric suffixes of `<prefix><number>` entries, keeping those less than `below` if set."""
        statuses = self._files.globStatus(self._path.suffix(f"/{prefix}*")) or []
        suffixes = (
            status.getPath().getName().removeprefix(prefix) for status in statuses
        )
        numbers = sorted(
            int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
        )
        return [number for number in numbers if below is None or number < below]


class StagedWrite:
    """A write staged by `write_fn` under `<destination>/_staging`, hidden from readers until committed.

    Each attempt uses its own directory, so files from a failed attempt cannot mix with a retry's.
    An instance only moves or deletes files that it wrote.
    """

    def __init__(
        self, spark: SparkSession, destination: str, write_fn: Callable[[str], None]
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, f"{destination}/_staging/{uuid.uuid4().hex}")
        self._committed: list[Folder] = []
        write_fn(self._folder.path)

    def partitions(self) -> list[str]:
        """Return the partition directory names of a partitioned write."""
        return self._folder.children()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the staged data. The result is valid only until the write is committed or discarded."""
        return read_folders(self.spark, [self._folder.path], schema)

    def commit(self, target_path: str, partition: str = "") -> bool:
        """Rename the staging directory, or one partition, to `target_path`. Return False if the target exists."""
        source = Folder(self.spark, f"{self._folder.path}/{partition}")
        destination = Folder(self.spark, target_path)
        if destination.exists():
            return False
        source._files.mkdirs(destination._path.getParent())
        if not source._files.rename(source._path, destination._path):
            raise OSError(f"Could not rename {source.path} to {target_path}.")
        self._committed.append(destination)
        return True

    def discard(self) -> None:
        """Delete any uncommitted files staged by this write."""
        self._folder._files.delete(self._folder._path, True)

    def expire(self) -> None:
        """Delete the directories committed by this write. Call this once they have been superseded."""
        for folder in self._committed:
            folder._files.delete(folder._path, True)


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str | None,
    **options: str,
) -> DataFrame:
    """Read Parquet directories. Given a schema and no paths, return an empty relation that Catalyst prunes."""
    if schema is None:
        return spark.read.options(**options).parquet(*paths)
    if not paths:
        return (
            spark.range(0)
            .select(F.from_json(F.lit("{}"), schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).options(**options).parquet(*paths)
