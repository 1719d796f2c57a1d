"""The micro-batch API for streaming applications, with exactly-once writes.

Every write goes to a folder named after the batch. A replayed batch reads only the folders of earlier
batches, so it computes the same rows as its first attempt, and it skips the folders that already exist.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logfold.operators.combine import union_all
from logfold.session import cached, run_concurrently
from logfold.sources.folders import Folder, StagedWrite
from logfold.sources.keyed_table import SMALL_PAGE_OPTIONS, KeyedTable
from logfold.sources.outputs import (
    BATCH_PREFIX,
    VERSION_PREFIX,
    commit_staged_folder,
    read_log,
    read_table,
    stage,
)

BeforeCommit = Callable[[Sequence[str]], None]
AfterCommit = Callable[[str, DataFrame, int], None]


@dataclass(frozen=True)
class _PendingWrite:
    rows: DataFrame
    path: str
    folder: str
    fan_out_by: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    on_commit: Callable[[StagedWrite], None] | None = None

    def stage(self) -> StagedWrite:
        return stage(self.rows, self.path, self.fan_out_by, **self.options)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams into one, with a struct column per stream. `MicroBatch.sides` demultiplexes it."""
    return union_all(
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    )


def current_query_id(spark: SparkSession) -> str:
    """Return the ID of the query whose batch this thread is processing. It is stable across restarts."""
    return str(spark.sparkContext.getLocalProperty("sql.streaming.queryId"))


def claim_destination(spark: SparkSession, path: str, writer_id: str) -> None:
    """Bind a destination to one checkpoint. With a different one, new batches would be mistaken for replays."""
    writer_ids = Folder(spark, f"{path}/_writer").children()
    if not writer_ids:
        Folder(spark, f"{path}/_writer/{writer_id}").create()
    elif writer_id not in writer_ids:
        raise RuntimeError(
            f"{path} was written under another checkpoint. Use that one, or a new output."
        )


class MicroBatch:
    """A micro-batch's input rows, prior state and pending writes.

    `short_lived` tracks the folders it wrote that later ones will supersede, each with the number of
    batches that it spans.
    """

    def __init__(
        self, df: DataFrame, number: int, checkpoint: str, cleanup: ExitStack
    ) -> None:
        self.rows = df
        self.number = number
        self.spark = df.sparkSession
        self.short_lived: list[tuple[int, StagedWrite]] = []
        self._state_dir = f"{checkpoint}/tables/"
        self._cleanup = cleanup
        self._writes: list[_PendingWrite] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for the duration of this batch."""
        return self._cleanup.enter_context(cached(df))

    def stored_rows(self) -> DataFrame:
        """Return this batch's rows, materialized to files under the checkpoint until the batch ends.

        A cache would keep the stream's stateful operators in the lineage. They have a metric for every state
        partition, and each task that read the cache would send all of those to the driver.
        """
        staged = stage(self.rows, self.state("rows"))
        self._cleanup.callback(staged.discard)
        return staged.read(self.rows.schema)

    def sides(self) -> list[DataFrame]:
        """Split `stored_rows` into one DataFrame per stream passed to `multiplex_streams`, in the same order."""
        df = self.stored_rows()
        return [
            df.filter(F.col(name).isNotNull()).select(f"{name}.*")
            for name in df.columns
        ]

    def keys_of(self, df: DataFrame, key: str) -> DataFrame:
        """Return the distinct values of a key column, cached for `KeyedTable.lookup`."""
        return self.cache(df.select(key).distinct())

    def state(self, name: str) -> str:
        """Return the path of an internal state table under the query's checkpoint."""
        return self._state_dir + name

    def table(
        self, path: str, keys: Sequence[str], schema: StructType | str
    ) -> KeyedTable:
        """Return a snapshot of a keyed table as of the start of this batch."""
        return KeyedTable(self.spark, path, keys, schema, below=self.number)

    def previous(self, path: str, schema: StructType | str) -> DataFrame:
        """Read a table written by `replace` as of the start of this batch."""
        return read_table(self.spark, path, schema, below=self.number)

    def already_appended(self, path: str, schema: StructType | str) -> DataFrame | None:
        """Return the rows that an earlier attempt at this batch committed to a log, or None if it did not commit."""
        folder = f"{path}/{BATCH_PREFIX}{self.number}"
        return (
            read_log(self.spark, folder, schema)
            if Folder(self.spark, folder).exists()
            else None
        )

    def append(
        self,
        df: DataFrame,
        path: str,
        fan_out_by: str | None = None,
        on_commit: Callable[[StagedWrite], None] | None = None,
    ) -> None:
        """Append rows to a log, or to one log per value of the `fan_out_by` column."""
        self._writes.append(
            _PendingWrite(
                df,
                path,
                f"{BATCH_PREFIX}{self.number}",
                fan_out_by,
                on_commit=on_commit,
            )
        )

    def publish_changes(
        self, changes_df: DataFrame, path: str, keys: Sequence[str]
    ) -> None:
        """Upsert rows into a changelog without sorting them. Use this when the query does no lookups on it."""
        self.short_lived += self.table(path, keys, changes_df.schema).merge_folders()
        self.append(changes_df, path)

    def upsert(self, changes_df: DataFrame, table: KeyedTable) -> None:
        """Upsert rows into a keyed table. Every batch must call this, even if it has no changes."""
        self.short_lived += table.merge_folders()
        sorted_df = changes_df.orderBy(*table.keys)
        self._writes.append(
            _PendingWrite(
                sorted_df,
                table.path,
                f"{BATCH_PREFIX}{self.number}",
                options=SMALL_PAGE_OPTIONS,
            )
        )

    def replace(self, df: DataFrame, path: str) -> None:
        """Replace a small table with a new version."""
        self._writes.append(_PendingWrite(df, path, f"{VERSION_PREFIX}{self.number}"))

    def commit(
        self, pre_hook: BeforeCommit | None, post_hook: AfterCommit | None
    ) -> None:
        """Stage all writes first, then commit them one destination at a time."""
        for write in self._writes:
            claim_destination(self.spark, write.path, current_query_id(self.spark))
        staged_writes = run_concurrently(
            self.spark, (write.stage for write in self._writes)
        )
        if pre_hook:
            pre_hook([write.path for write in self._writes])
        for write, staged in zip(self._writes, staged_writes, strict=True):
            commit_staged_folder(
                staged, write.path, write.folder, fan_out=write.fan_out_by is not None
            )
            if write.path.startswith(self._state_dir) or write.folder.startswith(
                VERSION_PREFIX
            ):
                self.short_lived.append((1, staged))
            if write.on_commit:
                write.on_commit(staged)
            if post_hook and write.fan_out_by is None:
                post_hook(
                    write.path,
                    read_log(
                        self.spark, f"{write.path}/{write.folder}", write.rows.schema
                    ),
                    self.number,
                )
