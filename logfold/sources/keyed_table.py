"""A merge-on-read table that supports upserts by key, stored as a changelog with one directory per batch.

    table/batch=0, table/batch=1, ...      the changelog, readable by any Parquet reader
    table/_merged/span-16/batch=15, ...    the latest row per key in the 16 batches ending at that batch
    table/_merged/span-256/batch=255, ...  the same for 16 span-16 directories, and so on

Tiered compaction keeps read amplification (directories opened) and write amplification (rewrites
per row) logarithmic in the number of batches. Data is sorted by key and written in small pages, so
Parquet's page index lets a lookup read just one page per key in each directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, takewhile
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logfold.operators.changelog import latest_by_key
from logfold.operators.combine import union_all
from logfold.sources.folders import Folder, StagedWrite, read_folders
from logfold.sources.outputs import BATCH_PREFIX, append_batch

FOLDERS_PER_MERGE = 16

# Maximum number of values per key column to push down. Larger lookups fall back to a full scan.
MAX_PUSHDOWN_KEYS = 2000
# Parquet checks IN-list values against pages individually only for lists up to this length.
_KEYS_PER_IN_FILTER = 100
LOOKUP_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_IN_FILTER)
}
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    "parquet.enable.dictionary": "false",
}


def _build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate for the values of `column` in `keys_df`. Match all rows if there are too many."""
    values = [
        row[0]
        for row in keys_df.select(column)
        .distinct()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    ]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    chunks = (
        values[start : start + _KEYS_PER_IN_FILTER]
        for start in range(0, len(values), _KEYS_PER_IN_FILTER)
    )
    return reduce(or_, map(F.col(column).isin, chunks), F.lit(False))


@dataclass(frozen=True)
class KeyedTable:
    """A table of the latest row per key. If `below` is set, only batches with a lower number are visible.

    Batch numbers are consecutive. Keys must be non-null and unique within a batch.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    below: int | None = None

    def last_batch(self) -> int | None:
        """Return the latest batch number, or None for a new table."""
        return max(
            (batch_ids[-1] for batch_ids in self._layout().values()), default=None
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. The oldest directory is not shuffled if the rest are small enough to broadcast."""
        layout = self._layout()
        base_layout = {span: [layout[span].pop(0)] for span in list(layout)[:1]}
        base_df = self._read(base_layout)
        updates_df = self._read(layout)
        unchanged_df = (
            base_df.join(updates_df, list(self.keys), "left_anti")
            .select(*base_df.columns)
            .drop("batch")
        )
        return unchanged_df.unionByName(self.current(updates_df))

    def lookup(self, keys_df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
        """Return the latest rows matching `keys_df` on the key columns in `by` (default: the full key).

        `keys_df` must be unique on the join key. Cache or materialize it first so that Spark knows its actual
        size and, if it is small enough to broadcast, reads the table without shuffling it.
        """
        by = list(by or self.keys)
        return self.current(
            self.versions_near(keys_df, by).join(keys_df, by, "left_semi")
        )

    def versions_near(self, keys_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return `versions`, skipping pages that cannot match `keys_df` on the string and bigint columns in `by`."""
        layout = self._layout()
        dtypes = dict(keys_df.dtypes)
        predicates = (
            _build_pushdown_filter(keys_df, column)
            for column in by
            if layout and dtypes[column] in ("string", "bigint")
        )
        return reduce(
            lambda df, predicate: df.filter(predicate), predicates, self._read(layout)
        )

    def versions(self) -> DataFrame:
        """Return all candidate row versions with their `batch`. Filter them, then deduplicate with `current`."""
        return self._read(self._layout())

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row version for each key."""
        return latest_by_key(versions_df, self.keys, ["batch"]).drop("batch")

    def upsert(self, changed: DataFrame, number: int) -> None:
        """Upsert the `changed` rows, committing them as batch `number`."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None and number != last_batch_id + 1:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id}, so {number} cannot come next."
            )
        self.merge_folders()
        append_batch(
            changed.orderBy(*self.keys), self.path, number, **SMALL_PAGE_OPTIONS
        )

    def merge_folders(self) -> list[tuple[int, StagedWrite]]:
        """Compact each span with at least `FOLDERS_PER_MERGE` directories and return the new (span, write) pairs."""
        for span, batch_ids in self._layout().items():
            if len(batch_ids) >= FOLDERS_PER_MERGE:
                ids_to_compact = batch_ids[:FOLDERS_PER_MERGE]
                next_span = span * FOLDERS_PER_MERGE
                compacted_df = self.current(self._read({span: ids_to_compact})).orderBy(
                    *self.keys
                )
                write = append_batch(
                    compacted_df,
                    self._root(next_span),
                    ids_to_compact[-1],
                    **SMALL_PAGE_OPTIONS,
                )
                return [(next_span, write), *self.merge_folders()]
        return []

    def _root(self, span: int) -> str:
        return self.path if span == 1 else f"{self.path}/_merged/span-{span}"

    def _is_committed(self, span: int, number: int) -> bool:
        is_visible = self.below is None or number < self.below
        return (
            is_visible
            and Folder(
                self.spark, f"{self._root(span)}/{BATCH_PREFIX}{number}"
            ).exists()
        )

    def _layout(self) -> dict[int, list[int]]:
        """Return the batch numbers of the fewest directories covering all batches, grouped by span, oldest first.

        Only the largest span is listed. The others use existence checks because a changelog can be very long.
        """
        spans = [1, *Folder(self.spark, f"{self.path}/_merged").numbers("span-")]
        layout, last_batch_id = {}, None
        for span in reversed(spans):
            if last_batch_id is None:
                batch_ids = Folder(self.spark, self._root(span)).numbers(
                    BATCH_PREFIX, self.below
                )
            else:
                batch_ids = list(
                    takewhile(
                        partial(self._is_committed, span),
                        count(last_batch_id + span, span),
                    )
                )
            if batch_ids:
                layout[span], last_batch_id = batch_ids, batch_ids[-1]
        return layout

    def _read(self, layout: Mapping[int, Sequence[int]]) -> DataFrame:
        def read_batches(root: str, batch_ids: Sequence[int]) -> DataFrame:
            paths = [f"{root}/{BATCH_PREFIX}{batch_id}" for batch_id in batch_ids]
            return read_folders(self.spark, paths, self.schema, basePath=root)

        span_dfs = [
            read_batches(self._root(span), batch_ids)
            for span, batch_ids in layout.items()
            if batch_ids
        ]
        return (
            union_all(span_dfs)
            if span_dfs
            else read_batches(self.path, []).withColumn("batch", F.lit(0))
        )
