"""Detect hot keys that are too large for one task, so they can be salted or split into range buckets.

A bucket holds about a quarter of an evenly sized shuffle partition, with a minimum of
`spark.logfold.hotKeyRows` rows. A key is hot if it fills at least one bucket. The data collected to
the driver is bounded by the number of buckets, regardless of input size.

Detection uses a single-pass sample of the key and order columns. It only affects how work is
distributed: operators return the same rows for any choice of hot keys and boundaries, including none.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logfold.functions.instants import JSON_TIMESTAMP_OPTIONS
from logfold.session import cached, shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.logfold.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 32_768

SAMPLES_PER_BUCKET = 32
BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 65_536

# Takes n and returns a sample of roughly 1 in n rows.
Sampler = Callable[[int], DataFrame]


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so both sides of a join match even if their integer widths differ."""
    return F.xxhash64(F.lit(0), *(F.col(key).cast("string") for key in keys))


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(_key_hash(keys).alias("_key_hash"), *order)


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. `pieces` maps each key's hash to the number of buckets it needs."""

    keys: Sequence[str]
    pieces: Mapping[int, int]

    def is_hot(self) -> Column:
        """Return whether the row's key is hot."""
        return _key_hash(self.keys).isin(list(self.pieces))

    def salt(self, salt_columns: Sequence[str]) -> Column:
        """Return the row's salt, which is deterministic across task retries and 0 for non-hot keys."""
        return F.pmod(F.xxhash64(*salt_columns), self._salt_count()).cast("int")

    def all_salts(self) -> Column:
        """Return an array of all possible salts for the row's key."""
        return F.sequence(F.lit(0), self._salt_count() - 1)

    def _salt_count(self) -> Column:
        """Return the key's salt count, rounded up to a power of two so a few set lookups cover all keys."""
        hashes_by_count = defaultdict(list)
        for key_hash, num_buckets in self.pieces.items():
            hashes_by_count[1 << num_buckets.bit_length()].append(key_hash)
        count = F.when(~self.is_hot(), 1)
        for num_salts, hashes in hashes_by_count.items():
            count = count.when(_key_hash(self.keys).isin(hashes), num_salts)
        return count


@dataclass(frozen=True)
class HotRanges(HotKeys):
    """Hot keys and their range boundaries. `cuts` holds the boundaries as ascending (key hash, order) points.

    Boundaries are stored as JSON, so any number of them, of any type, fit in a single query plan literal.
    """

    order: Sequence[str]
    cuts: Sequence[str]

    def with_piece(self, df: DataFrame, bucket_col: str) -> DataFrame:
        """Add a bucket ID column: 0 for non-hot keys, and ascending from 1 in sort order for hot keys.

        Uses a binary search over the boundaries. Each projection compares the row with the middle boundary
        of its current range and appends one bit to the bucket ID, which keeps the generated code small
        even with many boundaries.
        """
        point, bucket = F.col("_point"), F.col(bucket_col)
        bucketed = df.withColumns(
            {
                "_point": F.when(self.is_hot(), _point(self.keys, self.order)),
                bucket_col: F.lit(0),
            }
        )
        boundaries_type = ArrayType(bucketed.schema["_point"].dataType)
        for level in reversed(range(len(self.cuts).bit_length())):
            half_range = 2**level
            midpoints_json = ",".join(self.cuts[half_range - 1 :: 2 * half_range])
            midpoints = F.from_json(
                F.lit(f"[{midpoints_json}]"), boundaries_type, JSON_TIMESTAMP_OPTIONS
            )
            bucketed = bucketed.withColumn(
                bucket_col,
                2 * bucket + F.when(point >= F.get(midpoints, bucket), 1).otherwise(0),
            )
        return bucketed.withColumn(
            bucket_col, F.when(point.isNotNull(), bucket + 1).otherwise(0)
        ).drop("_point")


class _Sample:
    """A sample of the input with about `SAMPLES_PER_BUCKET` points per minimum-size bucket."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        thin: Sampler | None = None,
    ) -> None:
        spark = df.sparkSession
        min_bucket_rows = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        stride = max(1, min_bucket_rows // SAMPLES_PER_BUCKET)
        # With no key columns, the whole input is treated as one hot key regardless of size.
        self.fewest_per_piece = min_bucket_rows // stride if keys else 1
        self.most_pieces = min(
            MAX_BUCKETS, BUCKETS_PER_PARTITION * shuffle_partitions(spark)
        )
        sampled = (
            thin(stride) if thin else df.filter(F.xxhash64(*keys, *order) % stride == 0)
        )
        self.points = sampled.select(_point(keys, order).alias("point"))

    def hot_pieces(self) -> tuple[dict[int, int], int]:
        """Return the number of full buckets per hot key hash, and the number of samples per bucket.

        The rollup adds the total sample count under a null hash, so one job returns it with the largest keys.
        """
        counts_with_total = (
            self.points.select("point._key_hash").rollup("_key_hash").count()
        )
        candidates = counts_with_total.filter(F.col("count") >= self.fewest_per_piece)
        counts = dict(
            candidates.orderBy(F.desc("count"), "_key_hash")
            .limit(self.most_pieces + 1)
            .collect()
        )
        samples_per_bucket = max(
            self.fewest_per_piece, math.ceil(counts.pop(None, 0) / self.most_pieces)
        )
        return {
            key_hash: count // samples_per_bucket
            for key_hash, count in counts.items()
            if count >= samples_per_bucket
        }, samples_per_bucket


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> HotKeys | None:
    """Return the hot keys to salt, or None if there are none. `salt_columns` distinguish rows within a key."""
    bucket_counts, _ = _Sample(df, keys, salt_columns).hot_pieces()
    return HotKeys(keys, bucket_counts) if bucket_counts else None


def find_hot_key_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    thin: Sampler | None = None,
) -> HotRanges | None:
    """Return the hot keys and their range boundaries on `order`, or None if no key is hot."""
    sample = _Sample(df, keys, order, thin)
    with cached(sample.points, eager=False) as points:
        bucket_counts, samples_per_bucket = sample.hot_pieces()
        if not bucket_counts:
            return None
        # Downsample to a fixed number of points per bucket so even the hottest key's sample fits in one task.
        boundary_stride = min(samples_per_bucket, SAMPLES_PER_BUCKET)
        boundaries = (
            points.filter(F.col("point._key_hash").isin(list(bucket_counts)))
            .sample(boundary_stride / samples_per_bucket, seed=0)
            .withColumn(
                "rank",
                F.row_number().over(
                    Window.partitionBy("point._key_hash").orderBy("point")
                ),
            )
            .filter(F.col("rank") % boundary_stride == 0)
            .select(
                "point._key_hash", "rank", F.to_json("point", JSON_TIMESTAMP_OPTIONS)
            )
            .collect()
        )
    return HotRanges(
        keys, bucket_counts, order, [point for _, _, point in sorted(boundaries)]
    )
