"""FracMinHash text sketches, implemented as column expressions that run in the JVM.

A sketch is the sorted set of shingle hashes in the lowest `fraction` of the hash range
(Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Unlike a
fixed-size signature, it samples short and long texts at the same rate, so it can estimate containment,
and the sketch of a collection can be computed by merging the sketches of its members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.binding import bind_once
from logfold.llm.text import words

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8

_HASH_RANGE = 2**63


def _hash_shingle(shingle: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(shingle), 1)


def _is_sampled(value: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}.")
    return value <= int(fraction * _HASH_RANGE) - 1


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    """Return the sorted, distinct hashes below the threshold, falling back to the minimum hash if there are none."""

    def select_hashes(values: Column) -> Column:
        sampled = F.filter(values, lambda value: _is_sampled(value, fraction))
        return F.sort_array(
            F.array_union(sampled, F.array_compact(F.array(F.array_min(values))))
        )

    return bind_once(hashes, select_hashes)


def sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Compute the sketch of a full text's lowercased word shingles as an array of 63-bit hashes.

    A text with fewer than `shingle_size` words is treated as one shingle. If no hash falls below the
    threshold, the minimum hash is kept so that short texts remain distinguishable. The sketch is empty only
    if the text is null or has no words. The result is deterministic, and the cost is linear in text length.
    """

    def hash_shingles(tokens: Column) -> Column:
        start_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - shingle_size + 1, F.lit(1))
        )
        return F.transform(
            start_tokens,
            lambda _, i: _hash_shingle(F.slice(tokens, i + 1, shingle_size)),
        )

    return _sample_hashes(bind_once(words(F.lower(text)), hash_shingles), fraction)


def merge_sketches(
    *sketches: Column | str, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Merge sketches into the sketch of their union. A `fraction` smaller than the inputs' downsamples the result."""
    return _sample_hashes(F.concat(*sketches), fraction)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Merge the `sketch` column by key. Returns one row per key and sampled `hash` to support groups of any size."""
    hashes = sketches.select(*keys, F.explode("sketch").alias("hash"))
    return hashes.filter(_is_sampled(F.col("hash"), fraction)).distinct()


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query` shingles that also occur in `reference`. Return 1 if `query` is empty."""
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query)),
        F.lit(1.0),
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Fingerprint `text_col` and compare it with each of `other_cols` in the same row, without a shuffle.

    Adds `fingerprint` and, for each other column X, `X_fingerprint`, `near_X` (Jaccard similarity) and `within_X`
    (containment of the text in X). Existing columns with these names are overwritten. Rows are processed
    independently, including duplicates, and null text is treated as empty.
    """
    sketch_col = "fingerprint"
    other_sketch_cols = {col: f"{col}_fingerprint" for col in other_cols}
    sketches = {sketch_col: sketch(text_col, fraction)} | {
        name: sketch(col, fraction) for col, name in other_sketch_cols.items()
    }
    return (
        df.withColumns(sketches)
        .withColumns(
            {
                f"near_{col}": estimate_jaccard(sketch_col, name)
                for col, name in other_sketch_cols.items()
            }
        )
        .withColumns(
            {
                f"within_{col}": estimate_containment(sketch_col, name)
                for col, name in other_sketch_cols.items()
            }
        )
        .withColumns({name: sketch_to_hex(name) for name in sketches})
    )
