"""Vectorized helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The text that a task works on at once. Its working arrays are some tens of times as large.
BLOCK_BYTES = 2 * 1024**2


def slice_by_bytes(texts: pa.Array, limit: int = BLOCK_BYTES) -> list[slice]:
    """Consecutive runs of rows, each holding at most `limit` bytes besides its first text."""
    block = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // limit
    )
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their `text` column instead of by their number of rows."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], limit):
            yield batch[rows]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, with A to Z lower-cased, and the number in each text. Null has none."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
    return flat.filter(is_word), np.bincount(owners, minlength=len(texts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range [start, start + length), one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of the values as a list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers in which every bit affects all others."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
