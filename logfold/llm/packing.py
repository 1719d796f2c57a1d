"""Pack tokenized documents into fixed-capacity training sequences.

Only a histogram of lengths is collected to the driver. The patterns fitted to it assign a slot to the n-th piece
of each length, so packing takes one ranking and one join against a table whose size is bounded by the capacity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.batches import (
    concat_ranges,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from logfold.llm.patterns import PackingPlan, plan_patterns
from logfold.llm.shipping import broadcast
from logfold.llm.spread import draw, with_exclusive_prefix_sum
from logfold.llm.tokenizer import TokenIds, Vocabulary
from logfold.session import materialize, session_settings

SEQUENCE_LENGTH = 1024

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _split_token_batch(
    doc_ids: pa.Array, tokens: TokenIds, eos_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(
        tokens.ids.astype(_TOKEN_ID_DTYPE, copy=False), np.cumsum(tokens.counts), eos_id
    )
    pieces_per_doc = tokens.counts // capacity + 1
    doc_indices = np.repeat(np.arange(len(doc_ids)), pieces_per_doc)
    piece_indices = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc)
    ends = (tokens.counts % capacity + 1)[doc_indices] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    offsets = (lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    id_bytes = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        id_bytes,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, ids), without a shuffle.

    `eos_id` is appended to every document, so a null or empty text yields just that token. Only documents
    longer than `capacity` are split, and only their first piece may be shorter than `capacity`. `ids` holds
    little-endian unsigned 32-bit integers. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    broadcast_vocabulary = broadcast(docs.sparkSession, vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches):
            encoder = encoder or broadcast_vocabulary.value.load()
            yield _split_token_batch(
                batch["doc_id"], encoder.encode(batch["text"]), eos_id, capacity
            )

    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(
        tokenize, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    )


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each length in each pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, count in Counter(pattern).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length`, packing contiguously from offset 0.

    Existing columns with those two names are replaced; all others are preserved. Duplicate rows are packed
    separately, and `seed` determines the order of equal-length pieces. Full-length pieces each get their own
    sequence without a shuffle; their sequence ids are unique but not consecutive. Raises ValueError if a
    length is null or outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    rank = F.col("rank")
    indexed_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        "length",
        F.monotonically_increasing_id().alias("number"),
    )
    # Materialize so that the generated row ids are stable across task retries.
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        materialized_df = materialize(indexed_df)

    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in (
        materialized_df.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    ):
        if size is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}.")
        histogram[size] = count if size < capacity else 0
    plan = plan_patterns(histogram)

    partial_df = materialized_df.filter(length < capacity).withColumn(
        "draw", draw("number", seed=seed)
    )
    slot_index = rank - F.col("first_rank")
    packed_df = (
        with_exclusive_prefix_sum(
            partial_df, "length", F.lit(1), ["draw", "number"], "rank"
        )
        .join(F.broadcast(spark.createDataFrame(_build_slot_table(plan))), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("stop_rank")))
        .select(
            "piece",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, F.col("per_sequence"))
            ).alias("sequence_id"),
            (F.col("first_offset") + slot_index % F.col("per_sequence") * length).alias(
                "offset"
            ),
        )
    )
    full_length_df = materialized_df.filter(length == capacity).select(
        "piece", F.col("number") + plan.total(), F.lit(0)
    )
    return packed_df.union(full_length_df).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with concatenated `ids` and its `doc_ids` and `lengths` in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
