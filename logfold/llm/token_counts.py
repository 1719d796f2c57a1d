"""Exact token counting, with large documents tokenized in parallel as overlapping chunks.

Tokenization near a chunk's edges may differ from that of the full text. Adjacent chunks are therefore spliced
at a stable boundary in their overlap: one that both chunks place between the same two tokens and that no
vocabulary merge can cross. The left chunk is correct up to that boundary, and the right chunk after it. If any
seam between chunks has no such boundary, the document is retried with larger chunks and overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.batches import slice_by_bytes
from logfold.llm.shipping import broadcast
from logfold.llm.spread import join_lookup_table
from logfold.llm.tokenizer import Encoder, Vocabulary
from logfold.operators.combine import union_all
from logfold.session import materialize, shuffle_partitions

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128

_MIN_OVERLAP_CHARS = 32
_OVERLAP_GROWTH_FACTOR = 4
# Maximum candidate boundaries per side of a seam. A lower limit makes retries more likely but never changes a count.
_BOUNDARIES_PER_SIDE = 16

_SIDE_SCHEMA = "digest STRING, seam BIGINT, is_left BOOLEAN, places ARRAY<STRING>, tokens_before ARRAY<BIGINT>"
_SIDE_ARROW_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "seam": pa.int64(),
        "is_left": pa.bool_(),
        "places": pa.list_(pa.string()),
        "tokens_before": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class _ChunkConfig:
    """Chunk layout: chunk i spans the `chars` characters from seam i to seam i + 1, plus `overlap` on each side."""

    chars: int
    overlap: int

    def start(self, chunk: int) -> int:
        return max(chunk * self.chars - self.overlap, 0)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split (digest, text) rows into (digest, chunk, is_last, text) rows. A full overlap follows every seam."""
        for batch in batches:
            for digest, value in zip(
                batch["digest"].to_pylist(), batch["text"], strict=True
            ):
                text = value.as_py()
                last_chunk = max(len(text) - self.overlap, 0) // self.chars
                for chunk in range(last_chunk + 1):
                    chunk_text = text[
                        self.start(chunk) : (chunk + 1) * self.chars + self.overlap
                    ]
                    row = {
                        "digest": digest,
                        "chunk": chunk,
                        "is_last": chunk == last_chunk,
                        "text": chunk_text,
                    }
                    yield pa.RecordBatch.from_pylist([row])

    def sides(
        self, encoder: Encoder, digest: str, chunk: int, is_last: bool, text: str
    ) -> list[dict]:
        """Return a chunk's candidate boundaries per seam. The document end is a seam with an empty right side."""
        start = self.start(chunk)
        radius = self.overlap // 2
        seams = [
            seam
            for seam, exists in ((chunk, chunk > 0), (chunk + 1, not is_last))
            if exists
        ]
        offset_ranges = [
            range(
                seam * self.chars - start - radius, seam * self.chars - start + radius
            )
            for seam in seams
        ]
        n_tokens, seam_boundaries = encoder.stable_boundaries(text, offset_ranges)
        rows = (
            [(chunk + 1, True, ["end"], [n_tokens]), (chunk + 1, False, ["end"], [0])]
            if is_last
            else []
        )
        for seam, boundaries in zip(seams, seam_boundaries, strict=True):
            candidates = boundaries[:_BOUNDARIES_PER_SIDE]
            keys = [
                f"{start + boundary.offset}:{boundary.left_id}:{boundary.right_id}"
                for boundary in candidates
            ]
            rows.append(
                (
                    seam,
                    seam > chunk,
                    keys,
                    [boundary.tokens_before for boundary in candidates],
                )
            )
        return [
            dict(zip(_SIDE_ARROW_SCHEMA.names, (digest, *row), strict=True))
            for row in rows
        ]


def _spliced_counts(
    texts: DataFrame, vocabulary: Broadcast, chunking: _ChunkConfig
) -> DataFrame:
    """Return `n_tokens` for each `digest`, or null if any seam has no common stable boundary."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or vocabulary.value.load()
            sides = [
                side
                for row in batch.to_struct_array()
                for side in chunking.sides(encoder, **row.as_py())
            ]
            yield pa.RecordBatch.from_pylist(sides, _SIDE_ARROW_SCHEMA)

    def get_side_boundaries(is_left: bool) -> Column:
        boundaries = F.map_from_arrays("places", "tokens_before")
        return F.first(
            F.when(F.col("is_left") == is_left, boundaries), ignorenulls=True
        )

    chunks = texts.mapInArrow(
        chunking.cut, "digest STRING, chunk BIGINT, is_last BOOLEAN, text STRING"
    )
    splice_key = F.get(F.array_intersect(F.map_keys("left"), F.map_keys("right")), 0)
    # Summed over all seams, these deltas telescope into the token counts between consecutive splice points.
    token_delta = F.col("left")[splice_key] - F.col("right")[splice_key]
    return (
        chunks.distinct()
        .repartition(shuffle_partitions(texts.sparkSession), "digest", "chunk")
        .mapInArrow(encode_chunks, _SIDE_SCHEMA)
        .groupBy("digest", "seam")
        .agg(
            get_side_boundaries(True).alias("left"),
            get_side_boundaries(False).alias("right"),
        )
        .groupBy("digest")
        .agg(
            F.when(F.count(token_delta) == F.count("*"), F.sum(token_delta)).alias(
                "n_tokens"
            )
        )
    )


def _count_tokens_chunked(
    texts: DataFrame, vocabulary: Broadcast, chunking: _ChunkConfig
) -> DataFrame:
    """Count tokens per digest, retrying with larger chunks until all seams align. A single chunk always aligns."""
    counts = materialize(_spliced_counts(texts, vocabulary, chunking))
    unaligned = counts.filter(F.col("n_tokens").isNull()).select("digest")
    if unaligned.isEmpty():
        return counts
    retry_config = _ChunkConfig(
        chunking.chars * _OVERLAP_GROWTH_FACTOR,
        chunking.overlap * _OVERLAP_GROWTH_FACTOR,
    )
    retry_texts = join_lookup_table(
        texts, unaligned, ["digest"], "left_semi", spread_by=["doc_id"]
    )
    return union_all(
        [counts.dropna(), _count_tokens_chunked(retry_texts, vocabulary, retry_config)]
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each (doc_id, text) row.

    Counts match encoding each text in a single call. Texts of up to `chunk_chars` are encoded without a
    shuffle. Longer texts are chunked, deduplicated and distributed across the cluster. Chunks grow only when
    a span has no stable boundary, such as a long run of one letter. Null text is treated as empty. Duplicate
    rows and null ids are preserved, and other columns are ignored.
    """
    if not _MIN_OVERLAP_CHARS <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"The overlap must lie between {_MIN_OVERLAP_CHARS} and the size of a chunk."
        )
    vocab_broadcast = broadcast(docs.sparkSession, vocabulary)

    @F.arrow_udf("BIGINT")
    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocab_broadcast.value.load()
        for texts in batches:
            yield pa.array(
                [
                    count
                    for rows in slice_by_bytes(texts)
                    for count in encoder.encode(texts[rows]).counts
                ]
            )

    needs_chunking = F.length("text") > chunk_chars
    digest = F.sha2("text", 256)
    doc_stats = materialize(
        docs.select(
            "doc_id",
            F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
            count_unchunked(F.when(~needs_chunking, F.col("text"))).alias("n_tokens"),
            F.when(needs_chunking, digest).alias("digest"),
        )
    )
    counted = doc_stats.filter(F.col("digest").isNull())
    pending = doc_stats.dropna(subset="digest").drop("n_tokens")
    if pending.isEmpty():
        return counted.drop("digest")
    texts = docs.filter(needs_chunking).select("doc_id", digest.alias("digest"), "text")
    counts = _count_tokens_chunked(
        texts, vocab_broadcast, _ChunkConfig(chunk_chars, overlap_chars)
    )
    return union_all(
        [
            counted,
            join_lookup_table(
                pending, counts, ["digest"], "inner", spread_by=["doc_id"]
            ),
        ]
    ).drop("digest")
