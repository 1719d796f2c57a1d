"""Near-duplicate detection by banded MinHash, verified with odd sketches and confirmed on full shingle sets.

Each stage processes fewer documents but more bytes per document:

1. Documents with identical shingle sets are deduplicated by digest.
2. Those that share a band key are compared by their 128-byte odd sketches. Pairs that share only
   boilerplate are filtered out here, and the rest form groups of highly similar candidates.
3. Only the candidates are shingled again, and linked if the similarity of their full sets reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logfold.llm.batches import slice_by_bytes, split_batches_by_bytes
from logfold.llm.linking import BlockSize, link_within_groups
from logfold.llm.odd_sketches import (
    ExactJaccardMatcher,
    Sketcher,
    SketchMatcher,
    iter_shingle_sets,
)
from logfold.llm.spread import find_component_roots, join_lookup_table
from logfold.llm.text import WORD_PATTERN
from logfold.operators.combine import union_all
from logfold.session import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8


def _sketch_documents(
    texts: DataFrame, sketcher: Sketcher, shingle_words: int
) -> DataFrame:
    """Return each row's `node`, `n_shingles`, shingle set `digest`, band keys (`buckets`) and odd `sketch`."""

    def sketch_shingles(shingles: np.ndarray) -> tuple:
        samples = sketcher.samples(shingles)
        digest = xxh3_128_digest(shingles.tobytes())
        return (
            len(shingles),
            digest,
            sketcher.band_keys(samples),
            sketcher.odd_sketch(samples),
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            columns = zip(
                *map(sketch_shingles, iter_shingle_sets(batch["text"], shingle_words)),
                strict=True,
            )
            yield pa.record_batch(
                [batch["node"], *map(pa.array, columns)],
                names=["node", "n_shingles", "digest", "buckets", "sketch"],
            )

    schema = "node BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>, sketch BINARY"
    return texts.mapInArrow(sketch_partition, schema)


def _shingle_set_payload(sketcher: Sketcher, shingle_words: int) -> Column:
    """Return a binary column holding the odd sketch of `text` followed by its full shingle set."""

    @F.arrow_udf("BINARY")
    def encode_payloads(texts: pa.Array) -> pa.Array:
        sets = (
            shingles
            for rows in slice_by_bytes(texts)
            for shingles in iter_shingle_sets(texts[rows], shingle_words)
        )
        return pa.array(
            [
                sketcher.odd_sketch(sketcher.samples(shingles)) + shingles.tobytes()
                for shingles in sets
            ],
            pa.binary(),
        )

    return encode_payloads("text")


def _link_exact_duplicates(valid_docs: DataFrame) -> DataFrame:
    """Return (node, neighbour) edges from each duplicate to the lowest-id document with the same shingle set."""
    digest_groups = valid_docs.groupBy("digest").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("members")
    )
    duplicates = materialize(digest_groups.filter(F.col("members") > 1).drop("members"))
    members = join_lookup_table(
        valid_docs.select("node", "digest"),
        duplicates,
        ["digest"],
        "inner",
        spread_by=["node"],
    )
    return members.filter(F.col("node") != F.col("neighbour"))


def _find_bucket_collisions(unique_docs: DataFrame) -> DataFrame:
    """Return the documents that share buckets, with only those `buckets` and their total size as `centrality`."""
    entries = unique_docs.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collisions = (
        join_lookup_table(
            entries, shared_buckets, ["bucket"], "inner", spread_by=["node"]
        )
        .groupBy("node")
        .agg(
            F.collect_set("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    return collisions.join(unique_docs.select("node", "sketch").distinct(), "node")


def _group_candidates(
    collisions: DataFrame, sketcher: Sketcher, size: BlockSize
) -> DataFrame:
    """Return (node, group, centrality), where a group is a connected component of pairs that pass the sketch filter."""
    payload = F.col("sketch").alias("payload")
    members = collisions.select(
        F.explode("buckets").alias("group"), "node", "centrality", payload
    )
    components = find_component_roots(
        link_within_groups(members, partial(SketchMatcher, sketcher), size)
    )
    all_nodes = union_all(
        [components, components.select(F.col("root").alias("node"), "root").distinct()]
    )
    return all_nodes.withColumnRenamed("root", "group").join(
        collisions.select("node", "centrality").distinct(), "node"
    )


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, sketcher: Sketcher, shingle_words: int
) -> DataFrame:
    """Add shingle sets to materialized candidates as `payload`, dropping duplicate rows that would all share a tile."""
    candidate_texts = join_lookup_table(
        texts.dropna(), candidates, ["node"], "inner", spread_by=["node"]
    ).filter(F.col("text").rlike(WORD_PATTERN))
    members = materialize(
        candidate_texts.withColumn(
            "payload", _shingle_set_payload(sketcher, shingle_words)
        ).drop("text")
    )
    return (
        materialize(members.distinct())
        if members.count() > candidates.count()
        else members
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    seed: int = 0,
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Each text becomes a set of word shingles, with A to Z lower-cased; a text shorter than a shingle yields one.
    Documents are linked if the Jaccard similarity of their sets reaches `threshold`. `component_id` is the smallest
    id in the connected component, and that document is `kept`. There are no false positives, and a pair exactly at
    the threshold is missed with a probability of about 1 in 100,000.

    A null text or one without words is never linked. Neither is a row with a null id, which is kept and has a
    null component. Rows that share an id count as one document and all get its result. Other columns are ignored.
    """
    sketcher = Sketcher(threshold, seed)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    sketches = materialize(_sketch_documents(texts, sketcher, shingle_words))
    valid_docs = sketches.filter(F.col("node").isNotNull() & (F.col("n_shingles") > 0))

    exact_links = materialize(_link_exact_duplicates(valid_docs))
    unique_docs = join_lookup_table(
        valid_docs,
        exact_links.drop("neighbour"),
        ["node", "digest"],
        "left_anti",
        spread_by=["node"],
    )
    candidates = materialize(
        _group_candidates(
            materialize(_find_bucket_collisions(unique_docs)), sketcher, block_size
        )
    )
    members = _with_shingle_sets(candidates, texts, sketcher, shingle_words)
    near_links = link_within_groups(
        members, partial(ExactJaccardMatcher, sketcher), block_size
    )

    roots = find_component_roots(near_links.unionByName(exact_links.drop("digest")))
    return sketches.join(roots, "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "node").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns and one row per non-null id.

    The texts are not shuffled as long as the ids to drop are few enough to broadcast.
    """
    components = find_near_duplicates(docs, threshold, shingle_words).dropna(
        subset="doc_id"
    )
    id_counts = components.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    flagged = join_lookup_table(
        rows, duplicate_ids, ["doc_id"], "left", spread_by=["doc_id"]
    )
    retained_docs = flagged.filter(F.col("kept").isNull()).select("doc")
    if not duplicate_ids.filter("kept").isEmpty():
        deduplicated = (
            flagged.filter("kept")
            .groupBy("doc_id")
            .agg(F.min_by("doc", F.xxhash64("doc.text")).alias("doc"))
        )
        retained_docs = retained_docs.union(deduplicated.select("doc"))
    return retained_docs.select("doc.*")
