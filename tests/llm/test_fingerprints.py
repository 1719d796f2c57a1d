"""Test threshold-scaled sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from logfold.llm import fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_from_texts,
    get_executed_plan,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import create_dataframe


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_min_hash(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 2000)]
    rows = (
        create_documents_from_texts(spark, texts)
        .select("text", fingerprints.sketch("text", 1), fingerprints.sketch("text"))
        .collect()
    )
    for text, all_hashes, sampled_hashes in rows:
        assert len(all_hashes) == len(get_shingles((text or "").lower(), 5))
        assert sampled_hashes == (
            [value for value in all_hashes if value < 2**60] or all_hashes[:1]
        )


def test_containment_detects_paragraph_in_book(spark):
    rng = random.Random(2)
    paragraph = generate_text(rng, 800)
    unrelated_text = generate_text(rng, 800)
    book = f"{generate_text(rng, 30_000)} {paragraph} {generate_text(rng, 30_000)}"
    rows = [
        (1, paragraph, book),
        (2, f"{paragraph} {unrelated_text}", book),
        (3, unrelated_text, book),
    ]
    pairs_df = create_dataframe(spark, rows, "n INT, text STRING, book STRING")
    contained, half_contained, disjoint = (
        fingerprints.compare_texts(pairs_df, "text", ["book"]).orderBy("n").collect()
    )
    assert (contained.within_book, disjoint.within_book) == (1, 0)
    assert half_contained.within_book == pytest.approx(0.5, abs=0.12)
    assert contained.near_book == pytest.approx(800 / 60_800, rel=0.3)


def test_similarity_is_defined_for_edge_cases_and_duplicate_rows(spark):
    rows = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        (None, "x"),
        ("x", "y"),
        ("x", "y"),
    ]
    pairs_df = with_conflicting_columns(
        create_dataframe(spark, rows, "text STRING, other STRING")
    ).withColumn("fingerprint", F.lit(1))
    results = fingerprints.compare_texts(pairs_df, "text", ["other"]).collect()
    assert [row.near_other for row in results] == [1.0] * (len(EDGE_CASE_TEXTS) + 1) + [
        0.0
    ] * 3
    assert all(
        (row.fingerprint == row.other_fingerprint) == (row.near_other == 1)
        for row in results
    )
    assert fingerprints.compare_texts(pairs_df.limit(0), "text", ["other"]).isEmpty()


def test_merged_sketches_match_full_text_sketch(spark):
    words = generate_text(random.Random(3), 900).split()
    docs_df = create_documents_from_texts(
        spark, [" ".join(words[:504]), " ".join(words[500:]), "short"]
    )
    prefix, suffix, full_text = (
        F.lit(" ".join(part)) for part in (words[:504], words[500:], words)
    )
    partial_sketches = fingerprints.sketch(prefix), fingerprints.sketch(suffix)
    for fraction in (1 / 8, 1 / 32):
        sketch_cols = fingerprints.merge_sketches(
            *partial_sketches, fraction=fraction
        ), fingerprints.sketch(full_text, fraction)
        merged, expected = spark.range(1).select(*sketch_cols).first()
        sketches_df = docs_df.select(
            (F.col("doc_id") < 2).alias("is_part"),
            fingerprints.sketch("text").alias("sketch"),
        )
        merged_by_key_df = fingerprints.merge_sketches_by_key(
            sketches_df, ["is_part"], fraction
        ).filter("is_part")
        assert (
            merged == expected == sorted(row.hash for row in merged_by_key_df.collect())
        )


def test_sketch_plan_has_no_python_udfs_or_shuffles(spark):
    pairs_df = spark.range(3).selectExpr("'a' || id AS a", "'b' || id AS b")
    plan = get_executed_plan(fingerprints.compare_texts(pairs_df, "a", ["b"]))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 2
