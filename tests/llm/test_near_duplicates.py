"""Test near-duplicate components against exact all-pairs Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from logfold.llm import linking, near_duplicates, odd_sketches, queries
from tests.llm.corpus import (
    documents,
    replace_random_words,
    find_connected_components,
    create_documents_from_texts,
    generate_text,
    get_shingles,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def find_near_duplicates_brute_force(texts_by_id, threshold, shingle_size):
    shingles_by_id = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts_by_id.items()
    }

    def is_near_duplicate(left, right):
        intersection_size = (
            len(left & right)
            if min(len(left), len(right)) >= threshold * max(len(left), len(right))
            else 0
        )
        return intersection_size > 0 and intersection_size >= threshold * (
            len(left) + len(right) - intersection_size
        )

    edges = [
        pair
        for pair in combinations(shingles_by_id, 2)
        if is_near_duplicate(*map(shingles_by_id.get, pair))
    ]
    roots = find_connected_components(list(shingles_by_id), edges)
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def test_components_match_brute_force(spark, corpus):
    texts_by_id = {doc["doc_id"]: doc["text"] for doc in stored_rows(corpus)}
    assert collect_sorted_rows(
        queries.find_duplicate_components(spark, corpus)
    ) == find_near_duplicates_brute_force(texts_by_id, Fraction(85, 100), 3)


@pytest.mark.parametrize("shuffled_joins", [False, True])
def test_matches_brute_force_on_loose_cluster_chain_and_borderline_pairs(
    spark, request, shuffled_joins
):
    if shuffled_joins:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(15)
    base_text = generate_text(rng, 150)
    chain = [generate_text(rng, 150)]
    cluster = [
        replace_random_words(rng, base_text, rng.randint(0, 7)) for _ in range(120)
    ]
    cluster += [replace_random_words(rng, text, 2) for text in cluster[:40]]
    while len(chain) < 20:
        chain.append(replace_random_words(rng, chain[-1], 3))
    word_lists = [[f"p{pair}w{n}" for n in range(102)] for pair in range(40)]
    borderline = [
        " ".join(part)
        for n, words in enumerate(word_lists)
        for part in (words, words[: 86 + n % 2])
    ]
    texts = rng.sample(cluster + chain + borderline, 260)
    components_df = near_duplicates.find_near_duplicates(
        create_documents_from_texts(spark, texts),
        0.85,
        3,
        block_size=linking.BlockSize(8),
    )
    assert collect_sorted_rows(components_df) == find_near_duplicates_brute_force(
        dict(enumerate(texts)), Fraction(85, 100), 3
    )


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    original_search = linking._search_tiles
    tile_row_counts = []

    def search_tiles_spy(tiles_df, predicate):
        tile_row_counts.append(tiles_df.count())
        return original_search(tiles_df, predicate)

    monkeypatch.setattr(linking, "_search_tiles", search_tiles_spy)
    base_text = generate_text(random.Random(16), 300)
    components_df = near_duplicates.find_near_duplicates(
        create_documents_from_texts(
            spark, [f"{base_text} visitor {n}" for n in range(5000)]
        )
    )
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 5000)
    ]
    assert sum(tile_row_counts) < 5000


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarities_accurately(similarity):
    rng = np.random.default_rng(17)
    sketcher = odd_sketches.Sketcher(0.8)
    hamming_distances = []
    num_exclusive = round(500 * (1 - similarity))
    for union in rng.integers(0, 2**64, (400, 1000), np.uint64):
        left, right = (
            sketcher.odd_sketch(sketcher.samples(subset))
            for subset in (union[num_exclusive:], union[:-num_exclusive])
        )
        hamming_distances.append(
            (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()
        )
    estimates = odd_sketches.estimate_similarity(np.array(hamming_distances))
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert (
        estimates.std()
        < 1.2 * (similarity * (1 - similarity) / odd_sketches.SAMPLES) ** 0.5
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(18)
    text = generate_text(rng, 200)
    unrelated_text = generate_text(rng, 200)
    expected_rows = [
        (None, text),
        (1, None),
        (2, None),
        (3, " "),
        (4, text),
        (7, unrelated_text),
    ]
    docs_df = documents(
        spark,
        [
            *expected_rows,
            (5, text.upper()),
            (6, replace_random_words(rng, text, 1)),
            (6, None),
            (7, unrelated_text),
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(
        with_conflicting_columns(docs_df)
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_duplicate_rows_with_same_id_appear_once_per_candidate_group(
    spark, monkeypatch
):
    rng, max_group_sizes = random.Random(21), []
    text = generate_text(rng, 200)
    texts_by_id = {
        1: replace_random_words(rng, text, 1),
        2: text,
        3: generate_text(rng, 200),
    }

    def link_within_groups_spy(members_df, *args):
        max_group_sizes.append(
            members_df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return linking.link_within_groups(members_df, *args)

    monkeypatch.setattr(near_duplicates, "link_within_groups", link_within_groups_spy)
    results = collect_sorted_rows(
        near_duplicates.find_near_duplicates(
            documents(spark, [*texts_by_id.items(), *[(2, text)] * 999])
        )
    )
    assert [(row[0], *row[2:]) for row in results] == [
        (1, 1, True),
        *[(2, 1, False)] * 1000,
        (3, 3, True),
    ]
    assert max_group_sizes == [2, 2]
