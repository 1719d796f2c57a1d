"""Test capped water-filling allocation against a reference implementation that uses exact fractions."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from logfold.llm import mixing, queries
from logfold.session import session_settings
from tests.llm.corpus import (
    documents,
    generate_documents_with_edge_cases,
    write_table,
    stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def water_fill(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            source: Fraction(remaining_budget * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def count_copies_by_source(spark, rows, weights, **kwargs):
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights = spark.createDataFrame(weights, "source STRING, weight DOUBLE")
    mixed_df = mixing.plan_mixture(
        mixing.compute_document_sizes(docs_df), weights, **kwargs
    ).apply(docs_df)
    assert mixed_df.columns == docs_df.columns and mixed_df.subtract(docs_df).isEmpty()
    return Counter(row.source for row in mixed_df.collect())


def test_each_source_meets_target_within_half_its_largest_document(spark, corpus):
    results_by_id = {
        row.doc_id: row for row in queries.mix_document_sources(spark, corpus).collect()
    }
    docs = stored_rows(corpus)
    rows_by_source = defaultdict(list)
    for doc in docs:
        assert results_by_id[doc["doc_id"]].size == len(split_words(doc["text"]))
        rows_by_source[doc["source"]].append(results_by_id[doc["doc_id"]])
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    assert len(results_by_id) == len(docs)
    for source, target in water_fill(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(float(target)))
            for row in rows
        )
        assert all(row.taken == row.size * row.copies <= 3 * row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def test_mixture_is_independent_of_row_order_and_query_plan(
    spark, odd_corpus, tmp_path, request
):
    expected = collect_sorted_rows(queries.mix_document_sources(spark, odd_corpus))
    request.getfixturevalue("without_broadcasts")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                queries.mix_document_sources(
                    spark,
                    write_table(tmp_path, generate_documents_with_edge_cases()[::-1]),
                )
            )
            == expected
        )


def test_redistributed_budget_can_push_another_source_to_its_cap(spark):
    sources = ["a"] * 2 + ["b"] * 12 + [None] * 86
    rows = [(n, "word", None, source) for n, source in enumerate(sources)]
    assert count_copies_by_source(
        spark, rows, [("a", 1.0), ("b", 1.0), (None, 1.0)]
    ) == {"a": 6, "b": 36, None: 58}


def test_unreachable_budget_repeats_weighted_rows_for_max_epochs(spark):
    rows = [
        (1, "x y", None, "a"),
        (1, "x y", None, "a"),
        (None, "x", None, "a"),
        (2, None, None, "wordless"),
    ]
    rows += [
        (3, "x", None, "zero"),
        (4, "x", None, "unweighted"),
        (5, "x", None, "nan"),
    ]
    weights = [
        ("a", 1.0),
        ("a", None),
        ("wordless", 9.0),
        ("zero", 0.0),
        ("nan", float("nan")),
        ("absent", 4.0),
    ]
    assert count_copies_by_source(spark, rows, weights, budget=1000, max_epochs=2) == {
        "a": 6
    }
