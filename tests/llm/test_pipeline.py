"""Tests for each stage of the corpus pipeline. All credentials are fake."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from logfold.llm.queries import PACKING_VOCABULARY
from logfold.session import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_documents_with_edge_cases,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_token_counts import library_encoder


def test_each_stage_processes_full_output_of_previous_stage(spark):
    rng = random.Random(20)
    clean_rows = generate_documents_with_edge_cases()[:120]
    prefix = generate_text(rng, 80)
    suffix = generate_text(rng, 80)
    injected_rows = [
        (1001, None, "en", "hot"),
        (1002, "12 34 !!", None, None),
        (1003, clean_rows[0][1], "en", "hot"),
        (
            1004,
            replace_random_words(rng, max((row[1] for row in clean_rows), key=len), 2),
            None,
            "hot",
        ),
        (
            1005,
            f'{prefix} token = "madeup12345" q7Zk2Vx9LpR4mT8wYb3Nc6Hd {suffix}',
            "en",
            "tiny",
        ),
        clean_rows[5],
        (None, generate_text(rng, 50), "en", "tiny"),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + injected_rows))
    stage_outputs = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
    identified, deduplicated, redacted, mixed, pieces = stage_outputs

    clean_ids = [row[0] for row in clean_rows]
    assert Counter(row.doc_id for row in identified) == Counter(
        [*clean_ids, 1003, 1004, 1005, clean_rows[5][0], None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean_ids, 1005, None]
    )
    expected_texts = {row.doc_id: row.text for row in deduplicated} | {
        1005: f'{prefix} token = "[REDACTED]" [REDACTED] {suffix}'
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(redacted) and max(copy_counts.values()) == 3

    assert_contiguous_packing(pieces, 1024)
    token_ids = {
        doc_id: [*library_encoder(PACKING_VOCABULARY)(expected_texts[doc_id]), 2]
        for doc_id in copy_counts
    }
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == copy_counts
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids[doc_id]) * count for doc_id, count in copy_counts.items()
    )
    for piece in pieces:
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_pipeline_runs_from_data_directory(spark, corpus, empty_corpus):
    pieces = corpus_pipeline.run(spark, corpus).drop("ids").collect()
    assert (assert_contiguous_packing(pieces, 1024) == 0) == (corpus == empty_corpus)
