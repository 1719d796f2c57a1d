"""Test language identification on held-out documents."""

import math
import random
import string

import numpy as np
from pyspark.sql import functions as F

from logfold.llm import language, queries
from tests.llm.corpus import (
    documents,
    assign_fold,
    create_documents_from_texts,
    generate_documents_with_edge_cases,
    get_executed_plan,
    generate_text,
    write_table,
    stored_rows,
    with_conflicting_columns,
)


def test_predicts_language_of_held_out_documents(spark, corpus):
    predictions = {
        row.doc_id: row
        for row in queries.predict_document_languages(spark, corpus).collect()
    }
    docs = stored_rows(corpus)
    assert len(predictions) == len(docs)
    for doc in docs:
        row = predictions[doc["doc_id"]]
        assert (
            row.held_out == (assign_fold(doc["doc_id"], 3) == 1) and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
    held_out_docs = [
        doc for doc in docs if doc["lang"] and predictions[doc["doc_id"]].held_out
    ]
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out_docs
    ) >= 0.97 * len(held_out_docs)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, odd_corpus, tmp_path
):
    rows = [
        (doc_id, text, "xx" if assign_fold(doc_id, 3) == 1 else lang)
        for doc_id, text, lang, _ in generate_documents_with_edge_cases()
    ]
    results = (
        queries.predict_document_languages(spark, data_dir).collect()
        for data_dir in (odd_corpus, write_table(tmp_path, rows[::-1]))
    )
    expected, actual = map(sorted, results)
    assert expected == actual


def test_hierarchical_classifier_groups_unmapped_languages_in_other_family(spark):
    label_mapping = {"fr": "made-up-1", "es": "made-up-2", "de": "made-up-3"}
    rows = [
        (doc_id, text, label_mapping.get(lang, lang))
        for doc_id, text, lang, _ in generate_documents_with_edge_cases()
    ]
    identifier = language.train_identifier(documents(spark, rows), max_training_rows=60)
    assert {
        family: len(classifier.pairs)
        for family, classifier in identifier.languages.items()
    } == {"germanic": 0, "other": 3}
    for lang in ("en", "de", "fr", "es"):
        assert identifier.predict(generate_text(random.Random(6), 15, lang).upper())[
            "lang"
        ] == label_mapping.get(lang, lang)


def test_long_text_features_are_independent_of_window_size(monkeypatch):
    rng = random.Random(7)
    text = f"{generate_text(rng, 300)} {generate_text(rng, 900, 'fr')}"
    expected = language.extract_text_features(text)
    monkeypatch.setattr(language, "_WINDOW_CHARS", 1000)
    assert all(map(np.array_equal, expected, language.extract_text_features(text)))


def test_filter_drops_only_unidentifiable_documents(spark):
    identifiable_rows = generate_documents_with_edge_cases()[:120]
    identifiable_rows += [
        identifiable_rows[0],
        (None, identifiable_rows[1][1], None, None),
    ]
    unidentifiable_rows = [
        (1001, None, "en"),
        (1002, "12 34", "en"),
        (1003, "это выдуманный текст на другом языке " * 5),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, identifiable_rows + unidentifiable_rows)
    )
    filtered_df = language.filter_by_language(
        docs_df, language.train_identifier(docs_df)
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted((row[:4] for row in filtered_df.collect()), key=repr) == sorted(
        identifiable_rows, key=repr
    )


def test_filter_keeps_short_and_mixed_language_texts_despite_low_confidence(spark):
    rng = random.Random(8)
    identifier = language.train_identifier(
        documents(spark, generate_documents_with_edge_cases())
    )
    texts = [
        " ".join(
            generate_text(rng, num_words, lang) for lang in ("en", "de", "fr", "es")
        )
        for num_words in (3, 50, 400) * 20
    ]
    low_confidence_df = create_documents_from_texts(
        spark,
        [
            text
            for text in texts
            if identifier.predict(text)["score"] < language.MIN_SCORE
        ],
    )
    filtered_df = language.filter_by_language(low_confidence_df, identifier)
    assert get_executed_plan(filtered_df).count("predict(") == 1
    assert filtered_df.count() == low_confidence_df.count() > 10
    assert language.filter_by_language(
        low_confidence_df, identifier, min_familiarity=math.inf
    ).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    assert (
        language.train_identifier(documents(spark, [(1, "no label")])).predict("text")[
            "lang"
        ]
        == "und"
    )


def test_duplicates_do_not_skew_or_inflate_training_sample(spark):
    docs_df = documents(spark, generate_documents_with_edge_cases()[:12])
    duplicated_df = docs_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(500)))
    )
    baseline, with_duplicates = (
        language.train_identifier(df, max_training_rows=40)
        for df in (docs_df, duplicated_df)
    )
    assert {
        label
        for classifier in with_duplicates.languages.values()
        for label in classifier.labels
    } == {"en", "de", "fr", "es"}
    assert np.array_equal(with_duplicates.families.weights, baseline.families.weights)


def test_training_collects_only_weights_to_driver(spark, task_total):
    # Synthetic texts of random letters have many distinct n-grams, about 15 MB of features in total.
    rng = random.Random(9)
    texts = ("".join(rng.choices(string.ascii_lowercase, k=2000)) for _ in range(400))
    docs_df = documents(
        spark,
        [(doc_id, text, ("en", "de")[doc_id % 2]) for doc_id, text in enumerate(texts)],
    )
    assert (
        task_total("resultSize", lambda: language.train_identifier(docs_df))
        < 2 * 1024**2
    )


def test_each_pairwise_svm_is_fitted_on_all_samples_of_both_classes(spark):
    docs_df = documents(spark, generate_documents_with_edge_cases()[:120])
    identifier = language.train_identifier(
        docs_df, families={"de": "west", "fr": "west", "es": "east"}
    )
    training_rows = (
        docs_df.select("lang", "text")
        .distinct()
        .orderBy("lang", F.xxhash64("text"))
        .collect()
    )

    def extract_features(langs):
        return [
            language.extract_text_features(text)
            for lang, text in training_rows
            if lang in langs.split()
        ]

    def fit_pairwise_svms(*class_pairs):
        return np.column_stack(
            [
                language._fit_linear_svm(*map(extract_features, pair))
                for pair in class_pairs
            ]
        )

    assert identifier.families.labels == ["east", "other", "west"]
    assert np.array_equal(
        identifier.families.weights,
        fit_pairwise_svms(("es", "en"), ("es", "de fr"), ("en", "de fr")),
    )
    assert np.array_equal(
        identifier.languages["west"].weights, fit_pairwise_svms(("de", "fr"))
    )
    all_features = extract_features("de fr") + extract_features("en es")
    assert np.array_equal(
        identifier.familiarities,
        language._compute_familiarity_weights(all_features, len(all_features)),
    )
