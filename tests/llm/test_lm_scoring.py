"""Test language model scoring: exact counts, normalized probabilities, and held-out lift over the unigram model."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logfold.llm import lm_scoring, maxent, queries, word_tree
from logfold.llm.word_tree import WordTree
from logfold.session import session_settings
from tests.llm.corpus import (
    documents,
    assign_fold,
    create_documents_from_texts,
    stored_rows,
    with_conflicting_columns,
    split_words,
)

VOCABULARY = [f"w{n}" for n in range(60)]


def tokenize(text):
    return [*split_words(text), None]


def compute_expected_unigram_stats(text, counts):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    base_score = sum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(counts[token] > 0 for token in tokens),
        pytest.approx(base_score, rel=1e-9, abs=1e-9),
    )


def generate_markov_text(rng, lag):
    """Generate text in which each word is determined by the word `lag` positions earlier with probability 0.9."""
    word_ids = [rng.randrange(len(VOCABULARY)) for _ in range(lag)]
    while len(word_ids) < 200:
        word_ids.append(
            (7 * word_ids[-lag] + 1 if rng.random() < 0.9 else rng.getrandbits(20))
            % len(VOCABULARY)
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def generate_uniform_text(num_tokens, vocab_size):
    """Generate one token sequence sampled uniformly from the first `vocab_size` word IDs."""
    word_ids = np.random.default_rng(18).integers(vocab_size, size=num_tokens)
    context = np.concatenate([np.zeros(maxent.HISTORY_LENGTH), word_ids + 1]).astype(
        np.uint64
    )
    return maxent.Tokens(
        context, np.arange(num_tokens) + maxent.HISTORY_LENGTH, word_ids
    )


def test_counts_are_exact_and_context_improves_held_out_scores(spark, corpus):
    docs = stored_rows(corpus)
    counts = Counter(
        token
        for doc in docs
        if assign_fold(doc["doc_id"], 7) != 2
        for token in tokenize(doc["text"])
    )
    results_by_id = {
        row.doc_id: row for row in queries.score_documents(spark, corpus).collect()
    }
    assert len(results_by_id) == len(docs)
    for doc in docs:
        row = results_by_id[doc["doc_id"]]
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
        ) == compute_expected_unigram_stats(doc["text"], counts)
        assert (
            row.held_out == (assign_fold(doc["doc_id"], 7) == 2)
            and -math.inf < row.score < 0
        )
    assert {row.train_tokens for row in results_by_id.values()} <= {counts.total()}
    assert (
        sum(
            row.score - row.base_score for row in results_by_id.values() if row.held_out
        )
        >= 0
    )


@pytest.mark.parametrize("lag", [1, 2])
def test_distributed_training_learns_bigrams_and_skip_grams(spark, monkeypatch, lag):
    monkeypatch.setattr(lm_scoring, "_MIN_TASK_TOKENS", 1000)
    rng = random.Random(lag)
    model = lm_scoring.train_language_model(
        create_documents_from_texts(
            spark, [generate_markov_text(rng, lag) for _ in range(1500)]
        ),
        table_bits=14,
    )
    held_out_text = generate_markov_text(rng, lag)
    docs_df = create_documents_from_texts(
        spark, [held_out_text, " ".join(rng.sample(held_out_text.split(), 200))]
    )
    ordered, shuffled = (
        lm_scoring.score_texts(docs_df, model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 5 and shuffled.perplexity > len(VOCABULARY)


@pytest.mark.usefixtures("without_broadcasts")
def test_joins_rare_words_and_scores_each_duplicate_row(spark):
    rng = random.Random(13)
    texts = [
        " ".join(rng.choices(VOCABULARY, [1 / (n + 1) for n in range(60)], k=30))
        for _ in range(30)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    model = lm_scoring.train_language_model(
        docs_df, rounds=1, table_bits=10, frequent_words=8
    )
    counts = Counter(token for _, text in rows for token in tokenize(text))
    assert 1 < len(model.frequent.words) <= 9 and model.distinct_tokens == len(counts)

    rows.append((99, "never seen w59 W59"))
    scored_rows = [
        row[:4]
        for row in lm_scoring.score_texts(documents(spark, rows), model).collect()
    ]
    assert len(scored_rows) == len(rows)
    assert all(
        (doc_id, *compute_expected_unigram_stats(text, counts)) in scored_rows
        for doc_id, text in rows
    )


def test_next_token_probabilities_sum_to_one(spark):
    rng = random.Random(14)
    texts = [generate_markov_text(rng, 1) for _ in range(200)] + [
        " ".join(f"r{n}" for n in range(size)) for size in (1500, 3000)
    ]
    model = lm_scoring.train_language_model(
        create_documents_from_texts(spark, texts),
        rounds=1,
        table_bits=12,
        frequent_words=2000,
    )
    counts = Counter(token for text in texts for token in tokenize(text))
    total_probability = 0.0
    candidates = [*counts, "unknown"]
    encoded_df = lm_scoring.encode_texts(
        create_documents_from_texts(
            spark, [f"w1 w8 w57 {token or ''}" for token in candidates]
        ),
        model,
    )
    decoded_batches = lm_scoring._make_decoder(model)(
        encoded_df.orderBy("doc_id").toArrow().to_batches(1)
    )
    for token, (_, tokens, _) in zip(candidates, decoded_batches, strict=True):
        total_probability += (
            (counts[token] + 1)
            / model.smoothed_total
            * 10 ** model.history.log10_lift(tokens)[3]
        )
    assert total_probability == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize(
    "frequent_words", [8, lm_scoring.MAX_FREQUENT_WORDS], ids=["joined", "broadcast"]
)
def test_predicts_every_word_in_large_vocabulary_from_context(spark, frequent_words):
    rng = random.Random(15)
    contexts_by_word = {f"w{n}": rng.sample(["left", "right"], 2) for n in range(2000)}
    train_texts, swapped_texts = (
        [f"{contexts[index]} {word}" for word, contexts in contexts_by_word.items()]
        for index in (0, 1)
    )
    model = lm_scoring.train_language_model(
        create_documents_from_texts(spark, train_texts * 60),
        rounds=1,
        frequent_words=frequent_words,
    )
    scored_rows = (
        lm_scoring.score_texts(
            create_documents_from_texts(spark, train_texts + swapped_texts), model
        )
        .orderBy("doc_id")
        .collect()
    )
    train_lifts, swapped_lifts = np.reshape(
        [row.score - row.base_score for row in scored_rows], (2, -1)
    )
    assert (train_lifts > swapped_lifts).all()


@pytest.mark.parametrize("singles", [1, 29, 30, 1021, 1022, 300_000])
def test_word_tree_initializes_to_unigram_model_and_distinguishes_all_words(singles):
    tree = WordTree([1, 2, singles], [5, 40_000, 2])
    model = maxent.MaxEntModel.untrained(tree, table_bits=16).working_copy()
    word_ids = np.arange(singles + 3)
    tokens = maxent.Tokens(
        np.arange(4, dtype=np.uint64), np.full(len(word_ids), 3), word_ids
    )
    np.testing.assert_allclose(model.log10_lift(tokens), 0, atol=3e-4)

    model.weights[:] = np.random.default_rng(16).normal(0, 0.3, model.weights.shape)
    lifts = 10 ** model.log10_lift(tokens)
    masses = np.repeat([5, 40_000, 2], [1, 2, singles])
    assert lifts @ masses / masses.sum() == pytest.approx(1, abs=1e-5)
    assert len(np.unique(lifts)) == len(word_ids)


def test_context_distinguishes_rare_long_and_unknown_words(spark):
    long_prefix = "x" * 100
    texts = ["a yes", "b no", f"{long_prefix}a yes", f"{long_prefix}b no"] * 200
    model = lm_scoring.train_language_model(
        create_documents_from_texts(spark, texts), rounds=1, frequent_words=2
    )
    eval_texts = ["a yes", "b yes", f"{long_prefix}a yes", f"{long_prefix}b yes"]
    scores = [
        row.score
        for row in lm_scoring.score_texts(
            create_documents_from_texts(spark, eval_texts), model
        )
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > scores[1] + 0.1 and scores[2] > scores[3] + 0.1

    encoded_df = lm_scoring.encode_texts(
        create_documents_from_texts(spark, ["yes a b never seen NEVER"]), model
    )
    ((_, tokens, _),) = lm_scoring._make_decoder(model)(
        encoded_df.toArrow().to_batches()
    )
    hashes = tokens.context[tokens.places[:-1]]
    assert len(set(hashes)) == 5 and hashes[3] == hashes[5]


def test_weight_table_scales_with_training_token_count(spark, monkeypatch):
    assert [
        maxent.choose_table_bits(num_tokens)
        for num_tokens in (0, 2**24, 2**24 + 1, 2**27, 2**40)
    ] == [17, 17, 18, 20, 22]
    monkeypatch.setattr(maxent, "TOKENS_PER_ROW", 1)
    assert (
        len(
            lm_scoring.build_unigram_model(
                create_documents_from_texts(spark, ["a b " * 70_000])
            ).history.weights
        )
        == 2**18
    )


def test_working_copy_is_aligned_and_does_not_share_memory():
    shared_model = maxent.MaxEntModel.untrained(WordTree([1024], [1]), table_bits=4)
    shared_model.weights[:] = np.arange(maxent.BRANCHING_FACTOR)
    model_copy = shared_model.working_copy()
    assert model_copy.weights.ctypes.data % 128 == 0 and np.array_equal(
        model_copy.weights, shared_model.weights
    )
    assert not np.shares_memory(model_copy.weights, shared_model.weights)
    assert not np.shares_memory(model_copy.occurrences, shared_model.occurrences)


@pytest.mark.parametrize("vectorized", [False, True], ids=["cubic", "numpy"])
def test_fast_exp_is_accurate_and_does_not_overflow(monkeypatch, vectorized):
    monkeypatch.setattr(maxent, "_has_vectorized_exp", lambda: vectorized)
    logits = np.linspace(-40, 40, 100_001, dtype=np.float32)
    np.testing.assert_allclose(
        maxent.fast_exp(logits.copy()), np.exp(logits, dtype=float), rtol=1.1e-4
    )
    extremes = maxent.fast_exp(np.array([-np.inf, -1e30, 1e30, np.inf], np.float32))
    assert np.isfinite(extremes).all() and extremes.all()


def test_batched_lookup_returns_correct_word_ids_per_block():
    frequent_words = lm_scoring.FrequentWords(
        pa.array([lm_scoring.END_TOKEN, "a", "b"])
    )
    texts = ["A b c", None, "b", "", "c a a"] * 4 + [None] * 12
    blocks = frequent_words.read(
        pa.record_batch({"text": pa.array([text], pa.string())}) for text in texts
    )
    expected = [[1, 2, 3, 0], [0], [2, 0], [0], [3, 1, 1, 0]] * 4 + [[0]] * 12
    assert [block.numbers.tolist() for _, block in blocks] == expected


def test_scoring_reads_shared_weights_without_copying(spark, monkeypatch):
    class NoCopyModel(maxent.MaxEntModel):
        def working_copy(self):
            raise MemoryError("The table was copied.")

    rng = random.Random(17)
    model = lm_scoring.train_language_model(
        create_documents_from_texts(
            spark, [generate_markov_text(rng, 1) for _ in range(20)]
        ),
        1,
        table_bits=10,
    )
    encoded_df = lm_scoring.encode_texts(
        create_documents_from_texts(spark, [generate_markov_text(rng, 1)]), model
    )
    ((_, tokens, _),) = lm_scoring._make_decoder(model)(
        encoded_df.toArrow().to_batches()
    )
    monkeypatch.setattr(lm_scoring, "MaxEntModel", NoCopyModel)
    row = lm_scoring.score_encoded(encoded_df, model).first()
    assert row.score - row.base_score == pytest.approx(
        model.history.working_copy().log10_lift(tokens).sum(), rel=1e-12
    )


def test_training_limits_input_batch_bytes(spark):
    def decode_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 4 * 1024**2:
                raise MemoryError(f"A batch held {batch.nbytes} bytes.")
            yield maxent.Tokens(
                np.arange(4, dtype=np.uint64),
                np.full(len(batch), 3),
                np.zeros(len(batch), np.int64),
            )

    model = maxent.MaxEntModel.untrained(WordTree([2], [1]), table_bits=10)
    maxent.train_round(
        model,
        spark.range(0, 2000, 1, 1).selectExpr("repeat(string(id), 2500) AS text"),
        decode_with_size_check,
    )
    assert model.occurrences.sum() == 2000 * len(maxent.FEATURE_TEMPLATES)


def test_training_checkpoints_only_vocabulary_and_encoded_texts(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            lm_scoring.train_language_model(
                create_documents_from_texts(spark, ["a b", "b c"]),
                rounds=1,
                table_bits=10,
            )
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 2


def test_scoring_avoids_float16_arithmetic_and_preserves_precision():
    class Float16GuardArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, out=()):
            assert np.float16 not in [np.asarray(value).dtype for value in inputs]
            return getattr(ufunc, method)(
                *map(np.asarray, (*inputs, *out)), casting="unsafe"
            )

    model = maxent.MaxEntModel.untrained(WordTree([3, 2000], [900, 2]), 12)
    tokens = generate_uniform_text(5000, 2003)
    model.weights[:] = np.random.default_rng(19).normal(0, 0.3, model.weights.shape)
    guarded_model = maxent.MaxEntModel(
        model.tree, model.weights.view(Float16GuardArray), model.occurrences
    )
    np.testing.assert_array_equal(
        guarded_model.log10_lift(tokens), model.working_copy().log10_lift(tokens)
    )


@pytest.mark.parametrize("bias", [0, -0.001, -3.4657, -np.inf])
def test_add_weights_is_exact_for_all_finite_float16_values(bias):
    weights = np.arange(2**16, dtype=np.uint16).view(np.float16)
    weights = weights[np.isfinite(weights)]
    biases = np.full(len(weights), bias, np.float32)
    shuffled_weights = np.random.default_rng(20).permutation(weights)
    np.testing.assert_array_equal(
        maxent._add_weights(biases.copy(), [weights]), biases + weights
    )
    np.testing.assert_array_equal(
        maxent._add_weights(biases.copy(), [weights, shuffled_weights]),
        biases + weights + shuffled_weights,
    )


def test_training_reads_single_occurrence_weight_rows_once():
    read_counts = Counter()

    class ReadCountingArray(np.ndarray):
        def take(self, indices, axis):
            read_counts.update(indices.ravel().tolist())
            return np.asarray(self).take(indices, axis)

    model = maxent.MaxEntModel.untrained(
        WordTree([1024], [1]), table_bits=16
    ).working_copy()
    maxent.MaxEntModel(
        model.tree, model.weights.view(ReadCountingArray), model.occurrences
    ).learn(generate_uniform_text(1000, 1024))
    assert {read_counts[row] for row in np.flatnonzero(model.occurrences == 1)} == {1}


@pytest.mark.parametrize(
    ("count", "words"),
    [(1, 32), (1024, 32), (1024, 1)],
    ids=["single", "mixed", "one word"],
)
def test_minibatch_updates_each_weight_row_with_summed_gradients(count, words):
    model = maxent.MaxEntModel.untrained(
        WordTree([32], [1]), table_bits=12
    ).working_copy()
    rng = np.random.default_rng(21)
    tokens = generate_uniform_text(count, words)
    model.weights[:], model.occurrences[:] = rng.normal(
        0, 0.3, model.weights.shape
    ), rng.integers(50, size=2**12)
    ((_, factor),) = model._factors(tokens, count)
    batch_counts = np.bincount(factor.rows.ravel(), minlength=2**12)
    gradients = np.zeros(model.weights.shape)
    for row_indices in factor.rows:
        np.add.at(gradients, row_indices, factor.errors())
    expected_occurrences = model.occurrences + batch_counts
    learning_rates = np.minimum(
        0.12 / np.sqrt(16 + expected_occurrences), 0.5 / np.maximum(batch_counts, 1)
    )
    expected_weights = model.weights - gradients * learning_rates[:, None]

    model.learn(tokens)
    np.testing.assert_array_equal(model.occurrences, expected_occurrences)
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-4)


def test_word_tree_searches_only_for_words_and_nodes_outside_lookup_table(monkeypatch):
    tree = WordTree([3, 500, 400_000], [90_000, 700, 2])
    word_ids = np.arange(400_503)
    masses = tree.masses(word_ids)
    searched_ids = []
    original_search = tree._runs
    assert np.array_equal(masses, np.repeat([90_000, 700, 2], [3, 500, 400_000]))
    monkeypatch.setattr(
        tree, "_runs", lambda ids: searched_ids.extend(ids) or original_search(ids)
    )
    assert tree.masses(np.array([0, 400_502, 3, 503])).tolist() == [
        90_000,
        2,
        700,
        2,
    ] and searched_ids == [400_502]

    monkeypatch.setattr(word_tree, "_LISTED", 5)
    tree = WordTree([3, 500, 4000], [90_000, 700, 2])
    lifts = maxent.MaxEntModel.untrained(tree, table_bits=4).log10_lift(
        generate_uniform_text(50_000, tree.size)
    )
    np.testing.assert_allclose(lifts, 0, atol=3e-4)


def test_training_step_batches_reads_and_writes_across_feature_templates():
    access_counts = Counter()

    class AccessCountingArray(np.ndarray):
        def take(self, indices, axis):
            access_counts["read"] += 1
            return np.asarray(self).take(indices, axis)

        def put(self, indices, values):
            access_counts["written"] += 1
            np.asarray(self).put(indices, values)

    model = maxent.MaxEntModel.untrained(
        WordTree([32], [1]), table_bits=12
    ).working_copy()
    maxent.MaxEntModel(
        model.tree, model.weights.view(AccessCountingArray), model.occurrences
    ).learn(generate_uniform_text(1000, 32))
    assert access_counts == {"read": 2, "written": 2}


@pytest.mark.parametrize(
    ("table_bits", "seen"), [(1, 0), (12, 0), (12, 2**16 - 1), (12, 2**32 - 1)]
)
def test_batch_planned_updates_match_sequential_updates(table_bits, seen):
    initial_model = maxent.MaxEntModel.untrained(
        WordTree([3, 2000], [900, 2]), table_bits
    )
    initial_model.occurrences[:] = seen
    model = initial_model.working_copy()
    reference_model = initial_model.working_copy()
    tokens = generate_uniform_text(30_000, 2003)
    for _, factor in reference_model._factors(tokens, 1024):
        batch_counts = np.bincount(factor.rows.ravel(), minlength=2**table_bits)
        gradients = np.zeros(reference_model.weights.shape)
        np.add.at(gradients, factor.rows, factor.errors())
        reference_model.occurrences[:] += batch_counts
        learning_rates = np.minimum(
            0.12 / np.sqrt(16 + reference_model.occurrences),
            0.5 / np.maximum(batch_counts, 1),
        )
        reference_model.weights[:] -= gradients * learning_rates[:, None]

    model.learn(tokens)
    np.testing.assert_array_equal(model.occurrences, reference_model.occurrences)
    np.testing.assert_allclose(
        model.weights,
        reference_model.weights,
        atol=1e-4 * abs(reference_model.weights).max(),
    )


def test_weight_deltas_are_averaged_per_block_and_emitted_in_batches():
    messages = [
        {
            "block": block,
            "moves": np.full(32, delta, np.float16).tobytes(),
            "occurrences": np.float64(occurrences).tobytes(),
        }
        for block in range(100)
        for delta, occurrences in [(block, 3), (block + 4, 1)]
    ]
    batches = list(maxent._average_deltas(pa.Table.from_pylist(messages).to_batches(7)))
    averaged = {
        message["block"]: maxent._decode_message(message)
        for batch in batches
        for message in batch.to_pylist()
    }
    assert len(batches) <= 4 and list(averaged) == list(range(100))
    assert all(
        (deltas == block + 1).all() and occurrences == 4
        for block, (deltas, occurrences) in averaged.items()
    )
