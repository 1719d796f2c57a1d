"""Score full texts with a language model trained on the corpus itself.

A text is tokenized into words, with A to Z lower-cased, plus an end token. Every token seen in training has its
own ID and output in the maximum-entropy model, and out-of-vocabulary (OOV) tokens share one extra output. The
model is initialized from exact counts with add-one smoothing. Frequent word IDs are broadcast; the rest are looked
up with a join, so the vocabulary is uncapped and grows with the corpus. A token's history is built from word
hashes, whether the words are frequent, rare or OOV.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from logfold.llm.batches import (
    to_list_array,
    slice_by_bytes,
    lengths_to_offsets,
    split_words,
    split_batches_by_bytes,
)
from logfold.llm.maxent import (
    HISTORY_LENGTH,
    MaxEntModel,
    Tokens,
    materialize_and_clean_shuffle,
    choose_table_bits,
    temporary_step,
    train_round,
)
from logfold.llm.shipping import broadcast
from logfold.llm.spread import draw, with_exclusive_prefix_sum
from logfold.llm.word_tree import WordTree

MAX_FREQUENT_WORDS = 2**18
TRAINING_ROUNDS = 3

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""

_MAX_FREQUENT_WORD_BYTES = 64
_COUNT_BLOCK_BYTES = 12 * 1024**2
_DECODE_BLOCK_BYTES = 512 * 1024
_BLOCKS_PER_LOOKUP = 8
# Each training task sends a full weight table, so it needs enough text to amortize that cost.
_MIN_TASK_TOKENS = 500_000
_MAX_TASK_TOKENS = 20_000_000


class _EncodedBlock(NamedTuple):
    """A block of texts encoded by `FrequentWords`: token IDs, token counts per text, and rare words."""

    numbers: np.ndarray
    per_text: np.ndarray
    rare_words: pa.ListArray


@dataclass(frozen=True)
class FrequentWords:
    """The end token and most frequent words, indexed by ID. The sentinel `len(words)` marks words needing the join."""

    words: pa.Array

    def read(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _EncodedBlock]]:
        """Yield blocks of rows with their tokens. Lookups are batched because each rehashes all frequent words."""
        for blocks in batched(split_batches_by_bytes(batches), _BLOCKS_PER_LOOKUP):
            tokenized = [split_words(block["text"]) for block in blocks]
            word_ids = pc.index_in(
                pa.chunked_array([words for words, _ in tokenized]), self.words
            ).combine_chunks()
            for block, (words, words_per_text) in zip(blocks, tokenized, strict=True):
                yield block, self._block(words, words_per_text, word_ids[: len(words)])
                word_ids = word_ids[len(words) :]

    def _block(
        self, words: pa.Array, words_per_text: np.ndarray, word_ids: pa.Array
    ) -> _EncodedBlock:
        offsets = lengths_to_offsets(words_per_text)
        is_rare = word_ids.is_null()
        token_ids = np.insert(
            word_ids.fill_null(len(self.words)).to_numpy(), offsets[1:], 0
        )
        rare_per_text = np.diff(np.flatnonzero(is_rare).searchsorted(offsets))
        return _EncodedBlock(
            token_ids,
            words_per_text + 1,
            to_list_array(words.filter(is_rare), rare_per_text),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A materialized (word, number) training vocabulary, its token totals and frequent words, and the history model."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: FrequentWords
    history: MaxEntModel

    @property
    def smoothed_total(self) -> int:
        """The total token count after add-one smoothing of every known token and the OOV token."""
        return self.train_tokens + self.distinct_tokens + 1


def count_tokens(docs_df: DataFrame) -> DataFrame:
    """Count each token in the `text` column, pre-aggregating so that tasks emit each word once per block."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _COUNT_BLOCK_BYTES):
            grouped_words = pa.table({"word": split_words(block["text"])[0]}).group_by(
                "word", use_threads=False
            )
            yield from grouped_words.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "count"}
            ).to_batches()
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(block)]})

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "word STRING, count BIGINT"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _assign_word_ids(
    word_counts: DataFrame, counts: np.ndarray, run_lengths: np.ndarray
) -> DataFrame:
    """Return (word, number) with consecutive IDs from 1, given descending `counts` and how many words have each."""
    runs = pa.table(
        {"count": counts, "first": lengths_to_offsets(run_lengths)[:-1] + 1}
    )
    start_ids_df = word_counts.sparkSession.createDataFrame(runs)
    ranked_df = with_exclusive_prefix_sum(
        word_counts.withColumn("draw", draw("word")),
        "count",
        F.lit(1),
        ["draw", "word"],
        "tie",
    )
    return ranked_df.join(F.broadcast(start_ids_df), "count").select(
        "word", (F.col("first") + F.col("tie")).alias("number")
    )


def _collect_frequent_words(vocabulary_df: DataFrame, limit: int) -> FrequentWords:
    """Collect the top `limit` words. Long words become null placeholders and are resolved by the join instead."""
    short_word = F.when(
        F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES, F.col("word")
    )
    top_words = (
        vocabulary_df.filter(F.col("number") <= limit)
        .select("number", short_word.alias("word"))
        .toArrow()
    )
    return FrequentWords(
        pa.concat_arrays(
            [
                pa.array([END_TOKEN]),
                *top_words.sort_by("number")["word"].cast("string").chunks,
            ]
        )
    )


def build_unigram_model(
    docs_df: DataFrame,
    table_bits: int | None = None,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Count the tokens in the `text` column and assign their IDs, leaving the history model untrained."""
    is_word = F.col("word") != END_TOKEN
    with temporary_step(count_tokens(docs_df)) as token_counts_df:
        histogram = (
            token_counts_df.groupBy(is_word, "count").agg(F.count("*")).collect()
        )
        num_texts = sum(count for is_word_bin, count, _ in histogram if not is_word_bin)
        runs = sorted(
            (
                (count, length)
                for is_word_bin, count, length in histogram
                if is_word_bin
            ),
            reverse=True,
        )
        counts, run_lengths = np.array(runs, np.int64).reshape(-1, 2).T
        vocabulary_df = materialize_and_clean_shuffle(
            _assign_word_ids(token_counts_df.filter(is_word), counts, run_lengths)
        )
    num_tokens = num_texts + int(counts @ run_lengths)
    num_distinct = min(num_texts, 1) + int(run_lengths.sum())
    # The end token is the first output and the OOV token is the last.
    tree = WordTree([1, *run_lengths, 1], np.array([num_texts, *counts, 0]) + 1)
    history_model = MaxEntModel.untrained(
        tree, choose_table_bits(num_tokens) if table_bits is None else table_bits
    )
    return LanguageModel(
        vocabulary_df,
        num_tokens,
        num_distinct,
        _collect_frequent_words(vocabulary_df, frequent_words),
        history_model,
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh32_intdigest, words.cast("binary").to_numpy(False)),
        np.uint32,
        len(words),
    )


def _pack_uint32(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of 32-bit values into a binary column to avoid per-element overhead in Spark."""
    offsets = (4 * lengths_to_offsets(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_uint32(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32)


def encode_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Encode (doc_id, text) rows as token IDs and materialize them for `train_history_model` and `score_encoded`.

    `numbers` holds all token IDs, with a sentinel for rare words, and `rare_hashes` holds the rare words' hashes.
    `joined` holds the ID of each in-vocabulary rare word and its position among the text's rare words.
    """
    broadcast_words = broadcast(docs_df.sparkSession, model.frequent)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (
            token_ids,
            tokens_per_text,
            rare_words,
        ) in broadcast_words.value.read(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "numbers": _pack_uint32(token_ids, tokens_per_text),
                    "rare_hashes": _pack_uint32(
                        _hash_words(rare_words.flatten()),
                        rare_words.value_lengths().to_numpy(),
                    ),
                    "rare_words": rare_words,
                }
            )

    schema = (
        "doc_id BIGINT, numbers BINARY, rare_hashes BINARY, rare_words ARRAY<STRING>"
    )
    partially_encoded_df = docs_df.select(
        F.col("doc_id").cast("bigint"), "text"
    ).mapInArrow(encode_partition, schema)
    # Row IDs distinguish duplicate rows. Materializing them keeps them stable.
    with temporary_step(
        partially_encoded_df.withColumn("row", F.monotonically_increasing_id())
    ) as indexed_df:
        # A word that is rare in training can still be a hot key here. Adaptive execution splits the skewed partition.
        rare_ids_df = (
            indexed_df.select("row", F.posexplode("rare_words").alias("place", "word"))
            .join(model.vocabulary, "word")
            .groupBy("row")
            .agg(F.collect_list(F.struct("place", "number")).alias("joined"))
        )
        return materialize_and_clean_shuffle(
            indexed_df.drop("rare_words").join(rare_ids_df, "row", "left").drop("row")
        )


def _decode_tokens(
    batch: pa.RecordBatch, frequent_hashes: np.ndarray, oov_id: int
) -> tuple[Tokens, np.ndarray]:
    """Return the tokens in a batch of encoded texts and the row index of each token."""
    token_ids = _unpack_uint32(batch["numbers"]).astype(np.int64)
    tokens_per_text = pc.binary_length(batch["numbers"]).to_numpy() // 4
    rare_indices = np.flatnonzero(token_ids == len(frequent_hashes))
    known_rare = batch["joined"].flatten()
    hashes = frequent_hashes.take(token_ids, mode="clip")
    hashes[rare_indices] = _unpack_uint32(batch["rare_hashes"])
    rare_offsets = rare_indices.searchsorted(
        lengths_to_offsets(tokens_per_text)[:-1]
    ).repeat(batch["joined"].value_lengths().fill_null(0))
    token_ids[rare_indices] = oov_id
    token_ids[rare_indices[rare_offsets + known_rare.field("place").to_numpy()]] = (
        known_rare.field("number").to_numpy()
    )
    row_indices = np.repeat(np.arange(len(batch)), tokens_per_text)
    positions = np.arange(len(token_ids)) + (row_indices + 1) * HISTORY_LENGTH
    context = np.zeros(positions[-1] + 1, np.uint64)
    context[positions] = hashes
    return Tokens(context, positions, token_ids), row_indices


def _make_decoder(
    model: LanguageModel,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]]:
    """Build an executor-side decoder that yields (document IDs, tokens, token row indices) for each block."""
    frequent_hashes = _hash_words(model.frequent.words.fill_null(END_TOKEN))
    oov_id = model.history.tree.size - 1

    def decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, Tokens, np.ndarray]]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["numbers"], _DECODE_BLOCK_BYTES):
                yield batch["doc_id"][row_slice], *_decode_tokens(
                    batch[row_slice], frequent_hashes, oov_id
                )

    return decode


def train_history_model(
    encoded_df: DataFrame, model: LanguageModel, rounds: int = TRAINING_ROUNDS
) -> LanguageModel:
    """Train the history model on the `encode_texts` output for the texts used to build the unigram counts."""
    decode = _make_decoder(model)
    parallelism = encoded_df.sparkSession.sparkContext.defaultParallelism

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
        return (tokens for _, tokens, _ in decode(batches))

    history_model = replace(
        model.history,
        weights=model.history.weights.copy(),
        occurrences=model.history.occurrences.copy(),
    )
    tokens_per_round = model.train_tokens // rounds
    num_tasks = max(
        1,
        min(parallelism, tokens_per_round // _MIN_TASK_TOKENS),
        tokens_per_round // _MAX_TASK_TOKENS,
    )
    for round_index in range(rounds):
        shard_df = encoded_df.filter(F.floor(draw("doc_id") * rounds) == round_index)
        train_round(history_model, shard_df.coalesce(num_tasks), read_tokens)
    return replace(model, history=history_model)


def train_language_model(
    docs_df: DataFrame,
    rounds: int = TRAINING_ROUNDS,
    table_bits: int | None = None,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Train a language model on every token of the (doc_id, text) rows, including duplicate rows.

    Rows are split into `rounds` shards, and task weights are averaged after each shard. The hashed weight table has
    2 ** `table_bits` rows of 128 bytes and is sized from the token count by default. `frequent_words` only
    controls which words are broadcast and which are joined. A null text yields only the end token.
    """
    model = build_unigram_model(docs_df, table_bits, frequent_words)
    return train_history_model(encode_texts(docs_df, model), model, rounds)


def score_encoded(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score rows already encoded by `encode_texts` with this model's vocabulary. See `score_texts` for the output."""
    decode = _make_decoder(model)
    tree = model.history.tree
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(
        (model.history.weights, model.history.occurrences)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history_model = MaxEntModel(tree, *broadcast_params.value)
        for doc_ids, tokens, row_indices in decode(batches):
            smoothed_counts = tree.masses(tokens.numbers)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": np.bincount(row_indices),
                    "n_known": np.bincount(
                        row_indices[smoothed_counts > 1], minlength=len(doc_ids)
                    ),
                    "log_counts": np.bincount(row_indices, np.log10(smoothed_counts)),
                    "lift": np.bincount(row_indices, history_model.log10_lift(tokens)),
                }
            )

    doc_totals_df = encoded_df.mapInArrow(
        score_partition,
        "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, lift DOUBLE",
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.smoothed_total
    )
    full_score = base_score + F.col("lift")
    return doc_totals_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        full_score.alias("score"),
        F.pow(10, -full_score / F.col("n_tokens")).alias("perplexity"),
    )


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each (doc_id, text) row.

    `score` is the log10 probability of the full text, and `base_score` is the same under the add-one unigram
    model. `n_known` counts tokens seen in training. A null text yields only the end token; a model trained on
    an empty corpus scores 0. Duplicate rows and null IDs are preserved, and other columns are ignored.
    """
    return score_encoded(encode_texts(docs_df, model), model)
