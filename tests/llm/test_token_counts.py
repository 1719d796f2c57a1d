"""Compare chunked token counts and batched token IDs with the tokenizer libraries' output on full texts."""

import os
import random
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from logfold.llm import queries, token_counts
from logfold.llm.tokenizer import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_from_texts,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\n\n ",
    "\u00a0",
    "\u3000",
    "the",
    "ing",
    "'re",
    "'",
    "12",
    "é",
    "e\u0301",
    "漢字",
    "🦩",
]
FRAGMENTS += ["▁", "<|endoftext|>", "<s>", "!", "aaaaaaaaa", "Ω", "\x85"]


@cache
def library_encoder(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_fragment_texts(count, max_fragments):
    rng = random.Random(8)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_batch_encoding_matches_library_token_ids(file):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fragment_texts(2000, 12),
        generate_text(random.Random(9), 3000, "fr"),
    ]
    encoder = Vocabulary.read(file).load()
    for batch_slice in (
        slice(0, 0),
        slice(0, 2),
        slice(1, 900),
        slice(500, None),
        slice(600, 700),
    ):
        expected = [library_encoder(file)(text or "") for text in texts[batch_slice]]
        token_ids, counts = encoder.encode(pa.array(texts)[batch_slice])
        assert counts.tolist() == list(map(len, expected))
        assert token_ids.tolist() == [token for tokens in expected for token in tokens]


def test_counts_tokens_for_every_document(spark, corpus):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in stored_rows(corpus)}
    counts = {
        doc_id: len(library_encoder(TOKENIZER_FILES[0])(text))
        for doc_id, text in texts.items()
    }
    expected = sorted(
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    )
    assert collect_sorted_rows(queries.count_document_tokens(spark, corpus)) == expected


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_chunked_counts_match_full_text_and_retry_with_larger_chunks(
    spark, file, monkeypatch
):
    original_spliced_counts = token_counts._spliced_counts
    rows_per_attempt = []

    def spy_spliced_counts(texts_df, vocabulary, chunking):
        rows_per_attempt.append(texts_df.count())
        return original_spliced_counts(texts_df, vocabulary, chunking)

    monkeypatch.setattr(token_counts, "_spliced_counts", spy_spliced_counts)
    text = generate_text(random.Random(10), 900, "de")
    texts_needing_retry = ["a" * 701, f"{text} {' ' * 333}x {'ab' * 201} {text}"]
    texts = [
        *generate_fragment_texts(150, 400),
        *(text[:end] for end in (128, 129, 159, 160, 161, 256, 288, None)),
        *texts_needing_retry,
    ]
    docs = create_documents_from_texts(spark, texts)
    counts_df = token_counts.count_tokens(
        docs, Vocabulary.read(file), chunk_chars=128, overlap_chars=32
    )
    assert [row[2] for row in collect_sorted_rows(counts_df)] == [
        len(library_encoder(file)(text)) for text in texts
    ]
    assert len(texts_needing_retry) <= rows_per_attempt[1] < rows_per_attempt[0]


@pytest.mark.usefixtures("without_broadcasts")
def test_duplicate_rows_and_null_ids_are_counted_separately(spark):
    long_text = generate_text(random.Random(11), 200)
    rows = [(None, None), (None, long_text), (1, "short"), *[(1, long_text)] * 20]
    docs = with_conflicting_columns(documents(spark, rows))
    encode = library_encoder(TOKENIZER_FILES[0])
    counts_df = token_counts.count_tokens(
        docs, Vocabulary.read(TOKENIZER_FILES[0]), chunk_chars=256
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(text or ""), len(encode(text or ""))) for doc_id, text in rows
    ]
