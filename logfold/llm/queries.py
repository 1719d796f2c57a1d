"""Queries that run the corpus operators on the input tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm import (
    language,
    lm_scoring,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    secret_scan,
    token_counts,
)
from logfold.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from logfold.llm.tokenizer import Vocabulary
from logfold.llm.url_filter import classify_pages
from logfold.llm.url_rules import ALLOW, BLOCK, create_rule_table
from logfold.operators.ordered import row_count, with_running_aggregates
from logfold.session import materialize

PACKING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in every document.

    Returns doc_id, the number of regex findings per kind (n_assign, n_access, n_hex), `base_sha256` (digest of the
    regex findings), `spans` (regex and model findings) and n_random (number of model findings). Each finding is
    formatted as `kind:start:end` and covers its whole match, which for an assignment includes the name. Findings
    are sorted by start, then kind, and joined by commas.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def build_finding(span: Column) -> Column:
        precedence = F.array_position(F.lit(list(secret_scan.KINDS)), span["kind"])
        formatted = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"].alias("start"),
            precedence.alias("precedence"),
            formatted.alias("written"),
        )

    def format_findings(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, build_finding))["written"], ","
        )

    def count_findings(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.scan_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERN_KINDS),
        F.sha2(format_findings(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("spans")).alias("spans"),
        count_findings(secret_scan.MODEL_KIND),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training.

    Returns doc_id, held_out, lang_pred (`und` if the text has no letters), score from 0 to 1, and family.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    prediction = language.predict_language(
        spark, language.train_identifier(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def split_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents with the packing vocabulary, adding the CRC-32 of `ids` as `ids_crc32`."""
    return packing.tokenize_and_split(
        docs, Vocabulary.read(PACKING_VOCABULARY), END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as possible.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    return packing.pack(split_documents(DOCUMENTS.read(spark, data_dir)).drop("ids"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens. Returns doc_id, n_bytes, n_tokens and over_limit (more than 4,096 tokens)."""
    counts_df = token_counts.count_tokens(
        DOCUMENTS.read(spark, data_dir), Vocabulary.read(COUNTING_VOCABULARY)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def compute_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by `URL_RULES`. Returns page_id, host, path, rule, verdict and blocked_alias."""
    return classify_pages(
        PAGES.read(spark, data_dir), create_rule_table(spark, URL_RULES)
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a seventh of the documents from training.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, the log10 probabilities base_score (unigram) and
    score (maximum entropy), and perplexity.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    unigram_model = lm_scoring.build_unigram_model(docs.filter(~is_held_out))
    encoded_df = lm_scoring.encode_texts(docs, unigram_model)
    model = lm_scoring.train_history_model(
        encoded_df.filter(~is_held_out), unigram_model
    )
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return lm_scoring.score_encoded(encoded_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Return (source, weight), assigning `SOURCE_WEIGHTS` round-robin to sources sorted by code point, nulls last."""
    sources_df = docs.select(
        "source", F.col("source").isNull().alias("is_unnamed")
    ).distinct()
    ranked_df = with_running_aggregates(
        materialize(sources_df), [], ["is_unnamed", "source"], {"place": row_count()}
    )
    weight_index = (F.col("place") - 1) % len(SOURCE_WEIGHTS)
    return ranked_df.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using `assign_round_robin_weights`, targeting the corpus size with at most three epochs per source.

    Returns doc_id, size (in words), the source's source_size and target, taken (words sampled) and copies.
    """
    sizes_df = mixing.compute_document_sizes(DOCUMENTS.read(spark, data_dir))
    repetitions_df = mixing.plan_mixture(
        sizes_df, assign_round_robin_weights(sizes_df)
    ).repetitions(sizes_df)
    sampled_words = (F.col("doc.size") * F.col("copies")).alias("taken")
    return repetitions_df.select(
        "doc.doc_id", "doc.size", "source_size", "target", sampled_words, "copies"
    )


def find_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.85.

    Returns doc_id, n_shingles, component_id (the smallest id in the component) and kept.
    """
    return near_duplicates.find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), threshold=0.85, shingle_words=3
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose id is a multiple of 20.

    Returns query_id, rank (1-based), vec_id and score.
    """
    embeddings_df = EMBEDDINGS.read(spark, data_dir)
    queries_df = embeddings_df.filter(F.col("vec_id") % 20 == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings_df), queries_df, count=20
    )
