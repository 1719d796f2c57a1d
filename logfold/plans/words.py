"""Word counts and derived metrics over the line log.

A *token* is any substring, possibly empty, produced by splitting a lowercased line on single spaces. Where the
distinction matters, a *word* is a non-empty token. Duplicate and late-arriving lines are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.instants import utc_date
from logfold.functions.text import tokens
from logfold.operators.graph import weighted_rank
from logfold.operators.joins import lookup_join
from logfold.operators.ordered import row_count, with_running_aggregates
from logfold.operators.skew import Sampler
from logfold.plans.records import adjacent_words, daily_tokens, daily_words, line_tokens
from logfold.session import materialize
from logfold.sources.datasets import DOCUMENTS, LINES
from logfold.sources.outputs import publish


def count_words(lines: DataFrame) -> DataFrame:
    """Return (word, count) for each distinct token in a batch or streaming DataFrame of lines."""
    return line_tokens(lines).groupBy("word").count()


def with_running_word_count(
    df: DataFrame, opening: DataFrame | None = None, thin: Sampler | None = None
) -> DataFrame:
    """Return each (seq, pos, word) token with its word's inclusive running `count`, initialized from `opening`."""
    occurrences = df.select("seq", "pos", "word")
    return with_running_aggregates(
        occurrences,
        ["word"],
        ["seq", "pos"],
        {"count": row_count()},
        opening=opening,
        thin=thin,
    )


def word_revisions(lines: DataFrame) -> DataFrame:
    """Compute the running count at each word occurrence. Hot keys are detected by tokenizing a sample of the lines."""

    def sample_tokens(stride: int) -> DataFrame:
        return line_tokens(lines.filter(F.xxhash64("seq") % stride == 0))

    return with_running_word_count(line_tokens(lines), thin=sample_tokens)


def word_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the word-count table from the full line log.

    Writes and returns one row per distinct token: `word` and its `count`. A rerun replaces the table.
    """
    return publish(count_words(LINES.read(spark, data_dir)), output_dir)


def word_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full word-count changelog, with one update per token.

    Returns the line's `seq`, the token's zero-based `pos`, the `word`, and that word's running `count`
    in (seq, pos) order. For example, a first line "GO go Go" yields the counts 1, 2 and 3.
    """
    return word_revisions(LINES.read(spark, data_dir))


def word_count_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the word-count changelog aggregated into daily loads, partitioned by `load_day`.

    A load consists of the lines sent on one UTC day. Returns one row per `load_day` and `word` that occurs in
    it: the occurrences `added` and the cumulative `count`. A rerun replaces all partitions.
    Each word's window partition has at most one row per day, regardless of the word's frequency.
    """
    loads = daily_tokens(LINES.read(spark, data_dir)).groupBy(
        F.col("sent_day").alias("load_day"), "word"
    )
    running_count = F.sum("added").over(Window.partitionBy("word").orderBy("load_day"))
    updates = loads.agg(F.count("*").alias("added")).withColumn("count", running_count)
    return publish(
        updates.hint("rebalance", "load_day"), output_dir, partition_by="load_day"
    )


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency and document frequency per language in the document table.

    Each text is tokenized as a single line. Returns one row per `lang` (null forms its own group)
    and `word`: its `count` and the number of `docs`. Each document emits both its tokens and its
    distinct tokens, so both metrics are simple sums and document ids are never shuffled.
    """
    documents = DOCUMENTS.read(spark, data_dir).select(
        "lang", tokens(F.col("text")).alias("tokens")
    )
    token_arrays = F.posexplode(F.array("tokens", F.array_distinct("tokens"))).alias(
        "is_distinct", "tokens"
    )
    return (
        documents.select("lang", token_arrays)
        .select("lang", "is_distinct", F.explode("tokens").alias("word"))
        .groupBy("lang", "word")
        .agg(
            F.sum(1 - F.col("is_distinct")).alias("count"),
            F.sum("is_distinct").alias("docs"),
        )
    )


def trending_words(
    spark: SparkSession, data_dir: str, min_count: int = 5, min_growth: float = 3.0
) -> DataFrame:
    """Find words with a day-over-day spike in frequency.

    Returns each `sent_day` and `word` whose `count` is at least `min_count` and at least `min_growth`
    times the previous calendar day's count (`previous`). `growth` is their ratio, with a previous count
    of 0 treated as 1. The log's first day has no baseline and is excluded.
    """
    lines = LINES.read(spark, data_dir)
    first_day = lines.select(utc_date(F.min("sent_at"))).scalar()
    word_window = Window.partitionBy("word").orderBy("sent_day")
    seen_previous_day = F.lag("sent_day").over(word_window) == F.date_sub("sent_day", 1)
    count = F.col("count")
    previous = F.col("previous")
    return (
        daily_words(lines)
        .groupBy("sent_day", "word")
        .count()
        .withColumn(
            "previous",
            F.when(seen_previous_day, F.lag(count).over(word_window)).otherwise(0),
        )
        .filter(
            (count >= min_count)
            & (count >= min_growth * previous)
            & (F.col("sent_day") > first_day)
        )
        .withColumn("growth", count / F.greatest(previous, F.lit(1)))
    )


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and compute their transition probabilities.

    Returns one row per `word` and `next_word` that are consecutive within a line: their `count`, and
    its `share` of all bigrams that start with `word`. The totals are joined back rather than computed
    over a window to avoid skew, since a common word precedes much of the vocabulary.
    """
    bigrams = materialize(
        adjacent_words(LINES.read(spark, data_dir)).groupBy("word", "next_word").count()
    )
    totals = bigrams.groupBy("word").agg(F.sum("count").alias("starts"))
    with_totals = lookup_join(bigrams, totals, ["word"], spread_by=["next_word"])
    return with_totals.select(
        "word", "next_word", "count", (F.col("count") / F.col("starts")).alias("share")
    )


def word_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score words by their centrality in the co-occurrence graph, for keyword extraction.

    The edge between two distinct words is weighted by the number of times they are adjacent in a
    line. Returns every `word` that has an edge with its PageRank `score`; the scores have a mean of 1.
    """
    edges = adjacent_words(LINES.read(spark, data_dir)).toDF("node", "neighbour")
    return weighted_rank(edges, iterations, damping).withColumnRenamed("node", "word")
