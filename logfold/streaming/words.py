"""The word-count application and its variants."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.combine import union_and_sum
from logfold.operators.frequent import (
    SUMMARY_SCHEMA,
    find_frequent_items,
    merge_summary,
)
from logfold.operators.ranking import top_n_per_key
from logfold.plans.records import daily_words, line_tokens
from logfold.plans.words import count_words, with_running_word_count
from logfold.sources.datasets import LINES
from logfold.sources.folders import Folder
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import read_log, read_table
from logfold.streaming.counts import (
    COUNT_RECORD_SCHEMA,
    encode_count_records,
    read_counts,
)
from logfold.streaming.micro_batch import MicroBatch, multiplex_streams
from logfold.streaming.replay import replay, replay_folders
from logfold.streaming.runner import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    open_log,
    run_batches,
)

WORD_REVISION_SCHEMA = "seq BIGINT, pos INT, word STRING, count BIGINT"
TOP_WORDS_SCHEMA = "sent_day DATE, place INT, word STRING, count BIGINT"


def run_word_count(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a running count of every token, and publish the changed totals.

    `output` is a changelog keyed by word, with each count as 8 big-endian bytes; `read_counts` decodes it.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.publish_changes(
            encode_count_records(batch.rows, "word"), output, ["record_key"]
        )

    return run_batches(
        count_words(open_log(spark, source, LINES.schema, options)),
        process_batch,
        checkpoint,
        options,
    )


def word_count_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the line log through `run_word_count`, with restarts.

    Returns each `word` with its latest published `count`.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "lines", "counts", "checkpoint"
    )
    replay(
        {source: LINES.read(spark, data_dir)},
        partial(run_word_count, spark, source, output, checkpoint),
    )
    return read_counts(spark, output, "word")


def read_word_count_state(
    spark: SparkSession, checkpoint: str, batch: int | None = None
) -> DataFrame:
    """Read the state store of a running or stopped `run_word_count`, as of its latest or a given recent batch."""
    state = (
        spark.read.format("statestore")
        .options(**({} if batch is None else {"batchId": batch}))
        .load(checkpoint)
    )
    return state.select("key.word", "value.count")


def restore_word_changelog(
    spark: SparkSession, checkpoint: str, output: str
) -> DataFrame:
    """Rebuild the lost output of a stopped `run_word_count` using only its checkpoint.

    All totals are written to the empty `output` as the last committed batch, so the application can resume
    writing there with the same checkpoint. Returns each `word` with its `count` from the restored changelog.
    """
    committed_batch_ids = Folder(spark, f"{checkpoint}/commits").numbers("")
    changelog = KeyedTable(spark, output, ["record_key"], COUNT_RECORD_SCHEMA)
    if not Folder(spark, f"{checkpoint}/metadata").exists():
        raise FileNotFoundError(f"{checkpoint} is not the checkpoint of a query.")
    if changelog.last_batch() is not None:
        raise FileExistsError(f"{output} already holds a changelog.")
    if committed_batch_ids:
        changelog.upsert(
            encode_count_records(
                read_word_count_state(spark, checkpoint, committed_batch_ids[-1]),
                "word",
            ),
            committed_batch_ids[-1],
        )
    return read_counts(spark, output, "word")


def restore_word_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate recovery of lost word-count output: replay the line log, then call `restore_word_changelog`.

    Returns each `word` with its `count` from the restored changelog.
    """
    source, original_output, restored_output, checkpoint = replay_folders(
        spark, work_dir, "lines", "counts", "restored", "checkpoint"
    )
    replay(
        {source: LINES.read(spark, data_dir)},
        partial(run_word_count, spark, source, original_output, checkpoint),
    )
    return restore_word_changelog(spark, checkpoint, output_dir or restored_output)


def run_word_history(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append one count revision for every token. Lines must arrive in log order.

    Each batch contains its tokens and the updated totals from the state store. Subtracting the batch's own
    counts from those totals gives the initial values for the running counts.
    """
    lines = open_log(spark, source, LINES.schema, options)

    def process_batch(batch: MicroBatch) -> None:
        occurrences, totals = batch.sides()
        initial_counts = union_and_sum(
            [totals, occurrences.select("word", F.lit(-1).alias("count"))], "word"
        )
        batch.append(
            with_running_word_count(occurrences, opening=initial_counts), output
        )

    stream = multiplex_streams(
        occurrences=line_tokens(lines).drop("sent_at"), totals=count_words(lines)
    )
    return run_batches(stream, process_batch, checkpoint, options)


def word_count_history_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the line log through `run_word_history`, with restarts.

    Returns every revision: the line's `seq`, the token's `pos` in the line, the `word` and its running `count`.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "lines", "revisions", "checkpoint"
    )
    replay(
        {source: LINES.read(spark, data_dir)},
        partial(run_word_history, spark, source, output, checkpoint),
    )
    return read_log(spark, output, WORD_REVISION_SCHEMA)


def run_daily_top_words(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    size: int = 20,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of each day's most frequent words. Late lines always count toward their day.

    Counts only increase, so only the previous top words and the words updated in this batch need to be ranked.
    """

    def process_batch(batch: MicroBatch) -> None:
        candidates = batch.rows.unionByName(
            batch.previous(output, TOP_WORDS_SCHEMA).drop("place")
        )
        counts = candidates.groupBy("sent_day", "word").agg(
            F.max("count").alias("count")
        )
        batch.replace(
            top_n_per_key(counts, ["sent_day"], [F.desc("count"), F.asc("word")], size),
            output,
        )

    daily_counts = (
        daily_words(open_log(spark, source, LINES.schema, options))
        .groupBy("sent_day", "word")
        .count()
    )
    return run_batches(daily_counts, process_batch, checkpoint, options)


def daily_top_words_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the line log through `run_daily_top_words`, with restarts.

    Returns the stored ranking: per `sent_day`, the 1-based rank as `place`, the non-empty `word` and its `count`.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "lines", "top_words", "checkpoint"
    )
    replay(
        {source: LINES.read(spark, data_dir)},
        partial(run_daily_top_words, spark, source, output, checkpoint),
    )
    return read_table(spark, output, TOP_WORDS_SCHEMA)


def run_frequent_words(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    capacity: int = 4000,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a frequent-items sketch of the tokens, bounded in size regardless of the vocabulary.

    The table at `output` is the query's only state and holds at most `capacity` counters.
    """

    def process_batch(batch: MicroBatch) -> None:
        counts = batch.cache(count_words(batch.rows).withColumnRenamed("word", "item"))
        batch.replace(
            merge_summary(batch.previous(output, SUMMARY_SCHEMA), counts, capacity),
            output,
        )

    return run_batches(
        open_log(spark, source, LINES.schema, options),
        process_batch,
        checkpoint,
        options,
    )


def approx_frequent_words_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, one_in: int = 1000
) -> DataFrame:
    """Replay the line log through `run_frequent_words`, with restarts.

    Returns every `word` whose count is at least `total_tokens / one_in`, and none whose count is below 75%
    of that threshold. Each `estimate` undercounts by at most 25% of the threshold.
    """
    source, output, checkpoint = replay_folders(
        spark, work_dir, "lines", "summary", "checkpoint"
    )
    application = partial(
        run_frequent_words, spark, source, output, checkpoint, capacity=4 * one_in
    )
    replay({source: LINES.read(spark, data_dir)}, application)
    return find_frequent_items(read_table(spark, output, SUMMARY_SCHEMA), one_in).toDF(
        "word", "estimate", "total_tokens"
    )
