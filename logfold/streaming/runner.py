"""Start streaming queries with exactly-once micro-batch semantics.

State is kept in Spark's RocksDB store: as a built-in aggregation where that suffices, and through
`update_state_by_key` where a job needs a key's previous value. A job that needs many earlier rows of a key, such as
its profile versions or sessions, looks them up in a `KeyedTable` with the batch operators, which split hot keys.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logfold.session import is_local, session_settings
from logfold.sources.folders import Folder, StagedWrite
from logfold.sources.keyed_table import FOLDERS_PER_MERGE, LOOKUP_SETTINGS
from logfold.sources.outputs import current_folder
from logfold.streaming.micro_batch import (
    AfterCommit,
    BeforeCommit,
    MicroBatch,
    claim_destination,
)

logger = logging.getLogger(__name__)

# Running totals never evict keys, so store their state on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STATE_PARTITIONS_SETTING = "spark.logfold.statePartitions"
_STORES_PER_CORE = 2
# A small cluster may scale up, or its executors may not all have started yet.
_MIN_STATE_STORE_LIMIT = 32

# Changelog checkpointing speeds up commits for long-running queries. Available-now queries do not use it,
# since every restart would have to replay the changelog.
LONG_RUNNING_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

# For a checkpoint on a plain `file:` path. Hadoop already checksums such files, and Spark's default
# checkpoint file manager would spawn a process for each rename.
PLAIN_FILE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# A micro-batch's caches are too short-lived to benefit from compression. Letting Spark coalesce their small
# partitions keeps a small batch from being written as many files.
BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **LOOKUP_SETTINGS,
}

# A running query deletes the state changes and table versions it wrote after this many batches, by which
# time newer folders have superseded them. For a compacted folder, this is multiplied by the batches it spans.
# Output logs are retained indefinitely.
RETAINED_BATCHES = 2 * FOLDERS_PER_MERGE

# A query copies the session's settings on startup, so queries must start one at a time.
_QUERY_START_LOCK = RLock()

# A folder of Parquet files, or an existing streaming DataFrame.
Source = str | DataFrame


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, rate limit and commit hook options for a streaming application.

    interval: trigger interval such as "10 seconds". Without one, the application processes all
        available data, then stops and returns.
    max_files_per_batch: maximum number of input files per micro-batch, read oldest first.
    max_records_per_batch: maximum number of records fetched from a broker per micro-batch.
    before_commit: called with a batch's destinations once its rows are staged but not yet committed.
    after_commit: called with each log's path, the rows committed to it and the batch number. It is
        called again if the batch is replayed.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None
    max_records_per_batch: int | None = None
    before_commit: BeforeCommit | None = None
    after_commit: AfterCommit | None = None


AVAILABLE_NOW = StreamOptions()


def file_reader(
    spark: SparkSession, schema: StructType | str, options: StreamOptions
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", options.max_files_per_batch)
        if options.max_files_per_batch
        else reader
    )


def open_log(
    spark: SparkSession,
    source: Source,
    schema: StructType | str,
    options: StreamOptions = AVAILABLE_NOW,
    reader_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a log as a stream, from the beginning on the first run and from the checkpoint on later runs.

    The folder is created if missing, so that an application can start before its producers. For a table
    published by a batch job, the latest version is read; use a separate checkpoint for each version.
    """
    if isinstance(source, DataFrame):
        return source
    Folder(spark, source).create()
    reader = file_reader(spark, schema, options).options(
        recursiveFileLookup="true", **(reader_options or {})
    )
    return reader.parquet(current_folder(spark, source))


def run_batches(
    stream: DataFrame,
    handle: Callable[[MicroBatch], None],
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Pass each micro-batch to `handle` and commit its writes. Aggregations emit only changed rows (update mode)."""
    spark = stream.sparkSession
    # A stateful query has fixed partitions and no adaptive execution, but per-batch work uses the session's settings.
    settings = BATCH_SETTINGS | {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled"),
        "spark.sql.shuffle.partitions": str(batch_partitions(spark)),
    }
    expiry_schedule: dict[int, list[StagedWrite]] = defaultdict(list)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, settings), ExitStack() as cleanup:
            batch = MicroBatch(batch_df, batch_id, checkpoint, cleanup)
            handle(batch)
            batch.commit(options.before_commit, options.after_commit)
        logger.info("Committed batch %d of %s", batch_id, checkpoint)
        for span, staged in batch.short_lived:
            expiry_schedule[batch_id + span * RETAINED_BATCHES].append(staged)
        for staged in expiry_schedule.pop(batch_id, []):
            staged.expire()

    return _start(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        options,
    )


def run_appends(
    stream: DataFrame, output: str, checkpoint: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stateless stream to Spark's built-in Parquet sink, whose manifest makes it exactly-once.

    That sink silently skips the batch numbers it has seen, so the output is first bound to this checkpoint.
    """
    spark = stream.sparkSession
    token_dir = f"{checkpoint}/output_token"
    token = next(iter(Folder(spark, token_dir).children()), uuid.uuid4().hex)
    Folder(spark, f"{token_dir}/{token}").create()
    claim_destination(spark, output, token)
    return _start(
        spark,
        stream.writeStream.format("parquet").option("path", output),
        checkpoint,
        options,
    )


def batch_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a micro-batch. Spark's default of 200 is far too high for local mode."""
    conf_key = "spark.sql.shuffle.partitions"
    with _QUERY_START_LOCK:
        default = (
            str(spark.sparkContext.defaultParallelism)
            if is_local(spark)
            else spark.conf.get(conf_key)
        )
        return int(spark.conf.get(conf_key, default))


def state_partitions(spark: SparkSession) -> int:
    """Return a new query's number of partitions, each with an on-disk state store. The default cap scales with cores.

    Every stateful task sends the driver a metric for each partition, so that traffic grows quadratically.
    """
    max_partitions = max(
        _MIN_STATE_STORE_LIMIT, _STORES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return int(
        spark.conf.get(
            STATE_PARTITIONS_SETTING, str(min(batch_partitions(spark), max_partitions))
        )
    )


def _query_settings(
    spark: SparkSession, checkpoint: str, options: StreamOptions
) -> dict[str, str]:
    """Resolve a query's settings. Values set on the session override the defaults."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if options.interval:
        defaults |= LONG_RUNNING_DEFAULTS
    if Folder(spark, checkpoint).scheme() == "file":
        defaults |= PLAIN_FILE_DEFAULTS
    settings = {
        conf_key: spark.conf.get(conf_key, default)
        for conf_key, default in defaults.items()
    }
    return settings | {"spark.sql.shuffle.partitions": str(state_partitions(spark))}


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK, session_settings(
        spark, _query_settings(spark, checkpoint, options)
    ):
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
    if not options.interval:
        query.awaitTermination()
    return query
