"""Feeding stored logs to a streaming application, to build up its state or rehearse its recovery.

The files of a stored log are in no order, so a replay copies the log into the application's input folder
as consecutive deliveries, and runs the application to a stop after each. Given a `work_dir`, it leaves
input, outputs and checkpoint there, and the application can carry on from them with live records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.combine import union_all
from logfold.session import run_concurrently, scratch_dir, shuffle_partitions
from logfold.sources.folders import Folder, StagedWrite
from logfold.sources.outputs import stage
from logfold.streaming.runner import AVAILABLE_NOW, StreamOptions

DELIVERY_ROWS_SETTING = "spark.logfold.deliveryRows"
DEFAULT_DELIVERY_ROWS = 1_000_000_000
DELIVERY_BYTES_SETTING = "spark.logfold.deliveryBytes"
# Applications cache a delivery while they work on it, so by default it holds this much for each core.
_DELIVERY_BYTES_PER_CORE = 256 * 1024**2
_FIELD_BYTES = 8


class RehearsedCrash(Exception):
    """Stops a query between writing a batch and committing it."""


def replay_folders(spark: SparkSession, work_dir: str | None, *names: str) -> list[str]:
    """The locations of one replay: in `work_dir`, which must be unused, or else in the shared folder."""
    work_dir = work_dir or scratch_dir(spark, "replay")
    if Folder(spark, work_dir).children():
        raise FileExistsError(
            f"A replay starts from nothing, but {work_dir} is not empty."
        )
    return [f"{work_dir}/{name}" for name in names]


def _delivery_boundaries(rows: DataFrame) -> list[float]:
    """Where the deliveries after the first begin: enough even cuts for the limits on rows and bytes, one at least."""
    spark = rows.sparkSession
    usual_bytes = _DELIVERY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    most_rows = int(spark.conf.get(DELIVERY_ROWS_SETTING, str(DEFAULT_DELIVERY_ROWS)))
    most_bytes = int(spark.conf.get(DELIVERY_BYTES_SETTING, str(usual_bytes)))
    texts = (
        F.zeroifnull(F.octet_length(name))
        for name, kind in rows.dtypes
        if kind in ("string", "binary")
    )
    row_bytes = sum(texts, F.lit(_FIELD_BYTES * len(rows.columns)).cast("bigint"))
    all_rows, all_bytes = rows.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    count = max(2, math.ceil(all_rows / most_rows), math.ceil(all_bytes / most_bytes))
    quantiles = rows.approxQuantile(
        "position", [number / count for number in range(1, count)], 0.1 / count
    )
    return sorted(set(quantiles)) or [0.0]


def deliveries(
    logs: Mapping[str, DataFrame], position: Column | None = None
) -> Iterator[int]:
    """Append each log to its folder one delivery at a time, yielding how many are still to come.

    All logs are cut at the same points, by `seq` unless another `position` is given. They are written
    once, in ranges of position, so a task writes to few deliveries; a delivery only renames its part.
    """
    position = F.col("seq") if position is None else position
    placed = {
        folder: log.withColumn("position", position.cast("double"))
        for folder, log in logs.items()
    }
    everything = union_all(placed.values())
    starts = _delivery_boundaries(everything)
    cutter = Bucketizer(
        splits=[-math.inf, *starts, math.inf], inputCol="position", outputCol="delivery"
    )

    def stage_log(folder: str) -> StagedWrite:
        log = placed[folder]
        ranged = log.repartitionByRange(
            shuffle_partitions(log.sparkSession), "position", F.xxhash64(*log.columns)
        )
        return stage(cutter.transform(ranged).drop("position"), folder, "delivery")

    staged = run_concurrently(
        everything.sparkSession, (partial(stage_log, folder) for folder in logs)
    )
    written = [set(files.partitions()) for files in staged]
    for number in range(len(starts) + 1):
        part = f"delivery={float(number)}"
        for folder, files, parts in zip(logs, staged, written, strict=True):
            if part in parts:
                files.commit(f"{folder}/delivery-{number}", part)
        yield len(starts) - number


def crash_once(application: Callable[..., object], output: str) -> bool:
    """Fail an application between writing a batch for `output` and committing it; false if it had none."""

    def crash(destinations: Sequence[str]) -> None:
        if output in destinations:
            raise RehearsedCrash(output)

    try:
        application(options=StreamOptions(before_commit=crash))
    except StreamingQueryException as failure:
        if RehearsedCrash.__name__ not in str(failure):
            raise
        return True
    return False


def replay(
    logs: Mapping[str, DataFrame],
    application: Callable[..., object],
    position: Column | None = None,
    crash_on: str | None = None,
) -> None:
    """Deliver logs to their input folders, restarting the application after each delivery.

    With `crash_on`, the last delivery first fails between writing that output and committing it.
    """
    for remaining in deliveries(logs, position):
        if crash_on and not remaining:
            crash_once(application, crash_on)
        application(options=AVAILABLE_NOW)


def replay_live(
    logs: Mapping[str, DataFrame], application: Callable[..., Sequence[StreamingQuery]]
) -> None:
    """Keep an application running while the logs take turns to deliver, each cut at its own points."""
    feeds = [deliveries({folder: log}) for folder, log in logs.items()]
    queries = application(options=StreamOptions(interval="100 milliseconds"))
    try:
        while feeds:
            feed = feeds.pop(0)
            if next(feed) > 0:
                feeds.append(feed)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
