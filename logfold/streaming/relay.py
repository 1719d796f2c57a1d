"""An intermediate log that passes one query's output to the next query of the same application."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logfold.sources.folders import StagedWrite
from logfold.streaming.micro_batch import MicroBatch, current_query_id
from logfold.streaming.runner import StreamOptions, open_log


class QueryChain:
    """Connects an upstream writer query to a downstream reader query through an intermediate log.

    The reader always consumes all committed data, so it sees the writer's batches complete and in order.
    While both run, the folders written by this run are deleted once the reader has processed them. Each
    trigger then lists only the reader's backlog, however long the application has been running.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.rows = open_log(spark, path, schema)
        self.writers: list[StreamingQuery] = []
        self._path = path
        self._reader: StreamingQuery | None = None
        self._committed: deque[tuple[datetime, StagedWrite]] = deque()

    def append(self, batch: MicroBatch, df: DataFrame) -> None:
        """Append rows to the intermediate log as part of the writer's batch."""
        batch.append(
            df,
            self._path,
            on_commit=lambda staged: self._committed.append(
                (datetime.now(UTC), staged)
            ),
        )

    def feed(
        self,
        start_queries: Callable[..., StreamingQuery | list[StreamingQuery]],
        options: StreamOptions,
    ) -> list[StreamingQuery]:
        """Start the reader and any downstream queries via `start_queries`. Return the writers, then those queries."""

        def before_commit(destinations: Sequence[str]) -> None:
            self._trim()
            if options.before_commit:
                options.before_commit(destinations)

        started = start_queries(options=replace(options, before_commit=before_commit))
        queries = started if isinstance(started, list) else [started]
        self._reader = queries[0]
        return [*self.writers, *queries]

    def _trim(self) -> None:
        """Delete already consumed folders. Only the reader does this, to avoid racing with its file listing."""
        if self._reader is None or self._reader.id != current_query_id(
            self.rows.sparkSession
        ):
            return
        # Skip the reader's first batch: it may replay one planned before a restart and so miss newer commits.
        progress = self._reader.recentProgress[1:]
        while (
            progress
            and self._committed
            and self._committed[0][0] < datetime.fromisoformat(progress[-1].timestamp)
        ):
            self._committed.popleft()[1].expire()
