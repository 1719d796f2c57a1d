"""Test helpers for building small logs and comparing Spark results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from logfold.sources.datasets import (
    ARCHIVE,
    COMMITS,
    DOCUMENTS,
    BROKER_RECORDS,
    LOG_SCHEMA,
    LOGS,
    Dataset,
)
from logfold.sources.outputs import read_log

DATASETS = (*LOGS, ARCHIVE, BROKER_RECORDS, COMMITS, DOCUMENTS)
START = datetime(2024, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(**elapsed: float) -> datetime:
    """Return `START` offset by the given `timedelta` arguments."""
    return START + timedelta(**elapsed)


def payment(amount: object, time: str = "2024-03-01T00:00:00Z") -> str:
    """Build a transaction payload in the producers' JSON format. Its `name` field never matches an account."""
    return json.dumps(
        {"name": "ignored", "amount": amount, "time": time}, separators=(",", ":")
    )


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. Omitted trailing columns default to null, or `START` for timestamps."""
    fields = [column.split() for column in schema.split(",")]
    defaults = tuple(
        START if sql_type == "TIMESTAMP" else None for _, sql_type in fields
    )
    padded_rows = [row + defaults[len(row) :] for row in rows]
    return pa.table(
        {
            name: pa.array([row[i] for row in padded_rows], _ARROW_TYPES[sql_type])
            for i, (name, sql_type) in enumerate(fields)
        }
    )


def create_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str = LOG_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def deliver(
    input_dir: Path,
    rows: list[tuple],
    schema: str = LOG_SCHEMA,
    dated: datetime | None = None,
) -> None:
    """Add a Parquet file to `input_dir`, by default with the latest mtime, since streams read files oldest first."""
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    temp_path = input_dir / ".incoming"
    pq.write_table(create_arrow_table(rows, schema), temp_path)
    os.utime(temp_path, ((dated or at(seconds=file_index)).timestamp(),) * 2)
    temp_path.rename(input_dir / f"part-{file_index:05}.parquet")


def write_data_dir(data_dir: Path, tables: dict[Dataset, list[tuple]]) -> str:
    """Write the given tables to `data_dir` and return its path. All other datasets are written empty."""
    for dataset in DATASETS:
        deliver(
            data_dir / f"{dataset.name}.parquet",
            tables.get(dataset, []),
            dataset.schema,
        )
    return str(data_dir)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | dict)
        ]

    columns = (map(normalize_timestamp, column.to_pylist()) for column in table.columns)
    return sorted(zip(*columns, strict=True), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    return _to_sorted_rows(df.toArrow())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for dataset in DATASETS:
            path = Path(data_dir, f"{dataset.name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(dataset.name)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_sorted_rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, allowing rounding error only in doubles."""

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    def values_match(left: object, right: object) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_doubles
            else left == right
        )

    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_schema(actual) == get_schema(expected), (
        get_schema(actual),
        get_schema(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def compare_jobs_with_sql(
    request: pytest.FixtureRequest,
    sql_by_job: Mapping[Callable, str],
    data_dir: str,
    spark_conf: Mapping[str, str],
) -> dict[Callable, Future]:
    """Compare the `job` of each selected test using the calling fixture with its SQL. Return one future per job.

    Query planning dominates runtime on small data, so jobs run concurrently, each in its own Spark session.
    """
    spark = request.getfixturevalue("spark")

    def check_job(job: Callable) -> None:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        assert_matches_sql(job(session, data_dir), sql_by_job[job], data_dir)

    tests = (test for test in request.session.items if test.module is request.module)
    jobs = [
        test.callspec.params["job"]
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max(os.cpu_count() // 2, 1)) as pool:
        return {job: pool.submit(check_job, job) for job in jobs}


class AppWorkspace:
    """Input, output and checkpoint directories for an application under test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def __getitem__(self, name):
        return str(self.root / name)

    def application(self, entry_point, *dir_names, **kwargs):
        return partial(
            entry_point,
            self.spark,
            *(self[name] for name in (*dir_names, "checkpoint")),
            **kwargs,
        )

    def deliver(self, rows, schema=LOG_SCHEMA, to="in"):
        deliver(self.root / to, rows, schema)

    def log(self, name, schema=None):
        return read_log(self.spark, self[name], schema)

    def published_counts(self):
        records_df = self.spark.read.parquet(self["out"]).select(
            "batch", "record_key", "record_value"
        )
        return [
            (batch, key, int.from_bytes(value, "big"))
            for batch, key, value in collect_sorted_rows(records_df)
        ]
