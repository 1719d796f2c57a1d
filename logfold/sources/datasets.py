"""Input datasets and their explicit schemas. Schemas are never inferred from files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logfold.sources.folders import Folder
from logfold.sources.outputs import current_folder, publish

LOG_SCHEMA = "seq BIGINT, record_key STRING, record_value STRING, sent_at TIMESTAMP"

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory named `<name>.parquet` in a data directory, or a table published by a job.

    `costly_rows` marks datasets whose values are much more expensive to parse than to shuffle.
    """

    name: str
    schema: str
    costly_rows: bool = False

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full dataset as a batch DataFrame.

        With `costly_rows`, repartition if there are so few row groups that most cores would be idle.
        A dataset that is large relative to the cluster is never shuffled here.
        """
        path = current_folder(spark, self._locate(spark, data_dir))
        column_names = [column.split()[0] for column in self.schema.split(",")]
        df = spark.read.schema(self.schema).parquet(path).select(*column_names)
        if not self.costly_rows:
            return df
        num_files, total_bytes = Folder(spark, path).usage()
        num_row_groups = max(num_files, total_bytes / _ROW_GROUP_BYTES)
        num_cores = spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores, df.columns[0])
            if num_row_groups <= num_cores / 2
            else df
        )

    def publish(
        self, df: DataFrame, output_dir: str | None, partition_by: str | None = None
    ) -> DataFrame:
        """Publish `df` as a table that other jobs can use as a data directory containing only this dataset."""
        published_df = publish(df, output_dir, partition_by)
        if output_dir:
            self._label(df.sparkSession, output_dir).create()
        return published_df

    def _label(self, spark: SparkSession, table_path: str) -> Folder:
        return Folder(spark, f"{table_path}/_dataset/{self.name}")

    def _locate(self, spark: SparkSession, data_dir: str) -> str:
        parquet_path = f"{data_dir}/{self.name}.parquet"
        table_path = f"{data_dir}/{self.name}"
        for path in (parquet_path, table_path):
            if Folder(spark, path).exists():
                return path
        return data_dir if self._label(spark, data_dir).exists() else parquet_path


LINES = Dataset("text_lines", LOG_SCHEMA, costly_rows=True)
VOTES = Dataset("color_votes", LOG_SCHEMA)
TRANSACTIONS = Dataset(
    "bank_transactions", f"{LOG_SCHEMA}, record_id BIGINT", costly_rows=True
)
PROFILES = Dataset("user_profiles", LOG_SCHEMA)
PURCHASES = Dataset("user_purchases", LOG_SCHEMA)

LOGS = (LINES, VOTES, TRANSACTIONS, PROFILES, PURCHASES)
KEYED_LOGS = (TRANSACTIONS, PROFILES, PURCHASES)

ARCHIVE = Dataset(
    "topic_archive",
    "topic STRING, partition_id BIGINT, log_offset BIGINT, logged_at TIMESTAMP, key_bytes BINARY, value_bytes BINARY",
)
BROKER_RECORDS = Dataset("broker_records", f"{ARCHIVE.schema}, record_id BIGINT")
COMMITS = Dataset(
    "app_commits",
    "commit_id BIGINT, app STRING, topic STRING, partition_id BIGINT, next_offset BIGINT, committed_at TIMESTAMP",
)
DOCUMENTS = Dataset(
    "documents", "doc_id BIGINT, text STRING, lang STRING", costly_rows=True
)
