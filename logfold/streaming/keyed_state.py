"""Per-key sums and latest values in Spark's state store, along with their values before each micro-batch.

A built-in streaming aggregation does not expose a key's previous value, which a job needs for retractions and
incremental updates. A state function does, but Spark calls it once per group and sends it all the group's rows. So
each task first pre-aggregates to one row per key, which mitigates hot-key skew, and keys are hashed into buckets,
so that a large batch needs few calls. A batch reads and writes only the buckets that contain its keys.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from logfold.sources.folders import Folder
from logfold.streaming.runner import batch_partitions

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_BUCKETS_SETTING = "spark.logfold.stateSlots"
_STATE_BUCKETS_PER_PARTITION = 32


def _encode_sort_key(value: Column, data_type: DataType) -> Column:
    """Encode a non-null integer, timestamp, string or struct as an order-preserving string without spaces."""
    if isinstance(data_type, StructType):
        return F.concat(
            *(
                _encode_sort_key(value[field.name], field.dataType)
                for field in data_type
            )
        )
    if isinstance(data_type, StringType):
        return F.concat(F.hex(value), F.lit("-"))
    long_value = (
        F.unix_micros(value)
        if isinstance(data_type, TimestampType)
        else value.cast("bigint")
    )
    return F.lpad(F.hex(long_value.bitwiseXOR(-(2**63))), 16, "0")


def encode_versioned_value(
    df: DataFrame, value: Column | str, order: str = "seq"
) -> Column:
    """Prefix a nullable string value with its row's sort key, so that the maximum is the latest version."""
    return F.concat_ws(
        " ", _encode_sort_key(F.col(order), df.schema[order].dataType), value
    )


def decode_versioned_value(encoded: Column | str) -> Column:
    """Extract the value from a versioned string. Return null if the string or its value is null."""
    separator_pos = F.instr(encoded, " ")
    return F.when(separator_pos > 0, F.substr(encoded, separator_pos + 1))


@dataclass(frozen=True)
class _StatefulAggregator:
    key: str
    sums: Sequence[str]
    maxima: Sequence[str]

    def schema(self) -> pa.Schema:
        string_fields = dict.fromkeys((self.key, *self.maxima), pa.string())
        return pa.schema(string_fields | dict.fromkeys(self.sums, pa.int64()))

    def combine(self, *tables: pa.Table) -> pa.Table:
        """Aggregate the tables to one row per key. Arrow puts the key first and the aggregates in the order given."""
        aggregates = [(name, "max") for name in self.maxima] + [
            (name, "sum") for name in self.sums
        ]
        combined = (
            pa.concat_tables(tables)
            .group_by(self.key, use_threads=False)
            .aggregate(aggregates)
        )
        return combined.rename_columns(self.schema().names)

    def reduce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self.combine(pa.table(batch).cast(self.schema())).to_batches()

    def update(
        self, _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge a bucket's new rows into its state, and emit the current and previous values of the affected keys."""
        schema = self.schema()
        updates = stored = schema.empty_table()
        for pdf in pdfs:
            updates = self.combine(
                updates,
                pa.table({name: pdf[name].to_numpy() for name in schema.names}, schema),
            )
        if state.exists:
            stored = pa.table(
                pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), schema)
            )
        is_updated = pc.is_in(stored[self.key], updates[self.key])
        before = stored.filter(is_updated)
        after = self.combine(before, updates)
        (new_state,) = (
            pa.concat_tables([stored.filter(pc.invert(is_updated)), after])
            .combine_chunks()
            .to_batches()
        )
        state.update((new_state.serialize().to_pybytes(),))

        before = before.take(pc.index_in(after[self.key], before[self.key]))
        columns = {name: after[name] for name in schema.names}
        columns |= {f"previous_{name}": before[name] for name in self.maxima}
        columns |= {f"previous_{name}": before[name].fill_null(0) for name in self.sums}
        yield pd.DataFrame(
            {name: column.to_numpy() for name, column in columns.items()}
        )


def _state_bucket_count(spark: SparkSession, checkpoint: str) -> int:
    """Return the number of state buckets. A query's first run persists it in the checkpoint for all later runs."""
    saved_counts = Folder(spark, checkpoint).numbers("slots-")
    if saved_counts:
        return saved_counts[0]
    num_buckets = int(
        spark.conf.get(
            STATE_BUCKETS_SETTING,
            str(_STATE_BUCKETS_PER_PARTITION * batch_partitions(spark)),
        )
    )
    Folder(spark, f"{checkpoint}/slots-{num_buckets}").create()
    return num_buckets


def update_state_by_key(
    changes_df: DataFrame,
    key: str,
    checkpoint: str,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    feeds_aggregation: bool = False,
) -> DataFrame:
    """For each key in a micro-batch, return its aggregates after the batch and, as `previous_<column>`, before it.

    The key must be a non-null string. `sums` lists integer columns, initially 0, and `maxima` lists string columns,
    initially null, such as those from `encode_versioned_value`. A query can contain only one such operator. Pass
    the query's `checkpoint`, and set `feeds_aggregation` if the query also has a downstream aggregation.
    """
    agg = _StatefulAggregator(key, sums, maxima)
    num_buckets = _state_bucket_count(changes_df.sparkSession, checkpoint)
    measures = [f"{name} STRING" for name in maxima] + [
        f"{name} BIGINT" for name in sums
    ]
    columns = [f"{key} STRING", *measures]
    return (
        changes_df.select(
            key,
            *maxima,
            *(F.zeroifnull(name).cast("bigint").alias(name) for name in sums),
        )
        .mapInArrow(agg.reduce, ", ".join(columns))
        .withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(num_buckets)))
        .groupBy("_slot")
        .applyInPandasWithState(
            agg.update,
            outputStructType=", ".join(
                [*columns, *(f"previous_{measure}" for measure in measures)]
            ),
            stateStructType="rows BINARY",
            outputMode="append" if feeds_aggregation else "update",
            timeoutConf="NoTimeout",
        )
    )
