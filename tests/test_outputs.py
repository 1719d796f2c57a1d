"""Test read consistency of tables, logs and keyed tables across reruns and failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logfold.session import materialize, session_settings, shared_root
from logfold.sources import keyed_table
from logfold.sources.keyed_table import KeyedTable
from logfold.sources.outputs import append_batch, publish, read_log, read_table
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "key STRING, value INT"


def test_republish_replaces_table_without_deleting_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    original_df = publish(create_dataframe(spark, [("a", 1)], SCHEMA), str(tmp_path))
    publish(original_df.withColumn("value", F.lit(2)), str(tmp_path))
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [("a", 2)]
    assert collect_sorted_rows(original_df) == [("a", 1)] and unrelated_file.exists()


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="interrupted"):
        publish(
            spark.range(8).filter(
                F.assert_true(F.col("id") < 7, "interrupted").isNull()
            ),
            str(tmp_path),
        )
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [(0,)]


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        append_batch(
            create_dataframe(spark, [("a", value)], SCHEMA), str(tmp_path), batch_id
        )
    assert collect_sorted_rows(read_log(spark, str(tmp_path))) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("a", 1, 0),
        ("a", 2, 1),
    ]


def test_keyed_table_reads_are_consistent_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    expected = {}
    assert table.read().isEmpty()
    for batch_id, keys in enumerate(["abz", "b", "", "cd", "a", "ad", "e"]):
        table.upsert(
            create_dataframe(spark, [(key, batch_id) for key in keys], SCHEMA), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert dict(collect_sorted_rows(table.read())) == expected
    assert not any("batch=0" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(
        table.lookup(
            create_dataframe(spark, [("a",), ("a",), ("z",), ("q",)], "key STRING")
        )
    ) == [("a", 5), ("z", 0)]
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, below=3).read()
    ) == [("a", 0), ("b", 1), ("z", 0)]


def test_compaction_rewrites_rows_once_per_level_and_limits_read_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLDERS_PER_MERGE", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    for batch_id in range(14):
        table.upsert(
            create_dataframe(spark, [(str(batch_id), batch_id)], SCHEMA), batch_id
        )
    input_dirs = {
        str(Path(path).parent).split(tmp_path.name)[1]
        for path in table.read().inputFiles()
    }
    assert input_dirs == {
        "/_merged/span-9/batch=8",
        "/_merged/span-3/batch=11",
        "/batch=12",
        "/batch=13",
    }
    assert [
        read_log(spark, f"{tmp_path}/_merged/span-{span}").count() for span in (3, 9)
    ] == [12, 9]
    assert table.read().count() == 14


def test_keyed_table_rejects_gap_in_batch_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.upsert(create_dataframe(spark, [], SCHEMA), 0)
    with pytest.raises(ValueError, match="cannot come next"):
        table.upsert(create_dataframe(spark, [], SCHEMA), 2)


def test_materialize_writes_under_shared_root(spark):
    root = Path(shared_root(spark).removeprefix("file:"))
    assert all(
        root in Path(path.removeprefix("file://")).parents
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.logfold.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions") == "8"
        and spark.conf.get("spark.logfold.unset", None) is None
    )
