"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from logfold.operators.ranking import top_n_per_key
from logfold.plans.balances import aggregate_balances
from logfold.plans.enrichment import enrich
from logfold.plans.records import (
    booked_transactions,
    typed_transactions,
    valid_transactions,
)
from logfold.plans.words import count_words, word_revisions
from logfold.session import cached, session_settings
from logfold.sources.datasets import LINES, PROFILES, PURCHASES, TRANSACTIONS
from logfold.sources.keyed_table import KeyedTable
from tests.support import collect_sorted_rows


@pytest.fixture
def scan(spark, stored_data):
    return lambda dataset: spark.read.parquet(f"{stored_data}/{dataset.name}.parquet")


@pytest.fixture
def plan(spark, capsys):
    def explain(df, mode="simple"):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_word_count_prunes_columns_and_partially_aggregates_before_single_shuffle(
    scan, plan
):
    plan_text = plan(count_words(scan(LINES)))
    assert "ReadSchema: struct<record_value:string>" in plan_text
    assert plan_text.count("Exchange") == 1 and "partial_count" in plan_text


def test_balances_parse_values_once_without_sorting_or_shuffling_transactions(
    scan, plan
):
    plan_text = plan(aggregate_balances(booked_transactions(scan(TRANSACTIONS))))
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*record_value", plan_text)) == 1
        and "Sort" not in plan_text
    )
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan_text) == ["account"]
        and "partial_sum" in plan_text
    )


@pytest.mark.usefixtures("split_early")
def test_balances_are_unchanged_when_duplicates_exceed_broadcast_limit(
    scan, monkeypatch
):
    expected = collect_sorted_rows(
        aggregate_balances(booked_transactions(scan(TRANSACTIONS)))
    )
    monkeypatch.setattr("logfold.operators.deliveries.MAX_BROADCAST_REPEATS", 0)
    assert (
        collect_sorted_rows(aggregate_balances(booked_transactions(scan(TRANSACTIONS))))
        == expected
    )


def test_hot_key_detection_samples_lines_before_tokenizing(scan, plan, monkeypatch):
    samples = []
    monkeypatch.setattr(
        "logfold.operators.skew.cached",
        lambda df, eager: nullcontext(samples.append(df)),
    )
    word_revisions(scan(LINES))
    assert re.search(r"(?s)Generate .*Filter .*xxhash64\(seq.*FileScan", plan(*samples))


def test_filters_do_not_repeat_json_parsing(scan, plan):
    unfiltered_plan = plan(typed_transactions(scan(TRANSACTIONS)))
    filtered_plan = plan(
        valid_transactions(scan(TRANSACTIONS)).filter("amount > 0 AND time < sent_at")
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")
    assert "PushedFilters: [IsNotNull(record_key), IsNotNull(sent_at)]" in filtered_plan


def test_generated_parser_stays_below_jit_method_size_limit(scan, plan):
    generated_code = plan(
        aggregate_balances(valid_transactions(scan(TRANSACTIONS))), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_enrichment_uses_one_shuffle_and_no_join(scan, plan):
    plan_text = plan(enrich(scan(PURCHASES), scan(PROFILES)))
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text


@pytest.mark.usefixtures("split_early")
def test_hot_keys_are_split_across_partitions_without_broadcast(scan, plan):
    plan_text = plan(enrich(scan(PURCHASES), scan(PROFILES)))
    assert re.search(
        r"Exchange hashpartitioning\(record_key#\d+, _piece#\d+", plan_text
    )
    assert not re.search("SinglePartition|Broadcast|Join", plan_text)


def test_top_n_applies_partial_limit_before_shuffle(scan, plan):
    plan_text = plan(top_n_per_key(scan(PURCHASES), ["record_key"], [F.asc("seq")], 10))
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


def test_lookup_with_few_keys_does_not_shuffle_stored_table(spark, tmp_path, plan):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id BIGINT")
    table.upsert(spark.range(1000), 0)
    with cached(
        spark.range(10_000_000).select((F.col("id") % 10).alias("id")).distinct()
    ) as keys_df:
        plan_text = plan(table.lookup(keys_df))
    assert (
        re.search(r"BroadcastHashJoin .* LeftSemi", plan_text)
        and "SortMergeJoin" not in plan_text
    )
