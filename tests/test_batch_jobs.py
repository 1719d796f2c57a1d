"""Example-based tests for batch job results and side outputs."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from logfold.plans import (
    archive,
    balances,
    colors,
    consumers,
    enrichment,
    profiles,
    retries,
    synthetic,
    transactions,
    users,
    words,
)
from logfold.plans.records import valid_transactions
from logfold.session import session_settings
from logfold.sources.datasets import (
    ARCHIVE,
    COMMITS,
    KEYED_LOGS,
    LINES,
    PROFILES,
    PURCHASES,
    TRANSACTIONS,
    VOTES,
)
from logfold.sources.outputs import read_log, read_table
from logfold.streaming.enrichment import run_enricher
from tests import examples
from tests.support import (
    START,
    at,
    deliver,
    create_dataframe,
    collect_sorted_rows,
    fetch_sql_rows,
    write_data_dir,
)


@pytest.fixture
def data(tmp_path):
    tables = {
        LINES: examples.LINES,
        VOTES: examples.VOTES,
        TRANSACTIONS: examples.TRANSACTIONS,
        PROFILES: examples.PROFILES,
        PURCHASES: examples.PURCHASES,
    }
    return write_data_dir(tmp_path / "data", tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_word_counts_accumulate_across_lines_and_ignore_case(spark, data):
    assert [
        row[2:] for row in collect_sorted_rows(words.word_count_history(spark, data))
    ] == examples.EXPECTED_WORD_COUNT_UPDATES
    assert dict(collect_sorted_rows(words.word_count(spark, data))) == dict(
        examples.EXPECTED_WORD_COUNT_UPDATES
    )


def test_new_vote_retracts_previous_vote(spark, data):
    assert (
        collect_sorted_rows(colors.color_count_history(spark, data))
        == examples.EXPECTED_COLOR_COUNT_UPDATES
    )
    assert collect_sorted_rows(colors.favorite_color(spark, data)) == [
        ("blue", 0),
        ("green", 2),
        ("red", 2),
    ]
    assert collect_sorted_rows(
        colors.favorite_color(spark, data, colors=["green", "yellow"])
    ) == [("green", 1), ("yellow", 1)]


def test_balances_include_late_rows_and_quarantine_malformed_rows(spark, data, output):
    history_df = balances.balance_history(spark, data).select(
        "seq", "account", balances.balance_value()
    )
    assert collect_sorted_rows(history_df) == examples.EXPECTED_BALANCE_UPDATES
    totals_df = balances.bank_balance(spark, data, output).drop("time")
    assert collect_sorted_rows(totals_df) == [("a", 4, 45), ("b", 4, 2147483655)]
    quarantine_df = read_table(spark, f"{output}/quarantine").select(
        "seq", "record_value", "reject_reason"
    )
    assert collect_sorted_rows(quarantine_df) == examples.EXPECTED_QUARANTINED


def test_purchases_are_enriched_with_point_in_time_profile(spark, data, output):
    assert (
        collect_sorted_rows(enrichment.enrich_purchases(spark, data, output))
        == examples.EXPECTED_ENRICHED
    )
    assert collect_sorted_rows(read_table(spark, f"{output}/inner")) == [
        row for row in examples.EXPECTED_ENRICHED if row[-1]
    ]
    assert collect_sorted_rows(profiles.current_profiles(spark, data)) == [
        ("ada", "First=Adaline", 4)
    ]


def test_enrichment_repair_is_idempotent(spark, data, output):
    first_result = collect_sorted_rows(
        enrichment.repair_missed_enrichment(spark, data, output)
    )
    assert [row[:3] for row in first_result if row[-1] == "repaired"] == [
        (6, "cy", "Purchase=Lamp,UserInfo=[First=Cy]")
    ]
    assert (
        collect_sorted_rows(enrichment.repair_missed_enrichment(spark, data, output))
        == first_result
    )
    assert collect_sorted_rows(spark.read.parquet(output).groupBy("batch").count()) == [
        (0, 6),
        (1, 1),
    ]


def test_loads_are_applied_once_and_in_order(spark, output):
    table = balances.balance_table(spark, output)
    load_df = create_dataframe(
        spark, [("a", 5)], "account STRING, amount BIGINT, time TIMESTAMP"
    )
    assert [
        balances.merge_load(table, load_df, load_number) for load_number in (1, 2, 1, 2)
    ] == [True, True, False, False]
    with pytest.raises(ValueError, match="the next is 3"):
        balances.merge_load(table, load_df, 4)
    assert collect_sorted_rows(table.read()) == [("a", 2, 10, START, 1, 2)]


def test_erasing_deleted_users_is_idempotent(spark, awkward_data, output):
    first_result = collect_sorted_rows(
        users.erase_deleted_users(spark, awkward_data, output)
    )
    assert any(removed_count for _, removed_count, _ in first_result)
    assert collect_sorted_rows(users.erase_deleted_users(spark, output)) == [
        (name, 0, retained_count) for name, _, retained_count in first_result
    ]
    with pytest.raises(FileExistsError, match="earlier copies"):
        users.erase_deleted_users(spark, awkward_data, output)


def test_jobs_and_streams_read_latest_version_of_upstream_output(spark, data, site):
    for fraction in (1.0, 0.0, 1.0):
        users.sample_users_for_replay(spark, data, site["sample"], fraction)
    retries.dedupe_retries(spark, site["sample"], site["deduped"])
    for dir_name in ("sample", "deduped"):
        assert collect_sorted_rows(
            balances.bank_balance(spark, site[dir_name]).drop("time")
        ) == [("a", 4, 45), ("b", 4, 2147483655)]
    assert site.log("sample/user_purchases").count() == len(examples.PURCHASES)
    site.application(
        run_enricher, "sample/user_purchases", "sample/user_profiles", "inner", "left"
    )()
    assert collect_sorted_rows(site.log("left")) == examples.EXPECTED_ENRICHED


def test_ingestion_quarantines_rejected_rows_with_raw_value(spark, data, output):
    transactions.ingest_transactions(spark, data, output)
    quarantine_df = read_table(spark, f"{output}/quarantine").select(
        "seq", "record_value", "reject_reason"
    )
    assert collect_sorted_rows(quarantine_df) == examples.EXPECTED_QUARANTINED


def test_outputs_are_partitioned_by_load_day_or_topic(spark, site):
    lines = [(1, None, "go go", at(days=0)), (2, None, "go", at(days=1))]
    records = [
        ("votes", 0, 7, at(days=0), None, b"v"),
        ("lines", 1, 3, at(days=1), None, b"l"),
    ]
    data_dir = write_data_dir(site.root / "data", {LINES: lines, ARCHIVE: records})
    words.word_count_updates(spark, data_dir, site["updates"])
    archive.sequence_archive(spark, data_dir, site["ordered"])
    assert collect_sorted_rows(site.log("updates/version-0/load_day=2024-03-02")) == [
        ("go", 1, 3)
    ]
    assert collect_sorted_rows(site.log("ordered/version-0/log=lines")) == [
        (*records[1], 2)
    ]
    assert collect_sorted_rows(ARCHIVE.read(spark, site["ordered"])) == records[::-1]


def test_synthetic_transactions_are_uniform_valid_and_deterministic(spark):
    num_rows = 12_000
    start = datetime(2024, 1, 1, tzinfo=UTC)
    log_df = synthetic.write_synthetic_transactions(spark, num_rows, seed=3)
    rows = collect_sorted_rows(log_df)
    assert [(seq, key, sent_at) for seq, key, _, sent_at in rows] == [
        (seq, f"acct_{'abc'[seq % 3]}", start + timedelta(milliseconds=100 * seq))
        for seq in range(num_rows)
    ]
    amounts = [json.loads(value)["amount"] for _, _, value, _ in rows]
    assert set(amounts) == set(range(100)) and 48 < sum(amounts) / num_rows < 51
    assert (
        rows[1][2]
        == f'{{"name":"acct_b","amount":{amounts[1]},"time":"2024-01-01T00:00:00.100Z"}}'
    )
    assert valid_transactions(log_df).filter("time = sent_at").count() == num_rows
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert (
            collect_sorted_rows(
                synthetic.synthetic_transactions(spark, num_rows, seed=3)
            )
            == rows
        )
    assert (
        collect_sorted_rows(synthetic.synthetic_transactions(spark, num_rows, seed=4))
        != rows
    )


def test_generated_log_row_count_matches_stored_log(spark, data, empty_data):
    assert synthetic.generate_transactions(spark, data).count() == len(
        examples.TRANSACTIONS
    )
    assert synthetic.generate_transactions(spark, empty_data).isEmpty()


def test_sampling_preserves_full_user_histories(spark, stored_data, output):
    sampled_rows = collect_sorted_rows(
        users.sample_users_for_replay(spark, stored_data, output)
    )
    sampled_users = {row[0] for row in sampled_rows}
    logs = [
        fetch_sql_rows(
            f"SELECT * FROM {log.name} WHERE record_key IS NOT NULL", stored_data
        )
        for log in KEYED_LOGS
    ]
    counts_per_log = [Counter(row[1] for row in rows) for rows in logs]
    total_users = len(set().union(*counts_per_log))
    assert abs(len(sampled_users) - total_users / 10) <= 1.5 * math.sqrt(total_users)
    assert sampled_rows == [
        (user, *(counts[user] for counts in counts_per_log))
        for user in sorted(sampled_users)
    ]
    for log, rows in zip(KEYED_LOGS, logs, strict=True):
        assert collect_sorted_rows(read_table(spark, f"{output}/{log.name}")) == [
            row for row in rows if row[1] in sampled_users
        ]


def test_single_application_replay_quarantines_malformed_records(
    spark, tmp_path, output
):
    # The malformed records are synthetic.
    values = [examples.TRANSACTIONS[0][2].encode(), b"\xff", b"{"]
    records = [
        ("transactions", 0, offset, START, b"a", value)
        for offset, value in enumerate(values)
    ]
    data_dir = write_data_dir(
        tmp_path / "data", {ARCHIVE: [*records, ("lines", 0, 0, START, None, b"\xff")]}
    )
    assert collect_sorted_rows(
        archive.replay_archive(spark, data_dir, output, ["balances"])
    ) == [("balances", *examples.EXPECTED_BALANCE_UPDATES[0][1:])]
    columns = ("log_offset", "value_bytes", "record_value", "reject_reason")
    quarantine_df = read_table(spark, f"{output}/quarantine").select(*columns)
    assert collect_sorted_rows(quarantine_df) == [
        (1, b"\xff", None, "not_utf8"),
        (2, None, "{", "bad_json"),
    ]
    with pytest.raises(ValueError, match="unknown"):
        archive.replay_archive(spark, data_dir, output, ["unknown"])


def test_resume_recovers_from_failure_before_saving_offsets(
    spark, tmp_path, output, monkeypatch
):
    def make_record(offset):
        return ("lines", 0, offset, at(seconds=offset), None, b"text")

    def fail_publish(*_):
        raise OSError("positions not saved")

    commits = [(1, "words", "lines", 0, 9), (2, "words", "lines", 0, 4)]
    tables = {
        ARCHIVE: [make_record(3), make_record(5), make_record(5), make_record(8)],
        COMMITS: commits,
    }
    data_dir = write_data_dir(tmp_path / "data", tables)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="not saved"):
        patch.setattr(consumers, "publish", fail_publish)
        consumers.resume_from_commits(spark, data_dir, output)
    deliver(
        tmp_path / "data" / "topic_archive.parquet", [make_record(9)], ARCHIVE.schema
    )

    run_results = [
        collect_sorted_rows(consumers.resume_from_commits(spark, data_dir, output))[0][
            3:
        ]
        for _ in range(3)
    ]
    assert run_results == [(4, 2, 9), (9, 1, 10), (10, 0, 10)]
    assert collect_sorted_rows(
        read_log(spark, f"{output}/inputs/app=words", ARCHIVE.schema)
    ) == [make_record(5), make_record(8), make_record(9)]
