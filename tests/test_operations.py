"""Example-based tests for the jobs that handle rejected records, retries, consumer offsets and partitioning.

The malformed records are synthetic.
"""

from logfold.plans.archive import replay_archive
from logfold.plans.consumers import (
    commit_rewinds,
    consumer_lag,
    resume_from_commits,
    trim_archive,
)
from logfold.plans.consumers_sql import RESUME_FROM_COMMITS
from logfold.plans.enrichment import lookup_races
from logfold.plans.partitioning import copartition_topics, key_placement_report
from logfold.plans.retries import retry_delays
from logfold.plans.transactions import misrouted_transactions, salvage_transactions
from logfold.plans.transactions_sql import SALVAGE_TRANSACTIONS
from logfold.sources.datasets import ARCHIVE, COMMITS, PROFILES, PURCHASES, TRANSACTIONS
from logfold.sources.outputs import read_table
from tests.support import (
    START,
    assert_matches_sql,
    at,
    payment,
    collect_sorted_rows,
    write_data_dir,
)

LINES = [("lines", 0, offset, at(minutes=offset)) for offset in (3, 4, 4, 7, 9)]


def commit(commit_id, offset, minute=0):
    return (commit_id, "words", "lines", 0, offset, at(minutes=minute))


def test_consumer_lag_is_measured_at_commit_time(spark, tmp_path):
    commits = [
        commit(1, 3, minute=0),
        commit(2, 4, minute=7),
        commit(3, None, minute=8),
        commit(4, 50, minute=9),
    ]
    data_dir = write_data_dir(tmp_path, {ARCHIVE: LINES, COMMITS: commits})
    assert collect_sorted_rows(consumer_lag(spark, data_dir)) == [
        ("words", "lines", START.date(), 3, 1, 4 / 3, 4)
    ]


def test_rewind_counts_distinct_records_in_offset_range(spark, tmp_path):
    commits = [
        commit(commit_id, offset)
        for commit_id, offset in enumerate([9, 4, 4, 10, None, None, 1, 0])
    ]
    data_dir = write_data_dir(tmp_path, {ARCHIVE: LINES, COMMITS: commits})
    rewinds_df = commit_rewinds(spark, data_dir).select(
        "commit_id", "from_offset", "to_offset", "reread"
    )
    assert collect_sorted_rows(rewinds_df) == [
        (1, 9, 4, 2),
        (4, 10, None, 4),
        (7, 1, 0, 0),
    ]


def test_resume_from_commits_matches_sql_without_broadcast(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr("logfold.plans.consumers.MAX_BROADCAST_PARTITIONS", 0)
    assert_matches_sql(
        resume_from_commits(spark, awkward_data), RESUME_FROM_COMMITS, awkward_data
    )


def test_trim_archive_retains_old_unconsumed_records(spark, tmp_path):
    other_records = [
        ("profiles", 0, 1),
        ("unread", 0, 1),
        ("unread", 0, 2, at(days=15)),
    ]
    data_dir = write_data_dir(
        tmp_path / "data", {ARCHIVE: LINES + other_records, COMMITS: [commit(1, 7)]}
    )
    counts_df = trim_archive(spark, data_dir, str(tmp_path / "trimmed"))
    assert collect_sorted_rows(counts_df) == [
        ("lines", 0, 3, 2),
        ("profiles", 0, 0, 1),
        ("unread", 0, 1, 1),
    ]
    trimmed_df = read_table(spark, str(tmp_path / "trimmed")).select(
        "topic", "log_offset"
    )
    assert collect_sorted_rows(trimmed_df) == [
        ("lines", 7),
        ("lines", 9),
        ("profiles", 1),
        ("unread", 2),
    ]


def test_salvage_normalizes_timestamps_and_deduplicates(spark, tmp_path):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-10T04:00:00+01:30",
        1710037800000,
        "pending",
        "2023-02-29 00:00:00",
    ]
    records = [
        (seq, "a", payment("7", timestamp), START, seq)
        for seq, timestamp in enumerate(timestamps)
    ]
    data_dir = write_data_dir(
        tmp_path, {TRANSACTIONS: [*records, (9, *records[0][1:])]}
    )
    salvaged_df = salvage_transactions(spark, data_dir)
    expected_payload = '{"name":"a","amount":7,"time":"2024-03-10T02:30:00Z"}'
    assert collect_sorted_rows(salvaged_df) == [
        (seq, "a", expected_payload) for seq in range(3)
    ]
    assert_matches_sql(salvaged_df, SALVAGE_TRANSACTIONS, data_dir)


def test_transaction_is_misrouted_when_name_matches_another_account(spark, tmp_path):
    transactions = [
        ("a", "b", 5, 1),
        ("a", "b", 5, 1),
        ("a", "a", 7, 2),
        ("a", "b", -2, None),
        (None, "b", 9, 3),
    ]
    records = [
        (seq, key, payment(amount).replace("ignored", name), START, record_id)
        for seq, (key, name, amount, record_id) in enumerate(transactions)
    ]
    data_dir = write_data_dir(tmp_path, {TRANSACTIONS: records})
    assert collect_sorted_rows(misrouted_transactions(spark, data_dir)) == [
        ("a", "b", 2, 3, 3)
    ]


def test_retry_delay_is_inferred_from_intervening_records(spark, tmp_path):
    def make_unrelated_record(seconds):
        return ("b", "x", at(seconds=seconds), None)

    rows = [
        ("a", "x", START, 7),
        make_unrelated_record(60),
        ("a", "x", START, 7),
        make_unrelated_record(61),
        ("a", "y", START, 7),
    ]
    rows.append((None, "x", START, 7))
    data_dir = write_data_dir(
        tmp_path, {TRANSACTIONS: [(seq, *row) for seq, row in enumerate(rows)]}
    )
    assert collect_sorted_rows(retry_delays(spark, data_dir)) == [
        ("hour", 2, 2, 1.0),
        ("minute", 1, 0, 1 / 3),
    ]


def test_lookup_races_detects_late_arriving_profile(spark, tmp_path):
    profiles = [(1, "ada", "old", at(minutes=0)), (4, "ada", "new", at(minutes=2))]
    purchases = [
        (seq, "ada", "Tea", at(minutes=minute))
        for seq, minute in [(2, 1), (3, 2), (5, 3)]
    ]
    data_dir = write_data_dir(tmp_path, {PROFILES: profiles, PURCHASES: purchases})
    assert collect_sorted_rows(lookup_races(spark, data_dir)) == [
        (3, "ada", "old", "new")
    ]


def test_copartitioning_colocates_keys_and_preserves_results(
    spark, awkward_data, tmp_path
):
    output_dir = str(tmp_path)
    copartition_topics(spark, awkward_data, output_dir, partitions=3)
    assert not key_placement_report(spark, awkward_data).filter("strays > 0").isEmpty()
    assert (
        collect_sorted_rows(key_placement_report(spark, output_dir).select("strays"))
        == [(0,)] * 3
    )
    before_df, after_df = (
        replay_archive(spark, data_dir, apps=["balances", "enricher"])
        for data_dir in (awkward_data, output_dir)
    )
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)
