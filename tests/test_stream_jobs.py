"""Tests for the incremental output and failure recovery of the streaming applications.

All users, addresses and failures in these tests are synthetic.
"""

import random
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logfold.operators import deliveries
from logfold.plans.enrichment import ENRICHED_SCHEMA
from logfold.plans.enrichment_sql import ENRICH_PURCHASES
from logfold.session import session_settings
from logfold.sources import keyed_table
from logfold.sources.datasets import (
    ARCHIVE,
    LINES,
    LOG_SCHEMA,
    PROFILES,
    PURCHASES,
    TRANSACTIONS,
)
from logfold.sources.folders import StagedWrite
from logfold.sources.outputs import read_table
from logfold.streaming import (
    activity,
    balances,
    booking,
    colors,
    enrichment,
    feed,
    payments,
    profiles,
    replay,
    results_sql,
    runner,
    transport,
    windows,
    words,
)
from logfold.streaming.counts import read_counts
from logfold.streaming.replay import crash_once
from logfold.streaming.runner import StreamOptions
from tests import examples
from tests.support import (
    START,
    AppWorkspace,
    assert_matches_sql,
    at,
    create_dataframe,
    payment,
    collect_sorted_rows,
    fetch_sql_rows,
    write_data_dir,
)


def test_word_count_publishes_only_changed_totals(site):
    for line in [(1, None, "a b a"), (2, None, "B")]:
        site.deliver([line])
        site.application(words.run_word_count, "in", "out")()
    assert site.published_counts() == [(0, "a", 2), (0, "b", 1), (1, "b", 2)]


def test_application_resumes_after_replay(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", {LINES: examples.LINES})
    site = AppWorkspace(spark, tmp_path / "work")
    words.word_count_stream(spark, data_dir, str(site.root))
    site.deliver([(9, None, "go")], to="lines")
    site.application(words.run_word_count, "lines", "counts")()
    assert dict(
        collect_sorted_rows(read_counts(spark, site["counts"], "word"))
    ) == dict(examples.EXPECTED_WORD_COUNT_UPDATES) | {"go": 4}
    with pytest.raises(FileExistsError, match="not empty"):
        words.word_count_stream(spark, data_dir, str(site.root))


def test_word_count_state_can_be_read_as_of_a_batch(spark, site):
    for line in [(1, None, "a b a"), (2, None, "B")]:
        site.deliver([line])
    site.application(words.run_word_count, "in", "out")(
        options=StreamOptions(max_files_per_batch=1)
    )
    assert collect_sorted_rows(
        words.read_word_count_state(spark, site["checkpoint"], batch=0)
    ) == [("a", 2), ("b", 1)]
    assert collect_sorted_rows(
        words.read_word_count_state(spark, site["checkpoint"])
    ) == [("a", 2), ("b", 2)]


def test_word_history_continues_across_single_file_batches(site):
    for line in examples.LINES:
        site.deliver([line])
    site.application(words.run_word_history, "in", "out")(
        options=StreamOptions(max_files_per_batch=1)
    )
    assert [
        row[2:] for row in collect_sorted_rows(site.log("out"))
    ] == examples.EXPECTED_WORD_COUNT_UPDATES


def test_running_color_application_decrements_count_to_zero(site):
    run_app = site.application(colors.run_favorite_color, "in", "stage", "out")
    queries = run_app(options=StreamOptions("200 milliseconds"))
    try:
        for votes in (examples.VOTES[:2], examples.VOTES[2:7]):
            site.deliver(votes)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert site.published_counts() == [
        (0, "blue", 1),
        (0, "green", 1),
        (1, "blue", 0),
        (1, "red", 2),
    ]


def test_orphan_staging_file_from_failed_task_is_ignored(spark, site):
    run_app = site.application(colors.run_favorite_color, "in", "stage", "out")
    site.deliver(examples.VOTES[:1])
    run_app()
    site.deliver([(99, "orphan", "red")], to="stage")
    site.deliver(examples.VOTES[1:2])
    run_app()
    assert collect_sorted_rows(site.log("stage", LOG_SCHEMA).select("seq")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(read_counts(spark, site["out"], "color")) == [
        ("blue", 1),
        ("green", 1),
    ]


@pytest.mark.parametrize("failing", ["out", "quarantine"])
def test_crash_before_commit_causes_no_partial_output_or_data_loss(
    spark, site, failing
):
    run_app = site.application(balances.run_balances, "in", "out", "quarantine")
    first, *_, b_last, a_last = (
        update[1:] for update in examples.EXPECTED_BALANCE_UPDATES[1:]
    )
    site.deliver(examples.TRANSACTIONS[:2], TRANSACTIONS.schema)
    run_app()

    site.deliver(examples.TRANSACTIONS[2:], TRANSACTIONS.schema)
    assert crash_once(run_app, site[failing])
    assert collect_sorted_rows(spark.read.parquet(site["out"])) == [(*first, 0)]

    run_app()
    assert collect_sorted_rows(spark.read.parquet(site["out"])) == [
        (*first, 0),
        (*a_last, 1),
        (*b_last, 1),
    ]
    assert (
        collect_sorted_rows(
            site.log("quarantine").select("seq", "record_value", "reject_reason")
        )
        == examples.EXPECTED_QUARANTINED
    )


@pytest.mark.parametrize("commits_before_crash", [2, 3])
def test_crash_between_or_after_commits_writes_no_duplicates(
    site, monkeypatch, commits_before_crash
):
    run_app = site.application(balances.run_balance_history, "in", "out", "quarantine")
    original_commit = StagedWrite.commit
    commit_results = []

    def commit_then_crash(*args):
        commit_results.append(original_commit(*args))
        if len(commit_results) == commits_before_crash:
            raise OSError("power cut")

    site.deliver(examples.TRANSACTIONS[:8], TRANSACTIONS.schema)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StagedWrite, "commit", commit_then_crash)
        run_app()
    site.deliver(examples.TRANSACTIONS[8:], TRANSACTIONS.schema)
    run_app()
    assert collect_sorted_rows(site.log("out")) == examples.EXPECTED_BALANCE_UPDATES
    assert site.log("quarantine").count() == len(examples.EXPECTED_QUARANTINED)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_retries_are_deduplicated_within_and_across_batches(
    site, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_REPEATS", broadcast_limit)
    for ids_by_seq in ({2: 7, 1: 7, 3: 8, 4: None}, {5: 7, 6: 8, 8: 9, 7: 9, 9: None}):
        site.deliver(
            [(seq, "a", payment(1), START, id_) for seq, id_ in ids_by_seq.items()],
            TRANSACTIONS.schema,
        )
        site.application(booking.run_booking, "in", "out", "quarantine")()
    assert collect_sorted_rows(site.log("out").select("seq")) == [
        (1,),
        (3,),
        (4,),
        (7,),
        (9,),
    ]


def test_task_retries_write_no_duplicates(spark, site):
    @F.udf("boolean")
    def fail_first_attempt(seq):
        if seq == 11 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return True

    site.deliver(examples.TRANSACTIONS, TRANSACTIONS.schema)
    flaky_df = runner.open_log(spark, site["in"], TRANSACTIONS.schema).filter(
        fail_first_attempt("seq")
    )
    balances.run_balance_history(
        spark, flaky_df, site["out"], site["quarantine"], site["checkpoint"]
    )
    assert collect_sorted_rows(site.log("out")) == examples.EXPECTED_BALANCE_UPDATES


def test_live_feed_resumes_sequence_numbers_and_all_transactions_are_booked(
    spark, site
):
    for _ in range(2):
        feed.run_transaction_feed(
            spark, site["in"], site["feed_checkpoint"], rows_per_batch=30
        )
    assert collect_sorted_rows(site.log("in").select("seq")) == [
        (seq,) for seq in range(60)
    ]
    site.application(balances.run_balances, "in", "out", "quarantine")()
    counts_df = balances.read_balances(spark, site["out"]).select("account", "count")
    assert collect_sorted_rows(counts_df) == [
        ("acct_a", 20),
        ("acct_b", 20),
        ("acct_c", 20),
    ]


def test_output_rejects_different_checkpoint(spark, site):
    site.deliver(examples.LINES)
    site.application(words.run_word_count, "in", "out")()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        words.run_word_count(spark, site["in"], site["out"], site["fresh_checkpoint"])


@pytest.mark.parametrize(
    "entry_point", [colors.run_vote_staging, transport.run_json_ingest]
)
def test_plain_log_rejects_different_checkpoint(spark, site, entry_point):
    if entry_point is colors.run_vote_staging:
        site.deliver(examples.VOTES)
    else:
        transport.export_json_lines(create_dataframe(spark, examples.VOTES), site["in"])
    site.application(entry_point, "in", "out")()
    with pytest.raises(RuntimeError, match="another checkpoint"):
        entry_point(spark, site["in"], site["out"], site["fresh_checkpoint"])


def test_restored_changelog_resumes_from_existing_checkpoint(spark, site):
    for line in [(1, None, "a b a"), (2, None, "c")]:
        site.deliver([line])
    site.application(words.run_word_count, "in", "lost")(
        options=StreamOptions(max_files_per_batch=1)
    )
    restored_df = words.restore_word_changelog(spark, site["checkpoint"], site["out"])
    assert collect_sorted_rows(restored_df) == [("a", 2), ("b", 1), ("c", 1)]
    site.deliver([(3, None, "B")])
    site.application(words.run_word_count, "in", "out")()
    assert site.published_counts() == [
        (1, "a", 2),
        (1, "b", 1),
        (1, "c", 1),
        (2, "b", 2),
    ]
    with pytest.raises(FileExistsError, match="already holds"):
        words.restore_word_changelog(spark, site["checkpoint"], site["out"])


def test_retention_prunes_old_state_but_keeps_output(spark, site, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(runner, "RETAINED_BATCHES", 4)

    def publish_replaced_rows(batch):
        members_table = batch.table(batch.state("members"), ["record_key"], LOG_SCHEMA)
        batch.append(members_table.lookup(batch.rows), site["out"])
        batch.upsert(batch.rows, members_table)

    for row in enumerate("abcdbca"):
        site.deliver([row])
    options = StreamOptions(max_files_per_batch=1)
    stream_df = runner.open_log(spark, site["in"], LOG_SCHEMA, options)
    runner.run_batches(stream_df, publish_replaced_rows, site["checkpoint"], options)
    assert collect_sorted_rows(site.log("out").select("seq", "record_key")) == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
    ]
    assert len(list(site.root.glob("checkpoint/tables/members/batch=*"))) == 4
    assert len(list(site.root.glob("out/batch=*"))) == 7


def test_running_application_prunes_consumed_batches_from_booked_log(spark, site):
    run_app = site.application(balances.run_balances, "in", "out", "quarantine")
    queries = run_app(options=StreamOptions("100 milliseconds"))
    try:
        for seq in range(4):
            site.deliver([(seq, "a", payment(1))], TRANSACTIONS.schema)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(
        balances.read_balances(spark, site["out"]).select("balance")
    ) == [(4,)]
    assert len(list(site.root.glob("checkpoint/booked/batch=*"))) <= 2


def test_replay_file_count_is_bounded_by_tasks_plus_deliveries(spark, site):
    unsorted_df = spark.range(20_000, numPartitions=20).select(
        F.xxhash64("id").alias("seq")
    )
    with session_settings(spark, {replay.DELIVERY_BYTES_SETTING: str(1000 * 16)}):
        assert len(list(replay.deliveries({site["in"]: unsorted_df}))) == 20
    assert (
        site.log("in").count() == 20_000
        and len(list(site.root.glob("in/delivery-*/*.parquet"))) < 20 + 8
    )


def test_late_purchase_joins_profile_as_of_its_sequence_number(site):
    run_app = site.application(
        enrichment.run_enricher, "purchases", "profiles", "inner", "left"
    )
    site.deliver([(1, "a", "v1"), (4, "a", "v4")], to="profiles")
    for purchase in [(2, "a", "Tea"), (5, "a", "Map"), (3, "a", "Ink")]:
        site.deliver([purchase], to="purchases")
        run_app()
    expected = [
        "Purchase=Tea,UserInfo=[v1]",
        "Purchase=Ink,UserInfo=[v1]",
        "Purchase=Map,UserInfo=[v4]",
    ]
    assert [row[2] for row in collect_sorted_rows(site.log("left"))] == expected


@pytest.mark.parametrize("ahead", [PURCHASES, PROFILES], ids=lambda log: log.name)
def test_enricher_matches_backfill_with_uneven_single_file_batches(
    site, awkward_data, ahead
):
    for log in (PURCHASES, PROFILES):
        rows = fetch_sql_rows(f"SELECT * FROM {log.name}", awkward_data)
        for start, stop in pairwise(
            [0, 150, None] if log is ahead else [0, 10, 40, None]
        ):
            site.deliver(rows[start:stop], to=log.name)
    run_app = site.application(
        enrichment.run_enricher, PURCHASES.name, PROFILES.name, "inner", "left"
    )
    run_app(options=StreamOptions(max_files_per_batch=1))
    assert_matches_sql(site.log("left"), ENRICH_PURCHASES, awkward_data)


@pytest.mark.parametrize("ahead", ["purchases", "profiles"])
def test_enricher_in_wait_mode_is_independent_of_log_arrival_order(site, ahead):
    run_app = site.application(
        enrichment.run_enricher, "purchases", "profiles", "inner", "left", wait=True
    )
    heartbeat = (99, None, None)
    rows_by_log = {
        "purchases": [*examples.PURCHASES, heartbeat],
        "profiles": [*examples.PROFILES, heartbeat],
    }
    site.deliver(rows_by_log.pop(ahead), to=ahead)
    run_app()
    assert site.log("left", ENRICHED_SCHEMA).isEmpty()
    lagging_log, rows = rows_by_log.popitem()
    for batch_rows in (rows[:3], rows[3:]):
        site.deliver(batch_rows, to=lagging_log)
        run_app()
    assert collect_sorted_rows(site.log("left")) == examples.EXPECTED_ENRICHED
    assert collect_sorted_rows(site.log("inner")) == [
        row for row in examples.EXPECTED_ENRICHED if row[-1]
    ]


def test_enricher_in_wait_mode_matches_backfill_with_misaligned_batches(
    site, awkward_data
):
    bounds_by_log = {PURCHASES: [0, 100, 110, None], PROFILES: [0, 20, 150, None]}
    run_app = site.application(
        enrichment.run_enricher, PURCHASES.name, PROFILES.name, "inner", "left"
    )
    for batch_index in range(3):
        for log, bounds in bounds_by_log.items():
            rows = fetch_sql_rows(f"SELECT * FROM {log.name}", awkward_data)
            site.deliver(
                rows[bounds[batch_index] : bounds[batch_index + 1]], to=log.name
            )
        run_app(wait=batch_index < 2)
    assert_matches_sql(site.log("left"), ENRICH_PURCHASES, awkward_data)


def test_enriching_from_a_missing_snapshot_fails(site):
    with pytest.raises(FileNotFoundError, match="No table"):
        site.application(enrichment.run_snapshot_enricher, "in", "mistyped", "out")()


def test_eager_enricher_uses_latest_available_profile(site):
    run_app = site.application(
        enrichment.run_eager_enricher, "purchases", "profiles", "table", "out"
    )
    site.deliver([(2, "ada", "Tea")], to="purchases")
    run_app()
    site.deliver([(1, "ada", "old"), (9, "ada", "new")], to="profiles")
    site.deliver([(3, "ada", "Ink")], to="purchases")
    run_app()
    assert [row[2] for row in collect_sorted_rows(site.log("out"))] == [
        "Purchase=Tea,UserInfo=null",
        "Purchase=Ink,UserInfo=[new]",
    ]


def test_unsynchronized_streams_write_each_purchase_once(spark, awkward_data):
    enriched_df = enrichment.enrich_unsynchronized_streams(spark, awkward_data)
    expected_sql = "SELECT seq, record_key FROM user_purchases WHERE record_key IS NOT NULL AND record_value IS NOT NULL"
    assert_matches_sql(
        enriched_df.select("seq", "record_key"), expected_sql, awkward_data
    )


def test_overdraft_is_reported_even_if_balance_recovers_in_same_batch(site):
    for transactions in ([(1, 5), (2, -7), (3, 2), (4, -1)], [(5, -1), (6, 9)]):
        site.deliver(
            [(seq, "a", payment(amount)) for seq, amount in transactions],
            TRANSACTIONS.schema,
        )
        site.application(balances.run_overdraft_alerts, "in", "out", "quarantine")()
    expected = [
        (2, "overdrawn", -2),
        (3, "recovered", 0),
        (4, "overdrawn", -1),
        (6, "recovered", 7),
    ]
    assert collect_sorted_rows(site.log("out").drop("account")) == expected


@pytest.mark.parametrize("runners_up", [0, 1000])
def test_debit_promotes_unchanged_account_to_leaderboard(
    spark, site, monkeypatch, runners_up
):
    monkeypatch.setattr(balances, "RUNNERS_UP", runners_up)
    leaderboards = []
    for transactions in ([(1, "a", 9), (2, "b", 8), (3, "c", 7)], [(4, "a", -5)]):
        site.deliver(
            [(seq, account, payment(amount)) for seq, account, amount in transactions],
            TRANSACTIONS.schema,
        )
        site.application(balances.run_top_balances, "in", "out", "quarantine", size=2)()
        leaderboards.append(
            collect_sorted_rows(
                read_table(spark, site["out"], balances.LEADERBOARD_SCHEMA)
            )
        )
    assert leaderboards == [[(1, "a", 9), (2, "b", 8)], [(1, "b", 8), (2, "c", 7)]]


def test_transaction_after_grace_period_is_routed_to_late_output(site):
    for transactions in ([(1, 0), (2, 69), (3, 59), (4, 70)], [(5, 59), (6, 60)]):
        site.deliver(
            [
                (seq, "a", payment(1), at(minutes=minute))
                for seq, minute in transactions
            ],
            TRANSACTIONS.schema,
        )
        site.application(windows.run_hourly_totals, "in", "out", "late")()
    assert collect_sorted_rows(site.log("late").select("seq")) == [(5,)]


@pytest.mark.parametrize(
    ("max_lateness", "counted"), [(None, 3), (timedelta(hours=1), 2)]
)
def test_late_record_updates_alert_unless_max_lateness_is_exceeded(
    spark, site, max_lateness, counted
):
    run_app = site.application(
        windows.run_velocity_alerts, "in", "out", threshold=2, max_lateness=max_lateness
    )
    for transactions in ([(1, 0), (2, 0), (3, 5)], [(4, 0)]):
        site.deliver(
            [(seq, "a", payment(1), at(hours=hour)) for seq, hour in transactions],
            TRANSACTIONS.schema,
        )
        run_app()
    alerts = collect_sorted_rows(windows.read_velocity_alerts(spark, site["out"]))
    assert alerts == [("a", at(minutes=start), counted, counted) for start in (-5, 0)]


def test_late_purchase_merges_two_sessions(spark, site):
    sessions = []
    for minutes in ([0, 60], [30]):
        site.deliver([(minute, "ada", "Tea", at(minutes=minute)) for minute in minutes])
        site.application(activity.run_purchase_sessions, "in", "out")()
        sessions.append(
            [
                row[1:]
                for row in collect_sorted_rows(
                    activity.read_sessions(spark, site["out"])
                )
            ]
        )
    assert sessions == [
        [(START, START, 1), (at(hours=1), at(hours=1), 1)],
        [(START, at(hours=1), 3)],
    ]


def test_idle_alert_is_raised_updated_and_retracted(spark, site):
    alerts = []
    for seq, (account, day) in enumerate(
        [("a", 0), ("b", 7), ("b", 8), ("a", 9), ("a", 4)]
    ):
        site.deliver([(seq, account, None, at(days=day))], TRANSACTIONS.schema)
        site.application(activity.run_idle_alerts, "in", "out")()
        alerts.append(
            collect_sorted_rows(activity.read_idle_alerts(spark, site["out"]))
        )
    assert alerts == [[], [], [("a", START, None)], [("a", START, at(days=9))], []]


def test_router_deduplicates_reexported_records(site):
    line = ("lines", 0, 1, START, None, b"")
    vote = ("votes", 0, 1, START, b"k", None)
    corrupt_record = ("votes", 0, 2, START, b"k", b"\xff")
    for records in ([line, line, corrupt_record], [line, vote, corrupt_record]):
        site.deliver(records, ARCHIVE.schema)
        site.application(transport.run_router, "in", "out", "quarantine")()
    assert collect_sorted_rows(site.log("out/log=lines")) == [(*line[:4], None, "")]
    assert collect_sorted_rows(site.log("out/log=votes")) == [(*vote[:4], "k", None)]
    assert collect_sorted_rows(site.log("quarantine", ARCHIVE.schema)) == [
        corrupt_record
    ]


@pytest.mark.parametrize(
    ("entry_point", "logs", "read", "sql"),
    [
        (
            activity.run_purchase_sessions,
            [PURCHASES],
            activity.read_sessions,
            results_sql.PURCHASE_SESSIONS_STREAM,
        ),
        (
            activity.run_idle_alerts,
            [TRANSACTIONS],
            activity.read_idle_alerts,
            results_sql.IDLE_ACCOUNTS_STREAM,
        ),
        (
            payments.run_payment_matching,
            [PURCHASES, TRANSACTIONS],
            payments.read_matches,
            results_sql.PURCHASE_PAYMENT_MATCH_STREAM,
        ),
        (
            profiles.run_mail_domain_counts,
            [PROFILES],
            partial(read_counts, key="mail_domain"),
            results_sql.USERS_PER_MAIL_DOMAIN_STREAM,
        ),
    ],
    ids=["sessions", "idle_alerts", "payments", "mail_domains"],
)
def test_results_are_independent_of_arrival_order(
    spark, site, awkward_data, entry_point, logs, read, sql
):
    rows_by_log = {
        log: fetch_sql_rows(f"SELECT * FROM {log.name}", awkward_data) for log in logs
    }
    for log, rows in rows_by_log.items():
        random.Random(log.name).shuffle(rows)
    for batch_index in range(3):
        for log, rows in rows_by_log.items():
            site.deliver(rows[batch_index::3], log.schema, to=log.name)
        site.application(entry_point, *(log.name for log in logs), "out")()
    assert_matches_sql(read(spark, site["out"]), sql, awkward_data)
