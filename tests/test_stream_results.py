"""Compare the final output of each streaming application that has exact results with its reference SQL."""

import pytest
from pyspark.errors import StreamingQueryException

from logfold.operators.skew import HOT_KEY_ROWS_SETTING
from logfold.plans import colors_sql, words_sql
from logfold.session import session_settings
from logfold.streaming import (
    activity,
    backfill,
    balances,
    booking,
    color_balances,
    colors,
    cut_over,
    enrichment,
    micro_batch,
    payments,
    profiles,
    results_sql,
    runner,
    topics,
    topics_sql,
    transport,
    windows,
    words,
)
from logfold.streaming.replay import DELIVERY_ROWS_SETTING
from tests.support import compare_jobs_with_sql

EXPECTED_SQL_BY_JOB = {
    activity.idle_accounts_stream: results_sql.IDLE_ACCOUNTS_STREAM,
    activity.purchase_sessions_stream: results_sql.PURCHASE_SESSIONS_STREAM,
    backfill.backfill_then_stream_counts: results_sql.BACKFILL_THEN_STREAM_COUNTS,
    balances.balance_history_stream: results_sql.BALANCE_HISTORY_STREAM,
    balances.exactly_once_balance: results_sql.EXACTLY_ONCE_BALANCE,
    balances.overdraft_alerts_stream: results_sql.OVERDRAFT_ALERTS_STREAM,
    balances.top_balances_stream: results_sql.TOP_BALANCES_STREAM,
    booking.book_transactions_stream: results_sql.BOOK_TRANSACTIONS_STREAM,
    color_balances.balance_by_color_stream: results_sql.BALANCE_BY_COLOR_STREAM,
    colors.color_count_history_stream: colors_sql.COLOR_COUNT_HISTORY,
    colors.favorite_color_stream: colors_sql.FAVORITE_COLOR,
    colors.stage_rekeyed_votes: results_sql.STAGE_REKEYED_VOTES,
    cut_over.cut_over_stream: topics_sql.CUT_OVER_STREAM,
    enrichment.enrich_purchases_stream: results_sql.ENRICH_PURCHASES_STREAM,
    enrichment.enrich_with_fixed_profiles_stream: results_sql.ENRICH_WITH_FIXED_PROFILES_STREAM,
    payments.purchase_payment_match_stream: results_sql.PURCHASE_PAYMENT_MATCH_STREAM,
    profiles.upsert_profiles_stream: results_sql.UPSERT_PROFILES_STREAM,
    profiles.users_per_mail_domain_stream: results_sql.USERS_PER_MAIL_DOMAIN_STREAM,
    topics.broker_topics_stream: topics_sql.BROKER_TOPICS_STREAM,
    topics.enrich_after_catch_up_stream: topics_sql.ENRICH_AFTER_CATCH_UP_STREAM,
    topics.topic_revisions_stream: topics_sql.TOPIC_REVISIONS_STREAM,
    transport.json_file_log_stream: results_sql.JSON_FILE_LOG_STREAM,
    transport.route_archive_stream: results_sql.ROUTE_ARCHIVE_STREAM,
    windows.hourly_totals_with_grace_stream: results_sql.HOURLY_TOTALS_WITH_GRACE_STREAM,
    windows.transaction_velocity_stream: results_sql.TRANSACTION_VELOCITY_STREAM,
    words.daily_top_words_stream: results_sql.DAILY_TOP_WORDS_STREAM,
    words.restore_word_counts: words_sql.WORD_COUNT,
    words.word_count_history_stream: words_sql.WORD_COUNT_HISTORY,
    words.word_count_stream: words_sql.WORD_COUNT,
}

pytestmark = pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__
)


def inject_failure_per_batch(monkeypatch):
    """Fail each micro-batch once after it commits to its first sink, then restart the query."""
    original_commit = micro_batch.MicroBatch.commit
    original_start = runner._start
    attempted_batches = set()

    def simulate_crash(*_):
        raise OSError("power cut")

    def commit_with_injected_failure(batch, before, after):
        batch_key = (batch.state(""), batch.number)
        is_first_attempt = batch_key not in attempted_batches
        attempted_batches.add(batch_key)
        original_commit(batch, before, simulate_crash if is_first_attempt else after)

    def start_with_retries(*args):
        try:
            return original_start(*args)
        except StreamingQueryException as exc:
            if "power cut" not in str(exc):
                raise
            return start_with_retries(*args)

    monkeypatch.setattr(micro_batch.MicroBatch, "commit", commit_with_injected_failure)
    monkeypatch.setattr(runner, "_start", start_with_retries)


@pytest.fixture(scope="module")
def on_stored_tables(request, stored_data):
    return compare_jobs_with_sql(request, EXPECTED_SQL_BY_JOB, stored_data, {})


@pytest.fixture(scope="module")
def on_awkward_rows(request, awkward_data):
    settings = {HOT_KEY_ROWS_SETTING: "4", DELIVERY_ROWS_SETTING: "79"}
    return compare_jobs_with_sql(request, EXPECTED_SQL_BY_JOB, awkward_data, settings)


@pytest.fixture(scope="module")
def with_crashes(request, awkward_data):
    with pytest.MonkeyPatch.context() as monkeypatch:
        inject_failure_per_batch(monkeypatch)
        return compare_jobs_with_sql(
            request,
            EXPECTED_SQL_BY_JOB,
            awkward_data,
            {"spark.sql.shuffle.partitions": "2"},
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, empty_data):
    return compare_jobs_with_sql(request, EXPECTED_SQL_BY_JOB, empty_data, {})


def test_matches_sql_on_stored_tables(on_stored_tables, job):
    on_stored_tables[job].result()


def test_matches_sql_on_edge_cases_with_extra_restarts(on_awkward_rows, job):
    on_awkward_rows[job].result()


def test_matches_sql_with_crash_in_every_batch(with_crashes, job):
    with_crashes[job].result()


def test_matches_sql_on_empty_tables(on_empty_tables, job):
    on_empty_tables[job].result()
