"""Compare every batch job that has exact results with its reference SQL."""

import pytest

from logfold.operators.skew import HOT_KEY_ROWS_SETTING
from logfold.plans import (
    archive,
    archive_sql,
    balances,
    balances_sql,
    colors,
    colors_sql,
    consumers,
    consumers_sql,
    enrichment,
    enrichment_sql,
    exports,
    exports_sql,
    monitoring,
    monitoring_sql,
    partitioning,
    partitioning_sql,
    profiles,
    profiles_sql,
    retries,
    retries_sql,
    transactions,
    transactions_sql,
    users,
    users_sql,
    words,
    words_sql,
)
from tests.support import compare_jobs_with_sql

EXPECTED_SQL_BY_JOB = {
    archive.archive_offset_gaps: archive_sql.ARCHIVE_OFFSET_GAPS,
    archive.replay_archive: archive_sql.REPLAY_ARCHIVE,
    archive.sequence_archive: archive_sql.SEQUENCE_ARCHIVE,
    balances.balance_history: balances_sql.BALANCE_HISTORY,
    balances.bank_balance: balances_sql.BANK_BALANCE,
    balances.daily_account_statements: balances_sql.DAILY_ACCOUNT_STATEMENTS,
    balances.merge_balance_loads: balances_sql.MERGE_BALANCE_LOADS,
    balances.overdraft_episodes: balances_sql.OVERDRAFT_EPISODES,
    balances.restated_balances: balances_sql.RESTATED_BALANCES,
    colors.color_count_history: colors_sql.COLOR_COUNT_HISTORY,
    colors.color_counts_daily: colors_sql.COLOR_COUNTS_DAILY,
    colors.color_share_forecast: colors_sql.COLOR_SHARE_FORECAST,
    colors.color_transitions: colors_sql.COLOR_TRANSITIONS,
    colors.favorite_color: colors_sql.FAVORITE_COLOR,
    colors.latest_color_by_user: colors_sql.LATEST_COLOR_BY_USER,
    consumers.commit_rewinds: consumers_sql.COMMIT_REWINDS,
    consumers.consumer_lag: consumers_sql.CONSUMER_LAG,
    consumers.resume_from_commits: consumers_sql.RESUME_FROM_COMMITS,
    consumers.trim_archive: consumers_sql.TRIM_ARCHIVE,
    enrichment.enrich_purchases: enrichment_sql.ENRICH_PURCHASES,
    enrichment.enrich_votes_with_profile: enrichment_sql.ENRICH_VOTES_WITH_PROFILE,
    enrichment.enrichment_audit: enrichment_sql.ENRICHMENT_AUDIT,
    enrichment.lookup_races: enrichment_sql.LOOKUP_RACES,
    enrichment.purchases_with_balance: enrichment_sql.PURCHASES_WITH_BALANCE,
    enrichment.repair_missed_enrichment: enrichment_sql.REPAIR_MISSED_ENRICHMENT,
    enrichment.top_products_by_color: enrichment_sql.TOP_PRODUCTS_BY_COLOR,
    exports.export_count_records: exports_sql.EXPORT_COUNT_RECORDS,
    exports.export_profile_changes: exports_sql.EXPORT_PROFILE_CHANGES,
    exports.export_transaction_records: exports_sql.EXPORT_TRANSACTION_RECORDS,
    monitoring.hot_keys: monitoring_sql.HOT_KEYS,
    monitoring.input_quality_report: monitoring_sql.INPUT_QUALITY_REPORT,
    monitoring.late_record_report: monitoring_sql.LATE_RECORD_REPORT,
    monitoring.new_keys_daily: monitoring_sql.NEW_KEYS_DAILY,
    partitioning.copartition_topics: partitioning_sql.COPARTITION_TOPICS,
    partitioning.key_placement_report: partitioning_sql.KEY_PLACEMENT_REPORT,
    profiles.compact_profile_log: profiles_sql.COMPACT_PROFILE_LOG,
    profiles.current_profiles: profiles_sql.CURRENT_PROFILES,
    profiles.profile_field_changes: profiles_sql.PROFILE_FIELD_CHANGES,
    profiles.profile_versions: profiles_sql.PROFILE_VERSIONS,
    retries.dedupe_retries: retries_sql.DEDUPE_RETRIES,
    retries.retry_delays: retries_sql.RETRY_DELAYS,
    retries.retry_overcount: retries_sql.RETRY_OVERCOUNT,
    transactions.ingest_transactions: transactions_sql.INGEST_TRANSACTIONS,
    transactions.misrouted_transactions: transactions_sql.MISROUTED_TRANSACTIONS,
    transactions.salvage_transactions: transactions_sql.SALVAGE_TRANSACTIONS,
    transactions.unusual_amounts: transactions_sql.UNUSUAL_AMOUNTS,
    users.erase_deleted_users: users_sql.ERASE_DELETED_USERS,
    users.linked_users: users_sql.LINKED_USERS,
    users.user_overview: users_sql.USER_OVERVIEW,
    words.document_word_counts: words_sql.DOCUMENT_WORD_COUNTS,
    words.trending_words: words_sql.TRENDING_WORDS,
    words.word_count: words_sql.WORD_COUNT,
    words.word_count_history: words_sql.WORD_COUNT_HISTORY,
    words.word_count_updates: words_sql.WORD_COUNT_UPDATES,
    words.word_pair_counts: words_sql.WORD_PAIR_COUNTS,
    words.word_rank: words_sql.WORD_RANK,
}

pytestmark = pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def on_stored_tables(request, stored_data):
    return compare_jobs_with_sql(request, EXPECTED_SQL_BY_JOB, stored_data, {})


@pytest.fixture(scope="module")
def on_awkward_rows(request, awkward_data):
    return compare_jobs_with_sql(
        request, EXPECTED_SQL_BY_JOB, awkward_data, {HOT_KEY_ROWS_SETTING: "4"}
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, empty_data):
    return compare_jobs_with_sql(request, EXPECTED_SQL_BY_JOB, empty_data, {})


def test_matches_sql_on_stored_tables(on_stored_tables, job):
    on_stored_tables[job].result()


def test_matches_sql_on_edge_cases_with_hot_key_splitting(on_awkward_rows, job):
    on_awkward_rows[job].result()


def test_matches_sql_on_empty_tables(on_empty_tables, job):
    on_empty_tables[job].result()
