"""DuckDB SQL for the expected output of the broker-record applications after all input is processed."""

from logfold.plans.archive_sql import DECODED, FINAL_OUTPUTS, TOPIC_LOGS, decoded
from logfold.plans.consumers_sql import RESUME_FROM_COMMITS
from logfold.plans.records_sql import (
    BALANCE_TEXT,
    TOKENS,
    TRANSACTIONS,
    VOTES,
    format_enriched_purchase,
    utc,
)


def _in_broker_order(record_id_expr: str) -> str:
    return f"""
timed AS (
    SELECT *, max({utc("logged_at")}) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS log_time
    FROM decoded
),
records AS (
    SELECT row_number() OVER (ORDER BY log_time, topic, partition_id, log_offset) AS seq, log_time, topic,
           partition_id, log_offset, record_key, record_value, logged_at AS sent_at, {record_id_expr} AS record_id
    FROM timed WHERE is_text
)"""


BROKER_TOPICS_STREAM = (
    f"WITH {DECODED}, {_in_broker_order('CAST(NULL AS BIGINT)')}, {FINAL_OUTPUTS}"
)

_FETCHED_LOGS = (
    f"{decoded('broker_records')}, {_in_broker_order('record_id')}, {TOPIC_LOGS}"
)

TOPIC_REVISIONS_STREAM = f"""
WITH {_FETCHED_LOGS}, {TOKENS}, {VOTES}, {TRANSACTIONS},
steps AS (
    SELECT seq, 1 AS step, color FROM votes
    UNION ALL SELECT seq, -1, lag(color) OVER (PARTITION BY user_key ORDER BY seq) FROM votes
),
revisions AS (
    SELECT 'words' AS output_name, word AS key, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS revision,
           CAST(revision AS VARCHAR) AS value, seq
    FROM tokens
    UNION ALL
    SELECT 'colors', color, row_number() OVER so_far, CAST(sum(step) OVER so_far AS VARCHAR), seq
    FROM steps WHERE color IS NOT NULL WINDOW so_far AS (PARTITION BY color ORDER BY seq, step)
    UNION ALL SELECT 'balances', account, count, {BALANCE_TEXT}, seq FROM ledger
)
SELECT output_name, key AS record_key, revision, value AS record_value, partition_id, log_offset
FROM revisions JOIN records USING (seq)
"""

ENRICH_AFTER_CATCH_UP_STREAM = f"""
WITH {_FETCHED_LOGS},
lookups AS (
    SELECT p.partition_id, p.log_offset, p.record_key, p.record_value AS product, c.record_value AS profile
    FROM user_purchases p LEFT JOIN user_profiles c
      ON p.record_key = c.record_key AND (c.log_time < TIMESTAMP '2024-03-18' OR c.log_time <= p.log_time)
    WHERE p.record_key IS NOT NULL AND p.record_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.seq DESC) = 1
)
SELECT unnest(if(profile IS NULL, ['left'], ['left', 'inner'])) AS join_type, partition_id, log_offset, record_key,
       {format_enriched_purchase("product", "profile")} AS record_value
FROM lookups
"""

CUT_OVER_STREAM = f"""
WITH {DECODED}, starts AS ({RESUME_FROM_COMMITS}),
records AS (
    SELECT topic, log_offset >= start_offset AS is_pending,
           row_number() OVER (ORDER BY is_pending, logged_at, partition_id, log_offset) AS seq,
           record_key, record_value, logged_at AS sent_at, CAST(NULL AS BIGINT) AS record_id
    FROM decoded JOIN starts USING (topic, partition_id) WHERE is_text
),
{TOPIC_LOGS}, {TOKENS}, {VOTES}, {TRANSACTIONS},
steps AS (
    SELECT 'words' AS app, word AS key, 1 AS step, seq FROM tokens
    UNION ALL SELECT 'colors', color, 1, seq FROM votes
    UNION ALL SELECT 'colors', lag(color) OVER (PARTITION BY user_key ORDER BY seq), -1, seq FROM votes
    UNION ALL SELECT 'balances', account, amount, seq FROM valid
)
SELECT app, key AS record_key, CAST(sum(step) FILTER (NOT is_pending) AS BIGINT) AS handed_over,
       CAST(sum(step) AS BIGINT) AS total, bool_or(is_pending) AS published
FROM steps JOIN records USING (seq) WHERE key IS NOT NULL GROUP BY app, key
"""
