"""DuckDB reference queries for the `archive` jobs."""

from logfold.plans.records_sql import BALANCE_TEXT, LOOKUPS, TOKENS, TRANSACTIONS, VOTES


def decoded(table: str) -> str:
    """Build a CTE that deduplicates binary records, decodes keys and values, and flags decodable rows."""
    return f"""
decoded AS (
    SELECT DISTINCT * EXCLUDE (key_bytes, value_bytes),
           try(decode(key_bytes)) AS record_key, try(decode(value_bytes)) AS record_value,
           (key_bytes IS NULL) = (record_key IS NULL) AND (value_bytes IS NULL) = (record_value IS NULL) AS is_text
    FROM {table}
)"""


DECODED = decoded("topic_archive")

ARCHIVE_OFFSET_GAPS = """
WITH steps AS (
    SELECT *, greatest(log_offset - lag(log_offset) OVER by_offset - 1, 0) AS gap
    FROM topic_archive WINDOW by_offset AS (PARTITION BY topic, partition_id ORDER BY log_offset)
)
SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(DISTINCT log_offset) AS records, count(*) - records AS repeats,
       count(*) FILTER (gap > 0) AS gaps, CAST(sum(gap) AS BIGINT) AS missing, max(gap) AS longest_gap
FROM steps GROUP BY topic, partition_id
"""

SEQUENCE_ARCHIVE = """
SELECT topic, partition_id, log_offset, row_number() OVER (ORDER BY logged_at, topic, partition_id, log_offset) AS seq
FROM (SELECT DISTINCT * FROM topic_archive)
"""

TOPIC_LOGS = """
text_lines AS (SELECT * FROM records WHERE topic = 'lines'),
color_votes AS (SELECT * FROM records WHERE topic = 'votes'),
bank_transactions AS (SELECT * FROM records WHERE topic = 'transactions'),
user_profiles AS (SELECT * FROM records WHERE topic = 'profiles'),
user_purchases AS (SELECT * FROM records WHERE topic = 'purchases')"""

FINAL_OUTPUTS = f"""
{TOPIC_LOGS}, {TOKENS}, {VOTES}, {TRANSACTIONS}, {LOOKUPS}
SELECT 'words' AS output_name, word AS record_key, CAST(count(*) AS VARCHAR) AS record_value FROM tokens GROUP BY word
UNION ALL SELECT 'colors', color, CAST(count AS VARCHAR) FROM color_counts
UNION ALL SELECT 'balances', account, {BALANCE_TEXT} FROM balances
UNION ALL SELECT 'left', record_key, record_value FROM lookups
UNION ALL SELECT 'inner', record_key, record_value FROM lookups WHERE profile IS NOT NULL
"""

REPLAY_ARCHIVE = f"""
WITH {DECODED},
records AS (
    SELECT topic, row_number() OVER (ORDER BY logged_at, topic, partition_id, log_offset) AS seq,
           record_key, record_value, logged_at AS sent_at, CAST(NULL AS BIGINT) AS record_id
    FROM decoded WHERE is_text
),
{FINAL_OUTPUTS}"""
