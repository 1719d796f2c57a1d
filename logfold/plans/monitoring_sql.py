"""DuckDB SQL equivalents of the plans in `monitoring`."""

from logfold.plans.records_sql import SENT_DAY, TOKENS, TRANSACTIONS, VOTES
from logfold.sources.datasets import KEYED_LOGS, LOGS

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT '{log.name}' AS log_name, seq, sent_at FROM {log.name}" for log in LOGS
)
_ALL_KEYS = " UNION ALL ".join(
    f"SELECT '{log.name}' AS log_name, record_key FROM {log.name}" for log in KEYED_LOGS
)

INPUT_QUALITY_REPORT = f"""
WITH {TOKENS}, {VOTES}, {TRANSACTIONS},
outcomes(log_name, sent_day, reason) AS (
    SELECT 'text_lines', {SENT_DAY},
           CASE WHEN record_value IS NULL THEN 'null_value'
                WHEN seq NOT IN (SELECT seq FROM tokens) THEN 'no_tokens' END
    FROM text_lines
    UNION ALL
    SELECT 'color_votes', {SENT_DAY},
           CASE WHEN record_value IS NULL THEN 'null_value'
                WHEN NOT contains(record_value, ',') THEN 'no_comma'
                WHEN seq NOT IN (SELECT seq FROM votes) THEN 'bad_color' END
    FROM color_votes
    UNION ALL
    SELECT 'bank_transactions', sent_day,
           CASE WHEN is_retry THEN 'retry'
                WHEN reject_reason = 'null_value' THEN 'null_value'
                WHEN reject_reason IS NOT NULL THEN 'unreadable'
                WHEN account IS NULL THEN 'null_key' END
    FROM parsed
    UNION ALL
    SELECT 'user_profiles', {SENT_DAY},
           CASE WHEN record_key IS NULL THEN 'null_key' WHEN record_value IS NULL THEN 'delete' END
    FROM user_profiles
    UNION ALL
    SELECT 'user_purchases', {SENT_DAY},
           CASE WHEN record_key IS NULL THEN 'null_key' WHEN record_value IS NULL THEN 'null_value' END
    FROM user_purchases
)
SELECT log_name, sent_day, coalesce(reason, 'used') AS outcome, count(*) AS records FROM outcomes GROUP BY ALL
"""

LATE_RECORD_REPORT = f"""
WITH lateness AS (
    SELECT *, (max(epoch_us(sent_at)) OVER (PARTITION BY log_name ORDER BY seq) - epoch_us(sent_at)) // 1000 AS ms
    FROM ({_ALL_ROWS})
)
SELECT log_name, {SENT_DAY} AS sent_day, count(*) AS records, count(*) FILTER (ms > 60000) AS over_minute,
       count(*) FILTER (ms > 3600000) AS over_hour, count(*) FILTER (ms > 86400000) AS over_day, max(ms) AS worst_ms
FROM lateness GROUP BY log_name, sent_day
"""

HOT_KEYS = f"""
WITH {TOKENS}, {VOTES},
counts AS (
    SELECT log_name, record_key, count(*) AS records
    FROM (
        {_ALL_KEYS}
        UNION ALL SELECT 'text_lines', word FROM tokens
        UNION ALL SELECT 'color_votes', user_key FROM votes
    )
    WHERE record_key IS NOT NULL GROUP BY ALL
)
SELECT log_name, CAST(row_number() OVER (PARTITION BY log_name ORDER BY records DESC, record_key) AS INT) AS place,
       record_key, records, records / sum(records) OVER (PARTITION BY log_name) AS share
FROM counts QUALIFY place <= 20
"""

NEW_KEYS_DAILY = f"""
WITH {TOKENS}, {VOTES}, {TRANSACTIONS},
firsts(kind, first_day) AS (
    SELECT 'word', min(sent_day) FROM tokens GROUP BY word
    UNION ALL SELECT 'voter', min(sent_day) FROM votes GROUP BY user_key
    UNION ALL SELECT 'account', min(sent_day) FROM valid GROUP BY account
)
SELECT kind, first_day, count(*) AS new_keys,
       CAST(sum(count(*)) OVER (PARTITION BY kind ORDER BY first_day) AS BIGINT) AS total_keys
FROM firsts GROUP BY kind, first_day
"""
