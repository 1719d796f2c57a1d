"""DuckDB SQL equivalents of the plans in `exports`."""

from logfold.plans.records_sql import (
    PROFILES,
    TOKENS,
    TRANSACTIONS,
    VOTES,
    format_timestamp,
)

EXPORT_COUNT_RECORDS = f"""
WITH {TOKENS}, {VOTES}
SELECT topic, hex(encode(key)) AS key_hex, printf('%016X', count) AS value_hex
FROM (
    SELECT 'word_counts' AS topic, word AS key, count(*) AS count FROM tokens GROUP BY word
    UNION ALL
    SELECT 'color_counts', color, count FROM color_counts
)
"""

EXPORT_TRANSACTION_RECORDS = f"""
WITH {TRANSACTIONS}
SELECT seq, account AS record_key,
       CAST(json_object('name', account, 'amount', amount, 'time', {format_timestamp("time")}) AS VARCHAR) AS record_value
FROM booked
"""

EXPORT_PROFILE_CHANGES = f"""
WITH {PROFILES},
copied AS (
    SELECT record_key, arg_max_null(record_value, seq) AS old_value
    FROM changes WHERE sent < '2024-03-18' GROUP BY record_key
)
SELECT record_key,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN record_value IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       record_value
FROM last_changes LEFT JOIN copied USING (record_key)
WHERE record_value IS DISTINCT FROM old_value
"""
