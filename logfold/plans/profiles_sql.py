"""DuckDB SQL equivalents of the plans in `profiles`."""

from logfold.plans.records_sql import PROFILES, SENT_AT

CURRENT_PROFILES = f"""
WITH {PROFILES}
SELECT record_key, record_value, seq FROM last_changes WHERE record_value IS NOT NULL
"""

COMPACT_PROFILE_LOG = f"""
WITH {PROFILES}
SELECT seq, record_key, record_value, sent AS sent_at, superseded
FROM last_changes
JOIN (SELECT record_key, count(*) - 1 AS superseded FROM changes GROUP BY record_key) USING (record_key)
WHERE record_value IS NOT NULL OR sent >= (SELECT max({SENT_AT}) FROM user_profiles) - INTERVAL 24 HOUR
"""

PROFILE_VERSIONS = f"""
WITH {PROFILES},
effective AS (
    SELECT * FROM changes
    QUALIFY record_value IS DISTINCT FROM lag(record_value) OVER (PARTITION BY record_key ORDER BY seq)
)
SELECT record_key, seq AS from_seq, lead(seq) OVER by_seq AS to_seq, count(record_value) OVER by_seq AS version_no,
       record_value, lead(if(record_value IS NULL, 'delete', 'update')) OVER by_seq AS ended_by
FROM effective WINDOW by_seq AS (PARTITION BY record_key ORDER BY seq) QUALIFY record_value IS NOT NULL
"""

PROFILE_FIELD_CHANGES = f"""
WITH {PROFILES},
steps AS (SELECT seq, lag(seq) OVER (PARTITION BY record_key ORDER BY seq) AS previous_seq FROM changes),
before AS (SELECT s.seq, record_key, field_name, text FROM steps s JOIN fields f ON f.seq = s.previous_seq)
SELECT seq, field_name, record_key, before.text AS old_text, fields.text AS new_text
FROM before FULL JOIN fields USING (seq, record_key, field_name)
WHERE old_text IS DISTINCT FROM new_text
"""
