"""DuckDB SQL equivalents of the plans in `consumers`."""

from logfold.plans.records_sql import utc

RESUME_FROM_COMMITS = """
WITH readers(app, topic) AS (
    VALUES ('words', 'lines'), ('colors', 'votes'), ('balances', 'transactions'),
           ('enricher', 'profiles'), ('enricher', 'purchases')
),
positions AS (
    SELECT app, topic, partition_id, arg_max_null(next_offset, commit_id) AS saved FROM app_commits GROUP BY ALL
)
SELECT app, topic, partition_id, coalesce(saved, min(log_offset)) AS start_offset,
       count(DISTINCT log_offset) FILTER (saved IS NULL OR log_offset >= saved) AS delivered,
       greatest(start_offset, max(log_offset) + 1) AS next_offset
FROM topic_archive JOIN readers USING (topic) LEFT JOIN positions USING (app, topic, partition_id)
GROUP BY app, topic, partition_id, saved
"""

TRIM_ARCHIVE = f"""
WITH starts AS ({RESUME_FROM_COMMITS}),
counts AS (
    SELECT topic, partition_id, count(*) AS all_rows, count(DISTINCT log_offset) FILTER (
        topic = 'profiles' OR log_offset >= start_offset
        OR {utc("logged_at")} >= (SELECT max({utc("logged_at")}) FROM topic_archive) - INTERVAL 14 DAY
    ) AS kept
    FROM topic_archive LEFT JOIN starts USING (topic, partition_id) GROUP BY topic, partition_id
)
SELECT topic, partition_id, all_rows - kept AS removed, kept FROM counts
"""

CONSUMER_LAG = f"""
WITH lags AS (
    SELECT c.commit_id, c.app, c.topic, CAST({utc("c.committed_at")} AS DATE) AS commit_day,
           greatest(max(a.log_offset + 1 - c.next_offset), 0) AS lag
    FROM app_commits c
    LEFT JOIN topic_archive a ON a.topic = c.topic AND a.partition_id = c.partition_id AND a.logged_at <= c.committed_at
    WHERE c.next_offset IS NOT NULL GROUP BY ALL
)
SELECT app, topic, commit_day, count(*) AS commits, count(*) FILTER (lag > 0) AS behind,
       avg(lag) AS mean_lag, max(lag) AS worst_lag
FROM lags GROUP BY ALL
"""

COMMIT_REWINDS = """
WITH rewinds AS (
    SELECT commit_id, app, topic, partition_id,
           lag(next_offset) OVER (PARTITION BY app, topic, partition_id ORDER BY commit_id) AS from_offset,
           next_offset AS to_offset
    FROM app_commits QUALIFY to_offset < from_offset OR (to_offset IS NULL AND from_offset IS NOT NULL)
)
SELECT r.*, count(DISTINCT a.log_offset) AS reread
FROM rewinds r
LEFT JOIN topic_archive a ON a.topic = r.topic AND a.partition_id = r.partition_id
    AND a.log_offset < r.from_offset AND a.log_offset >= coalesce(r.to_offset, a.log_offset)
GROUP BY ALL
"""
