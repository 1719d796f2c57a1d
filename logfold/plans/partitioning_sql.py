"""DuckDB SQL equivalents of the plans in `partitioning`."""

from logfold.plans.records_sql import utc

KEY_PLACEMENT_REPORT = """
WITH places AS (
    SELECT topic, count(DISTINCT log_offset) AS held,
           row_number() OVER (PARTITION BY topic, key_bytes ORDER BY count(DISTINCT log_offset) DESC) AS place
    FROM topic_archive WHERE key_bytes IS NOT NULL GROUP BY topic, key_bytes, partition_id
)
SELECT topic, count(*) FILTER (place = 1) AS keys, CAST(sum(held) AS BIGINT) AS records,
       count(*) FILTER (place = 2) AS split_keys, CAST(sum(if(place > 1, held, 0)) AS BIGINT) AS strays
FROM places GROUP BY topic
"""

COPARTITION_TOPICS = f"""
WITH placed AS (
    SELECT DISTINCT *, (coalesce(CAST('0x' || left(md5(key_bytes), 8) AS BIGINT), log_offset) % 12 + 12) % 12 AS target
    FROM topic_archive WHERE topic IN ('transactions', 'profiles', 'purchases')
)
SELECT topic, target AS partition_id,
       row_number() OVER (PARTITION BY topic, target ORDER BY p.logged_at, p.partition_id, p.log_offset) - 1
           AS log_offset,
       {utc("p.logged_at")} AS logged_at, key_bytes, value_bytes
FROM placed p
"""
