"""DuckDB SQL equivalents of the jobs in `users`."""

from logfold.plans.records_sql import PROFILES, PURCHASES, TRANSACTIONS, VOTES

USER_OVERVIEW = f"""
WITH {PROFILES}, {VOTES}, {TRANSACTIONS}, {PURCHASES}
SELECT user_key, profile, color, coalesce(count, 0) AS transactions, coalesce(balance, 0) AS balance,
       coalesce(bought, 0) AS purchases
FROM (SELECT record_key AS user_key, record_value AS profile FROM last_changes)
FULL JOIN latest_votes USING (user_key)
FULL JOIN (SELECT account AS user_key, count, balance FROM balances) USING (user_key)
FULL JOIN (SELECT record_key AS user_key, count(*) AS bought FROM purchases GROUP BY ALL) USING (user_key)
"""

LINKED_USERS = f"""
WITH RECURSIVE {PROFILES},
holders AS (SELECT DISTINCT record_key, address FROM addresses),
reached(record_key, other) AS (
    SELECT record_key, record_key FROM changes
    UNION
    SELECT r.record_key, b.record_key
    FROM reached r JOIN holders a ON a.record_key = r.other JOIN holders b ON b.address = a.address
)
SELECT record_key, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY record_key
"""

ERASE_DELETED_USERS = f"""
WITH {PROFILES},
deleted AS (SELECT * FROM last_changes WHERE record_value IS NULL),
verdicts AS (
    SELECT 'user_profiles' AS log_name,
           record_key IN (SELECT record_key FROM deleted) AND seq NOT IN (SELECT seq FROM deleted) AS erased
    FROM user_profiles
    UNION ALL
    SELECT 'user_purchases', record_key IN (SELECT record_key FROM deleted) FROM user_purchases
    UNION ALL
    SELECT 'color_votes', split_part(lower(record_value), ',', 1) IN (SELECT lower(record_key) FROM deleted)
    FROM color_votes
)
SELECT log_name, count(*) FILTER (erased) AS removed, count(verdicts.log_name) - removed AS kept
FROM (SELECT unnest(['user_profiles', 'user_purchases', 'color_votes']) AS log_name) LEFT JOIN verdicts USING (log_name)
GROUP BY log_name
"""
