"""DuckDB SQL for the expected output of each streaming application after it has processed a complete log.

Applications whose final result matches a batch job's share that job's SQL instead.
"""

from logfold.plans.archive_sql import DECODED
from logfold.plans.balances_sql import sum_amount_where
from logfold.plans.records_sql import (
    BALANCE_TEXT,
    LOOKUPS,
    PROFILES,
    PURCHASES,
    SENT_AT,
    SENT_DAY,
    TOKENS,
    TRANSACTIONS,
    VOTES,
    format_enriched_purchase,
    utc,
)

DAILY_TOP_WORDS_STREAM = f"""
WITH {TOKENS}
SELECT sent_day, CAST(row_number() OVER (PARTITION BY sent_day ORDER BY count(*) DESC, word) AS INT) AS place,
       word, count(*) AS count
FROM tokens WHERE word <> '' GROUP BY sent_day, word QUALIFY place <= 20
"""

STAGE_REKEYED_VOTES = f"""
WITH {VOTES}
SELECT seq, user_key AS record_key, color AS record_value, {SENT_AT} AS sent_at FROM votes JOIN color_votes USING (seq)
"""

BOOK_TRANSACTIONS_STREAM = f"""
WITH {TRANSACTIONS}
SELECT seq, account, amount, time, sent AS sent_at FROM booked
"""

EXACTLY_ONCE_BALANCE = f"""
WITH {TRANSACTIONS}
SELECT account, count, balance, {BALANCE_TEXT} AS record_value FROM balances
"""

BALANCE_HISTORY_STREAM = f"""
WITH {TRANSACTIONS}
SELECT seq, account AS record_key, {BALANCE_TEXT} AS record_value FROM ledger
"""

OVERDRAFT_ALERTS_STREAM = f"""
WITH {TRANSACTIONS}
SELECT seq, account, if(balance < 0, 'overdrawn', 'recovered') AS alert, balance
FROM ledger QUALIFY (balance < 0) <> (lag(balance, 1, 0) OVER (PARTITION BY account ORDER BY seq) < 0)
"""

TOP_BALANCES_STREAM = f"""
WITH {TRANSACTIONS}
SELECT CAST(row_number() OVER (ORDER BY balance DESC, account) AS INT) AS place, account, balance
FROM balances QUALIFY place <= 100
"""

BALANCE_BY_COLOR_STREAM = f"""
WITH {TRANSACTIONS}, {VOTES}
SELECT coalesce(color, 'none') AS color, count(*) AS accounts, CAST(sum(balance) AS BIGINT) AS balance
FROM balances LEFT JOIN latest_votes ON lower(account) = user_key GROUP BY ALL
"""

UPSERT_PROFILES_STREAM = f"""
WITH {PROFILES}
SELECT record_key, seq, record_value, record_value IS NULL AS deleted FROM last_changes
"""

USERS_PER_MAIL_DOMAIN_STREAM = f"""
WITH {PROFILES}
SELECT string_split(address, '@')[-1] AS mail_domain, count(c.seq) AS count
FROM addresses a LEFT JOIN last_changes c ON a.seq = c.seq GROUP BY ALL
"""

ENRICH_PURCHASES_STREAM = f"""
WITH {LOOKUPS}
SELECT 'left' AS join_type, seq, record_key, record_value FROM lookups
UNION ALL
SELECT 'inner', seq, record_key, record_value FROM lookups WHERE profile IS NOT NULL
"""

ENRICH_WITH_FIXED_PROFILES_STREAM = f"""
WITH {PURCHASES}, {PROFILES}
SELECT p.seq, record_key, {format_enriched_purchase("product", "c.record_value")} AS record_value,
       c.record_value IS NOT NULL AS matched
FROM purchases p LEFT JOIN last_changes c USING (record_key)
"""

BACKFILL_THEN_STREAM_COUNTS = f"""
WITH {PURCHASES}
SELECT record_key, count(*) FILTER (sent < '2024-03-18') AS backfilled, count(*) AS count
FROM purchases GROUP BY record_key
"""

TRANSACTION_VELOCITY_STREAM = f"""
WITH {TRANSACTIONS},
windows AS (
    SELECT account, amount, time_bucket(INTERVAL 5 MINUTE, sent) - to_minutes(unnest([0, 5])) AS window_start
    FROM valid
)
SELECT account, window_start, count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS total
FROM windows GROUP BY account, window_start HAVING count(*) >= 5
"""

HOURLY_TOTALS_WITH_GRACE_STREAM = f"""
WITH {TRANSACTIONS},
judged AS (
    SELECT amount, date_trunc('hour', sent) AS hour_start,
           coalesce(max(sent) OVER earlier >= hour_start + INTERVAL 70 MINUTE, false) AS late
    FROM valid WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, count(*) FILTER (NOT late) AS transactions, {sum_amount_where("NOT late")} AS total,
       count(*) FILTER (late) AS late_transactions, {sum_amount_where("late")} AS late_total
FROM judged GROUP BY hour_start
"""

PURCHASE_SESSIONS_STREAM = f"""
WITH {PURCHASES},
pauses AS (
    SELECT *, sent > lag(sent) OVER (PARTITION BY record_key ORDER BY sent) + INTERVAL 30 MINUTE AS starts
    FROM purchases
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY record_key ORDER BY sent) AS number FROM pauses)
SELECT record_key, min(sent) AS first_at, max(sent) AS last_at, count(*) AS purchases
FROM numbered GROUP BY record_key, number
"""

IDLE_ACCOUNTS_STREAM = f"""
WITH activity AS (
    SELECT DISTINCT record_key AS account, {SENT_AT} AS silent_since FROM bank_transactions WHERE record_key IS NOT NULL
)
SELECT account, silent_since, lead(silent_since) OVER (PARTITION BY account ORDER BY silent_since) AS resumed_at
FROM activity
QUALIFY coalesce(resumed_at, (SELECT max(silent_since) FROM activity)) > silent_since + INTERVAL 7 DAY
"""

PURCHASE_PAYMENT_MATCH_STREAM = f"""
WITH {PURCHASES}, {TRANSACTIONS}
SELECT p.seq, record_key, t.seq AS payment_seq, amount
FROM purchases p
LEFT JOIN valid t ON t.account = p.record_key AND t.sent >= p.sent AND t.sent < p.sent + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY t.sent, t.seq) = 1
"""

ROUTE_ARCHIVE_STREAM = f"""
WITH {DECODED}
SELECT topic, partition_id, log_offset, {utc("logged_at")} AS logged_at, if(is_text, 'routed', 'quarantined') AS status,
       if(is_text, record_key, NULL) AS record_key, if(is_text, record_value, NULL) AS record_value
FROM decoded
"""

JSON_FILE_LOG_STREAM = f"""
SELECT seq, record_key, record_value, {SENT_AT} AS sent_at, {SENT_DAY} AS sent_day FROM user_purchases
"""
