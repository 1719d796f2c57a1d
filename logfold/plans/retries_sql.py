"""DuckDB SQL equivalents of the jobs in `retries`."""

from logfold.plans.balances_sql import sum_amount_where
from logfold.plans.records_sql import SENT_AT, TRANSACTIONS

DEDUPE_RETRIES = f"""
SELECT seq, record_key, record_value, {SENT_AT} AS sent_at, record_id,
       greatest(count(record_id) OVER (PARTITION BY record_id), 1) AS deliveries
FROM bank_transactions
QUALIFY record_id IS NULL OR row_number() OVER (PARTITION BY record_id ORDER BY seq) = 1
"""

RETRY_OVERCOUNT = f"""
WITH {TRANSACTIONS}
SELECT account, count(*) FILTER (is_retry) AS retries, CAST(sum(amount) AS BIGINT) AS naive_balance,
       {sum_amount_where("NOT is_retry")} AS balance, {sum_amount_where("is_retry")} AS excess
FROM valid GROUP BY account HAVING retries > 0
"""

RETRY_DELAYS = """
WITH arrivals AS (SELECT *, max(epoch_us(sent_at)) OVER (ORDER BY seq) AS clock FROM bank_transactions),
delays AS (
    SELECT (clock - first_value(clock) OVER copies) / 1e6 AS seconds,
           record_key IS DISTINCT FROM first_value(record_key) OVER copies
               OR record_value IS DISTINCT FROM first_value(record_value) OVER copies AS differs
    FROM arrivals WHERE record_id IS NOT NULL
    WINDOW copies AS (PARTITION BY record_id ORDER BY seq)
    QUALIFY row_number() OVER copies > 1
)
SELECT CASE WHEN seconds <= 1 THEN 'second' WHEN seconds <= 60 THEN 'minute' WHEN seconds <= 3600 THEN 'hour'
            WHEN seconds <= 86400 THEN 'day' WHEN seconds <= 604800 THEN 'week' ELSE 'longer' END AS horizon,
       count(*) AS retries, count(*) FILTER (differs) AS conflicting,
       sum(count(*)) OVER (ORDER BY max(seconds)) / sum(count(*)) OVER () AS caught_share
FROM delays GROUP BY horizon
"""
