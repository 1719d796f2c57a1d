"""DuckDB SQL equivalents of the jobs in `transactions`."""

from logfold.plans.records_sql import TRANSACTIONS, format_timestamp

INGEST_TRANSACTIONS = f"""
WITH {TRANSACTIONS}
SELECT seq, account, name, amount, time, reject_reason FROM parsed WHERE reject_reason IS NULL
UNION ALL
SELECT seq, account, NULL, NULL, NULL, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
"""

UNUSUAL_AMOUNTS = f"""
WITH {TRANSACTIONS},
centres AS (
    SELECT account, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS typical
    FROM valid GROUP BY account HAVING count(*) >= 10
),
distances AS (SELECT *, abs(CAST(amount AS HUGEINT) - typical) AS distance FROM valid JOIN centres USING (account)),
spreads AS (
    SELECT account, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS spread FROM distances GROUP BY account
)
SELECT seq, account, amount, typical, CAST(spread AS BIGINT) AS spread
FROM distances JOIN spreads USING (account) WHERE distance > 10 * greatest(spread, 1)
"""

SALVAGE_TRANSACTIONS = rf"""
WITH {TRANSACTIONS},
rejects AS (
    SELECT seq, account, amount, object ->> '$.time' AS text,
           regexp_extract(
               text, '^(\d{{4}}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,9}})?)(Z|[+-]\d\d:\d\d|)$',
               ['clock', 'zone']
           ) AS part
    FROM parsed JOIN objects USING (seq)
    WHERE reject_reason = 'bad_time' AND account IS NOT NULL AND NOT parsed.is_retry
),
repaired AS (
    SELECT *, make_timestamp(CASE
        WHEN regexp_full_match(text, '\d{{13}}') THEN CAST(text AS BIGINT) * 1000
        ELSE epoch_us(TRY_CAST(left(part.clock, 23) || if(part.zone = '', 'Z', part.zone) AS TIMESTAMPTZ))
    END) AS time
    FROM rejects
)
SELECT seq, account AS record_key,
       CAST(json_object('name', account, 'amount', amount, 'time', {format_timestamp("time")}) AS VARCHAR) AS record_value
FROM repaired WHERE time IS NOT NULL
"""

MISROUTED_TRANSACTIONS = f"""
WITH {TRANSACTIONS}
SELECT account, name, count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS total, max(seq) AS last_seq
FROM booked WHERE name <> account GROUP BY account, name
"""
