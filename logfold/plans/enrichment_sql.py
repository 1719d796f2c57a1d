"""DuckDB SQL equivalents of the plans in `enrichment`."""

from logfold.plans.records_sql import (
    LOOKUPS,
    PROFILES,
    PURCHASES,
    TRANSACTIONS,
    VOTES,
    format_enriched_purchase,
)

ENRICH_PURCHASES = f"WITH {LOOKUPS} SELECT seq, record_key, record_value, profile IS NOT NULL AS matched FROM lookups"

ENRICH_VOTES_WITH_PROFILE = f"""
WITH {VOTES}, {PROFILES}
SELECT v.seq, user_key, color, c.record_value AS profile, c.seq AS profile_seq
FROM votes v ASOF JOIN changes c ON v.user_key = c.record_key AND v.seq >= c.seq
WHERE profile IS NOT NULL
"""

ENRICHMENT_AUDIT = f"""
WITH {LOOKUPS}
SELECT p.seq, record_key, profile_seq,
       CASE WHEN c.seq IS NULL THEN 'unknown_user'
            WHEN profile_seq IS NULL THEN 'not_yet'
            WHEN profile IS NULL THEN 'deleted'
            WHEN c.record_value IS NULL THEN 'deleted_since'
            WHEN c.record_value <> profile THEN 'changed_since'
            ELSE 'current' END AS outcome
FROM lookups p LEFT JOIN last_changes c USING (record_key)
"""

REPAIR_MISSED_ENRICHMENT = f"""
WITH {LOOKUPS},
followed AS (
    SELECT p.*, CASE WHEN c.sent <= p.sent + INTERVAL 60 SECOND THEN c.record_value END AS repair
    FROM lookups p ASOF LEFT JOIN changes c ON p.record_key = c.record_key AND p.seq < c.seq
)
SELECT seq, record_key, {format_enriched_purchase("product", "coalesce(profile, repair)")} AS record_value,
       CASE WHEN profile IS NOT NULL THEN 'hit' WHEN repair IS NOT NULL THEN 'repaired' ELSE 'miss' END AS status
FROM followed
"""

PURCHASES_WITH_BALANCE = f"""
WITH {PURCHASES}, {TRANSACTIONS}
SELECT p.seq, record_key, count, balance
FROM purchases p ASOF LEFT JOIN ledger l ON p.record_key = l.account AND p.seq >= l.seq
"""

TOP_PRODUCTS_BY_COLOR = f"""
WITH {PURCHASES}, {VOTES},
sales AS (
    SELECT coalesce(v.color, 'none') AS color, product, count(*) AS purchases, count(DISTINCT record_key) AS buyers
    FROM purchases p ASOF LEFT JOIN votes v ON lower(p.record_key) = v.user_key AND p.seq >= v.seq
    GROUP BY ALL
)
SELECT color, CAST(row_number() OVER (PARTITION BY color ORDER BY purchases DESC, product) AS INT) AS place,
       product, purchases, buyers
FROM sales QUALIFY place <= 10
"""

LOOKUP_RACES = f"""
WITH {LOOKUPS}
SELECT p.seq, p.record_key, p.profile AS profile_by_log, c.record_value AS profile_by_clock
FROM lookups p LEFT JOIN changes c ON p.record_key = c.record_key AND c.sent <= p.sent
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.sent DESC, c.seq DESC) = 1
    AND profile_by_log IS DISTINCT FROM profile_by_clock
"""
