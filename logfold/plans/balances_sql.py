"""DuckDB reference queries for the `balances` jobs."""

from logfold.plans.records_sql import TRANSACTIONS


def sum_amount_where(condition: str) -> str:
    """Build a SQL expression that sums `amount` over the rows matching `condition`, defaulting to 0."""
    return f"CAST(coalesce(sum(amount) FILTER ({condition}), 0) AS BIGINT)"


BANK_BALANCE = f"WITH {TRANSACTIONS} SELECT * FROM balances"

BALANCE_HISTORY = f"WITH {TRANSACTIONS} SELECT * FROM ledger"

OVERDRAFT_EPISODES = f"""
WITH {TRANSACTIONS},
runs AS (
    SELECT *, lead(seq) OVER by_seq AS next_seq, count(*) FILTER (balance >= 0) OVER by_seq AS run
    FROM ledger WINDOW by_seq AS (PARTITION BY account ORDER BY seq)
)
SELECT account, min(seq) AS start_seq, count(*) AS transactions, min(balance) AS lowest,
       arg_max_null(next_seq, seq) AS recovered_seq
FROM runs WHERE balance < 0 GROUP BY account, run
"""

DAILY_ACCOUNT_STATEMENTS = f"""
WITH {TRANSACTIONS},
days AS (
    SELECT account, CAST(time AS DATE) AS statement_day, count(*) AS transactions,
           {sum_amount_where("amount > 0")} AS credits, {sum_amount_where("amount < 0")} AS debits
    FROM booked GROUP BY account, statement_day
)
SELECT account, statement_day, transactions,
       CAST(coalesce(sum(credits + debits) OVER earlier, 0) AS BIGINT) AS opening,
       credits, debits, opening + credits + debits AS closing
FROM days
WINDOW earlier AS (PARTITION BY account ORDER BY statement_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RESTATED_BALANCES = f"""
WITH {TRANSACTIONS}
SELECT account, {sum_amount_where("sent < '2024-03-01'")} AS reported, CAST(sum(amount) AS BIGINT) AS restated,
       count(*) FILTER (sent >= '2024-03-01') AS backdated
FROM booked WHERE time < '2024-03-01' GROUP BY account
"""

MERGE_BALANCE_LOADS = f"""
WITH {TRANSACTIONS},
loads AS (
    SELECT account, CASE WHEN sent < '2024-03-18' THEN 1 WHEN sent < '2024-03-25' THEN 2 ELSE 3 END AS number
    FROM booked
)
SELECT * FROM balances
JOIN (SELECT account, min(number) AS first_load, max(number) AS last_load FROM loads GROUP BY account) USING (account)
"""
