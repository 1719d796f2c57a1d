"""DuckDB SQL for the views in `records`, defined as CTEs shared by the other queries."""


def utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def format_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601, omitting the milliseconds if they are zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')"


def tokenize(line: str) -> str:
    """Return SQL that splits a line into a list of lowercased tokens."""
    return f"CASE WHEN {line} = '' OR rtrim({line}, ' ') <> '' THEN string_split(rtrim(lower({line}), ' '), ' ') END"


def format_enriched_purchase(purchase: str, profile: str) -> str:
    """Return SQL that formats an enriched purchase for output."""
    return f"'Purchase=' || {purchase} || ',UserInfo=' || coalesce('[' || {profile} || ']', 'null')"


SENT_AT = utc("sent_at")
SENT_DAY = f"CAST({SENT_AT} AS DATE)"
BALANCE_TEXT = f"""
'{{"count":' || count || ',"balance":' || balance || ',"time":"' || {format_timestamp("time")} || '"}}'
"""

TOKENS = f"""
tokens AS (
    SELECT seq, sent_day, CAST(generate_subscripts(pieces, 1) - 1 AS INT) AS pos, unnest(pieces) AS word
    FROM (SELECT seq, {SENT_DAY} AS sent_day, {tokenize("record_value")} AS pieces FROM text_lines)
)"""

VOTES = f"""
votes AS (
    SELECT seq, {SENT_DAY} AS sent_day,
           split_part(lower(record_value), ',', 1) AS user_key, split_part(lower(record_value), ',', 2) AS color
    FROM color_votes
    WHERE color IN ('red', 'blue', 'green')
),
latest_votes AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) = 1),
color_counts AS (
    SELECT color, count(user_key) AS count
    FROM (SELECT DISTINCT color FROM votes) LEFT JOIN latest_votes USING (color)
    GROUP BY color
)"""

TRANSACTIONS = rf"""
objects AS (
    SELECT *, CASE WHEN try(json_type(record_value)) = 'OBJECT' THEN record_value END AS object,
           record_id IS NOT NULL AND row_number() OVER (PARTITION BY record_id ORDER BY seq) > 1 AS is_retry
    FROM bank_transactions
),
parsed AS (
    SELECT seq, record_key AS account, {SENT_AT} AS sent, {SENT_DAY} AS sent_day, is_retry,
           CASE WHEN json_type(object, '$.name') = 'VARCHAR' THEN object ->> '$.name' END AS name,
           coalesce(CASE
               WHEN json_type(object, '$.amount') = 'BOOLEAN' THEN CAST((object ->> '$.amount') = 'true' AS BIGINT)
               WHEN regexp_full_match(object ->> '$.amount', '-?\d+') THEN TRY_CAST(object ->> '$.amount' AS BIGINT)
               WHEN regexp_full_match(object ->> '$.amount', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN TRY_CAST(trunc(TRY_CAST(object ->> '$.amount' AS DOUBLE)) AS BIGINT)
           END, 0) AS amount,
           CASE WHEN regexp_full_match(
               object ->> '$.time', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?Z'
           ) THEN TRY_CAST(left(rtrim(object ->> '$.time', 'Z'), 23) AS TIMESTAMP) END AS time,
           CASE WHEN record_value IS NULL THEN 'null_value'
                WHEN object IS NULL THEN 'bad_json'
                WHEN json_type(object, '$.amount') IS NULL THEN 'no_amount'
                WHEN time IS NULL THEN 'bad_time' END AS reject_reason
    FROM objects
),
valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL AND account IS NOT NULL),
booked AS (SELECT * FROM valid WHERE NOT is_retry),
balances AS (
    SELECT account, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
           greatest(max(time), TIMESTAMP '1970-01-01') AS time
    FROM booked GROUP BY account
),
ledger AS (
    SELECT seq, account, amount, count(*) OVER so_far AS count, CAST(sum(amount) OVER so_far AS BIGINT) AS balance,
           greatest(max(time) OVER so_far, TIMESTAMP '1970-01-01') AS time
    FROM booked WINDOW so_far AS (PARTITION BY account ORDER BY seq)
)"""

PROFILES = f"""
changes AS (SELECT seq, record_key, record_value, {SENT_AT} AS sent FROM user_profiles WHERE record_key IS NOT NULL),
last_changes AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) = 1),
fields AS (
    SELECT seq, record_key, split_part(piece, '=', 1) AS field_name,
           arg_max(substr(piece, strpos(piece, '=') + 1), pos) AS text
    FROM (
        SELECT seq, record_key, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos
        FROM (SELECT *, string_split(record_value, ',') AS pieces FROM changes)
    )
    WHERE contains(piece, '=')
    GROUP BY ALL
),
addresses AS (
    SELECT seq, record_key, lower(text) AS address FROM fields WHERE field_name = 'Email' AND contains(text, '@')
)"""

PURCHASES = f"""
purchases AS (
    SELECT seq, record_key, record_value AS product, {SENT_AT} AS sent
    FROM user_purchases WHERE record_key IS NOT NULL AND record_value IS NOT NULL
)"""

LOOKUPS = f"""{PROFILES}, {PURCHASES},
lookups AS (
    SELECT p.*, c.record_value AS profile, c.seq AS profile_seq,
           {format_enriched_purchase("p.product", "c.record_value")} AS record_value
    FROM purchases p LEFT JOIN changes c ON p.record_key = c.record_key AND c.seq <= p.seq
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.seq DESC) = 1
)"""
