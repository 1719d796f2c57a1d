"""DuckDB reference queries for the `colors` jobs."""

from logfold.plans.records_sql import VOTES

_TRANSITIONS = f"""{VOTES},
moves AS (
    SELECT seq, user_key, lag(color) OVER (PARTITION BY user_key ORDER BY seq) AS from_color, color AS to_color
    FROM votes QUALIFY from_color IS NOT NULL
),
transitions AS (
    SELECT from_color, to_color, count(*) AS moves, count(DISTINCT user_key) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_color) AS share
    FROM moves GROUP BY from_color, to_color
)"""

FAVORITE_COLOR = f"WITH {VOTES} SELECT color, count FROM color_counts"

LATEST_COLOR_BY_USER = f"WITH {VOTES} SELECT user_key, color, seq FROM latest_votes"

COLOR_COUNT_HISTORY = f"""
WITH {_TRANSITIONS}
SELECT seq, sub, color, CAST(sum(2 * sub - 1) OVER (PARTITION BY color ORDER BY seq, sub) AS BIGINT) AS count
FROM (SELECT seq, 0 AS sub, from_color AS color FROM moves UNION ALL SELECT seq, 1, color FROM votes)
"""

COLOR_COUNTS_DAILY = f"""
WITH {VOTES},
days AS (SELECT DISTINCT sent_day AS vote_day FROM votes),
held AS (
    SELECT vote_day, user_key, arg_max(color, seq) AS color
    FROM days JOIN votes ON sent_day <= vote_day GROUP BY vote_day, user_key
),
counts AS (
    SELECT vote_day, color, count(user_key) AS count
    FROM (SELECT vote_day, unnest((SELECT list(DISTINCT color) FROM votes)) AS color FROM days)
    LEFT JOIN held USING (vote_day, color) GROUP BY vote_day, color
)
SELECT *, count - lag(count, 1, 0) OVER (PARTITION BY color ORDER BY vote_day) AS net_change FROM counts
"""

COLOR_TRANSITIONS = f"WITH {_TRANSITIONS} SELECT * FROM transitions"

COLOR_SHARE_FORECAST = f"""
WITH RECURSIVE {_TRANSITIONS},
palette AS (SELECT unnest(['red', 'blue', 'green']) AS color),
chances AS (
    SELECT from_color, to_color, share AS chance FROM transitions
    UNION ALL
    SELECT color, color, CAST(color NOT IN (SELECT from_color FROM transitions) AS DOUBLE) FROM palette
),
shares(round_no, color, share) AS (
    SELECT 0, color, coalesce(count, 0) / (SELECT count(*) FROM latest_votes)
    FROM palette LEFT JOIN color_counts USING (color) WHERE EXISTS (SELECT 1 FROM votes)
    UNION ALL
    SELECT round_no + 1, to_color, sum(share * chance)
    FROM shares JOIN chances ON color = from_color WHERE round_no < 20 GROUP BY round_no, to_color
)
SELECT * FROM shares
"""
