"""DuckDB SQL equivalents of the jobs in `words`."""

from logfold.plans.records_sql import SENT_DAY, TOKENS, tokenize

_PAIRS = f"""{TOKENS},
pairs AS (
    SELECT word, lead(word) OVER (PARTITION BY seq ORDER BY pos) AS next_word
    FROM tokens WHERE word <> '' QUALIFY next_word IS NOT NULL
)"""

WORD_COUNT = f"WITH {TOKENS} SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_COUNT_HISTORY = f"""
WITH {TOKENS}
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS count FROM tokens
"""

WORD_COUNT_UPDATES = f"""
WITH {TOKENS}
SELECT sent_day AS load_day, word, count(*) AS added,
       CAST(sum(count(*)) OVER (PARTITION BY word ORDER BY sent_day) AS BIGINT) AS count
FROM tokens GROUP BY sent_day, word
"""

DOCUMENT_WORD_COUNTS = f"""
SELECT lang, word, count(*) AS count, count(DISTINCT doc_id) AS docs
FROM (SELECT doc_id, lang, unnest({tokenize("text")}) AS word FROM documents)
GROUP BY lang, word
"""

TRENDING_WORDS = f"""
WITH {TOKENS},
daily AS (SELECT sent_day, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY ALL)
SELECT d.sent_day, d.word, d.count, coalesce(p.count, 0) AS previous, d.count / greatest(previous, 1) AS growth
FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.sent_day = d.sent_day - 1
WHERE d.count >= 5 AND d.count >= 3 * previous AND d.sent_day > (SELECT min({SENT_DAY}) FROM text_lines)
"""

WORD_PAIR_COUNTS = f"""
WITH {_PAIRS}
SELECT word, next_word, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs GROUP BY word, next_word
"""

WORD_RANK = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT word, next_word, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
    FROM (SELECT word, next_word FROM pairs UNION ALL SELECT next_word, word FROM pairs)
    WHERE word <> next_word GROUP BY word, next_word
),
scores(step, word, score) AS (
    SELECT DISTINCT 0, word, CAST(1 AS DOUBLE) FROM links
    UNION ALL
    SELECT step + 1, next_word, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN links USING (word) WHERE step < 10 GROUP BY step, next_word
)
SELECT word, score FROM scores WHERE step = 10
"""
