"""Test that the approximate jobs stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest

from logfold.plans import estimates
from logfold.plans.records_sql import SENT_DAY, TOKENS, TRANSACTIONS, VOTES
from logfold.plans.words_sql import WORD_COUNT
from logfold.sources import datasets
from logfold.sources.outputs import read_table
from logfold.streaming.words import approx_frequent_words_stream
from tests.support import (
    at,
    payment,
    collect_sorted_rows,
    fetch_sql_rows,
    write_data_dir,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_data")
    )


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_words(spark, data):
    exact_sql = f"""
    WITH {TOKENS}
    SELECT coalesce(CAST(sent_day AS VARCHAR), 'all'), count(*), count(DISTINCT word)
    FROM tokens GROUP BY ROLLUP (sent_day) HAVING count(*) > 0
    """
    expected = [
        (period, tokens, approx_estimate(words))
        for period, tokens, words in fetch_sql_rows(exact_sql, data)
    ]
    assert collect_sorted_rows(estimates.approx_distinct_words(spark, data)) == expected


def test_active_users(spark, data):
    exact_sql = f"""
    WITH {VOTES},
    activity AS (
        SELECT sent_day, user_key FROM votes
        UNION SELECT {SENT_DAY}, lower(record_key) FROM bank_transactions WHERE record_key IS NOT NULL
        UNION SELECT {SENT_DAY}, lower(record_key) FROM user_purchases WHERE record_key IS NOT NULL
    )
    SELECT today, count(*) FILTER (sent_day = today), count(DISTINCT user_key)
    FROM (SELECT DISTINCT sent_day AS today FROM activity) JOIN activity ON sent_day BETWEEN today - 6 AND today
    GROUP BY today
    """
    expected = [
        (day, approx_estimate(daily), approx_estimate(weekly))
        for day, daily, weekly in fetch_sql_rows(exact_sql, data)
    ]
    assert collect_sorted_rows(estimates.approx_active_users(spark, data)) == expected


def test_key_overlap(spark, data):
    distinct_keys_sql = (
        "SELECT DISTINCT record_key FROM {} WHERE record_key IS NOT NULL"
    )
    keys = {
        log.name: set(fetch_sql_rows(distinct_keys_sql.format(log.name), data))
        for log in datasets.KEYED_LOGS
    }
    pairs = sorted((left, right) for left in keys for right in keys if left < right)
    assert collect_sorted_rows(estimates.approx_key_overlap(spark, data)) == [
        (
            left,
            right,
            approx_estimate(len(keys[left])),
            approx_estimate(len(keys[right])),
            approx_estimate(len(keys[left] & keys[right])),
        )
        for left, right in pairs
    ]


def test_amount_quantiles(spark, data):
    amounts_by_day = defaultdict(list)
    for day, amount in fetch_sql_rows(
        f"WITH {TRANSACTIONS} SELECT sent_day, amount FROM valid", data
    ):
        amounts_by_day[day].append(amount)
    result = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data))
    assert [row[:2] for row in result] == [
        (day, len(values)) for day, values in amounts_by_day.items()
    ]
    for day, count, *quantiles in result:
        for probability, quantile in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            assert quantile in amounts_by_day[day]
            assert (
                sum(amount <= quantile for amount in amounts_by_day[day])
                >= (probability - 0.002) * count - 1
            )
            assert (
                sum(amount < quantile for amount in amounts_by_day[day])
                <= (probability + 0.002) * count + 1
            )


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark, tmp_path):
    count = 25 * estimates.QUANTILE_WIDTH
    data_dir = write_data_dir(
        tmp_path,
        {datasets.TRANSACTIONS: [(seq, "a", payment(seq)) for seq in range(count)]},
    )
    ((_, transaction_count, *quantiles),) = collect_sorted_rows(
        estimates.approx_amount_quantiles(spark, data_dir)
    )
    assert transaction_count == count
    assert quantiles == pytest.approx(
        [probability * count for probability in estimates.QUANTILES.values()],
        abs=0.002 * count,
    )


def test_quantiles_preserve_64_bit_precision(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, {datasets.TRANSACTIONS: [(1, "a", payment(2**60 + 1))]}
    )
    assert collect_sorted_rows(
        estimates.approx_amount_quantiles(spark, data_dir).select("p99")
    ) == [(2**60 + 1,)]


def test_frequent_words(spark, data):
    exact_counts = dict(fetch_sql_rows(WORD_COUNT, data))
    total = sum(exact_counts.values())
    reported = collect_sorted_rows(approx_frequent_words_stream(spark, data))
    assert {word for word, count in exact_counts.items() if count >= total / 1000} <= {
        word for word, _, _ in reported
    }
    for word, estimate, total_tokens in reported:
        assert (
            total_tokens == total
            and exact_counts[word] >= total / 2000
            and abs(estimate - exact_counts[word]) <= total / 2000
        )


def test_stored_daily_sketches_merge_over_date_range(spark, tmp_path):
    lines = [
        (day, None, text, at(days=day))
        for day, text in enumerate(["a b", "b c", "d e f"])
    ]
    data_dir = write_data_dir(tmp_path / "data", {datasets.LINES: lines})
    output_dir = str(tmp_path / "sketches")
    estimates.approx_distinct_words(spark, data_dir, output_dir)
    sketches_df = read_table(spark, output_dir).filter("sent_day < '2024-03-03'")
    assert collect_sorted_rows(
        sketches_df.selectExpr("count(*)", "hll_sketch_estimate(hll_union_agg(sketch))")
    ) == [(2, 3)]
