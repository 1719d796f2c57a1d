"""Test that the models beat their baselines on held-out data, avoid data leakage and handle minimal input."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from logfold.functions.instants import timestamp_literal
from logfold.models.lapse import build_buyer_features, buyer_lapse_model
from logfold.models.next_color import next_color_model, build_vote_examples
from logfold.models.recommendations import index_catalogue, product_recommendations
from logfold.models.segments import account_segments
from logfold.models.themes import line_topics
from logfold.plans import records_sql
from logfold.plans.records import COLORS
from logfold.sources.datasets import LINES, PURCHASES, TRANSACTIONS, VOTES
from logfold.sources.outputs import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    START,
    assert_matches_sql,
    at,
    create_dataframe,
    payment,
    collect_sorted_rows,
    fetch_sql_rows,
    write_data_dir,
)

CUTOFF = datetime(2024, 3, 18, tzinfo=UTC)


@pytest.fixture
def large_data(data_root):
    return str(data_root / "sf0.1")


def report(spark, output_dir):
    return read_table(spark, f"{output_dir}/report").first()


def split_baskets_at_cutoff(data_dir):
    """Return the products each buyer purchased before the cutoff, and those purchased at or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for buyer, product, sent_at in fetch_sql_rows(
        f"WITH {records_sql.PURCHASES} SELECT * EXCLUDE seq FROM purchases", data_dir
    ):
        (before if sent_at < CUTOFF else after)[buyer].add(product)
    return before, after


def test_segments_are_compact_and_consistent(spark, stored_data):
    result_df = account_segments(spark, stored_data)
    features_sql = f"""
    WITH {records_sql.TRANSACTIONS}
    SELECT account, ln(count(*)) AS activity, avg(ln(1 + abs(amount))) AS magnitude,
           avg(CAST(amount < 0 AS INT)) AS debit_share
    FROM valid GROUP BY account HAVING count(*) >= 5
    """
    assert_matches_sql(result_df.drop("segment"), features_sql, stored_data)
    matrix = np.array([row[1:] for row in collect_sorted_rows(result_df)])
    points = (matrix[:, :3] - matrix[:, :3].mean(axis=0)) / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_next_color_beats_class_prior_baseline(spark, large_data, tmp_path):
    predictions = collect_sorted_rows(
        next_color_model(spark, large_data, str(tmp_path))
    )
    last_vote_sql = "SELECT user_key, arg_max(color, seq) FROM votes GROUP BY user_key HAVING count(*) > 1"
    assert [row[:2] for row in predictions] == fetch_sql_rows(
        f"WITH {records_sql.VOTES} {last_vote_sql}", large_data
    )
    assert all(
        min(row[2:]) > 0 and math.isclose(sum(row[2:]), 1) for row in predictions
    )

    train_counts = Counter(
        color
        for (color,) in fetch_sql_rows(
            f"WITH {records_sql.VOTES} SELECT color FROM votes", large_data
        )
    )
    train_counts -= Counter(actual for _, actual, *_ in predictions)
    log_loss = np.mean(
        [
            -math.log(probabilities[COLORS.index(actual)])
            for _, actual, *probabilities in predictions
        ]
    )
    baseline_loss = np.mean(
        [
            -math.log(train_counts[actual] / train_counts.total())
            for _, actual, *_ in predictions
        ]
    )
    assert log_loss <= 0.95 * baseline_loss
    assert tuple(report(spark, tmp_path)) == pytest.approx(
        (len(predictions), log_loss, baseline_loss)
    )


def test_high_volume_voter_does_not_dominate_model(spark, tmp_path):
    user_votes = [f"user{user_id},{COLORS[user_id % 3]}" for user_id in range(150)] * 4
    bot_votes = [f"robot,{color}" for color in COLORS] * 3000
    data_dir = write_data_dir(
        tmp_path,
        {VOTES: [(seq, None, vote) for seq, vote in enumerate(user_votes + bot_votes)]},
    )
    predictions = collect_sorted_rows(
        next_color_model(spark, data_dir).filter("user_key <> 'robot'")
    )
    assert (
        min(
            probabilities[COLORS.index(actual)]
            for _, actual, *probabilities in predictions
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("settings", "halvings"), [({}, 0), ({"full_weight_votes": 32}, 3)]
)
def test_votes_are_downweighted_only_when_configured(spark, settings, halvings):
    votes_df = spark.range(200).selectExpr(
        "id AS seq", "'robot' AS user_key", "'red' AS color"
    )
    assert (
        build_vote_examples(votes_df, COLORS, **settings)
        .selectExpr("max(halvings)")
        .first()[0]
        == halvings
    )


def test_held_out_colors_do_not_leak_into_predictions(spark, tmp_path):
    def predict_probabilities(last_color):
        votes = [
            "a,red",
            "b,blue",
            "a,red",
            "c,green",
            "b,red",
            f"a,{last_color}",
            f"b,{last_color}",
        ]
        data_dir = write_data_dir(
            tmp_path / last_color,
            {VOTES: [(seq, None, vote) for seq, vote in enumerate(votes)]},
        )
        return np.array(
            [row[2:] for row in collect_sorted_rows(next_color_model(spark, data_dir))]
        )

    assert predict_probabilities("red") == pytest.approx(predict_probabilities("green"))


def test_lapse_risk_ranks_lapsed_buyers_higher(spark, large_data, tmp_path):
    result_df = buyer_lapse_model(spark, large_data, str(tmp_path))
    outcomes_sql = f"""
    WITH {records_sql.PURCHASES}
    SELECT record_key, count(*) FILTER (sent < '2024-03-18') AS purchases,
           count(*) FILTER (sent >= '2024-03-18' AND sent < '2024-04-01') = 0 AS lapsed
    FROM purchases GROUP BY record_key HAVING min(sent) < '2024-03-18'
    """
    assert_matches_sql(result_df.drop("risk"), outcomes_sql, large_data)
    rows = collect_sorted_rows(result_df)
    lapsed_scores, retained_scores = (
        np.array([row[3] for row in rows if row[2] == outcome])
        for outcome in (True, False)
    )
    auc = (np.sign(lapsed_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc >= 0.68 and report(spark, tmp_path).area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_active_days_cover_full_history_before_cutoff(spark):
    purchases_df = create_dataframe(
        spark,
        [
            (seq, "a", "tea", at(days=-days))
            for seq, days in enumerate([400, 100, 100, 1, -1])
        ],
    )
    (buyer,) = build_buyer_features(
        purchases_df, timestamp_literal(START.isoformat()), timedelta(days=14)
    ).collect()
    assert (buyer.purchases, buyer.active_days, buyer.lapsed) == (
        4,
        pytest.approx(math.log1p(3)),
        False,
    )


def test_large_catalogue_assigns_unique_index_per_product(spark):
    catalogue_df = index_catalogue(
        spark.range(140_000).selectExpr("'p' || id % 70000 AS product")
    )
    assert tuple(
        catalogue_df.selectExpr("count(DISTINCT dimension)", "max(dimension)").first()
    ) == (70_000, 69_999)


def test_recommendations_beat_popularity_baseline(spark, large_data, tmp_path):
    recommended = defaultdict(set)
    for buyer, _, product in collect_sorted_rows(
        product_recommendations(spark, large_data, str(tmp_path))
    ):
        recommended[buyer].add(product)
    before, after = split_baskets_at_cutoff(large_data)
    assert all(
        len(recommended[buyer] - purchased) == 10 for buyer, purchased in before.items()
    )

    buyer_counts = Counter(
        product for purchased in before.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    returning_buyers = before.keys() & after.keys()
    baseline = {
        b: [p for p in best_sellers[: 10 + len(before[b])] if p not in before[b]][:10]
        for b in returning_buyers
    }
    hit_rates = [
        np.mean([not after[b].isdisjoint(top_products[b]) for b in returning_buyers])
        for top_products in (recommended, baseline)
    ]
    assert hit_rates[0] >= 1.2 * hit_rates[1]
    assert tuple(report(spark, tmp_path)) == pytest.approx(
        (len(returning_buyers), *hit_rates)
    )


@pytest.mark.usefixtures("split_early")
def test_recommends_remaining_products_when_few_are_unpurchased(spark, awkward_data):
    result = collect_sorted_rows(product_recommendations(spark, awkward_data))
    before, _ = split_baskets_at_cutoff(awkward_data)
    for buyer, purchased in before.items():
        candidates = set().union(*before.values()) - purchased
        product_ranks = {product: rank for key, rank, product in result if key == buyer}
        assert product_ranks.keys() <= candidates and sorted(
            product_ranks.values()
        ) == list(range(1, min(10, len(candidates)) + 1))


@pytest.mark.parametrize("model", [buyer_lapse_model, product_recommendations])
def test_predictions_ignore_held_out_purchases_and_row_order(
    spark, awkward_data, tmp_path, model
):
    train_rows = [
        row
        for row in reversed(generate_edge_case_tables(seed=1)[PURCHASES])
        if row[3] < CUTOFF
    ]
    train_dir = write_data_dir(tmp_path, {PURCHASES: train_rows})
    with_holdout, without_holdout = (
        collect_sorted_rows(model(spark, data_dir).drop("lapsed"))
        for data_dir in (awkward_data, train_dir)
    )
    assert with_holdout == [pytest.approx(row) for row in without_holdout]


def test_lines_with_same_vocabulary_share_topic(spark, tmp_path):
    rng = np.random.default_rng(0)
    vocabularies = [
        ["oak", "elm", "ash", "fir", "yew"],
        ["cod", "eel", "ray", "gar", "koi"],
    ]
    lines = [
        (seq, None, " ".join(["the", *rng.choice(vocabularies[seq % 2], 4)]))
        for seq in range(200)
    ]
    lines += [(200, None, None), (201, None, "the"), (202, None, "the unheard-of")]
    data_dir = write_data_dir(tmp_path, {LINES: lines})
    *labelled, no_text, only_common, only_rare = collect_sorted_rows(
        line_topics(spark, data_dir, themes=2)
    )
    assert all(
        set(keywords.split()) == set(vocabularies[seq % 2])
        for seq, _, keywords in labelled
    )
    assert no_text == (200, None, None) and None not in only_common + only_rare


def test_every_non_blank_stored_line_is_assigned_a_topic(spark, stored_data):
    labels_df = line_topics(spark, stored_data).selectExpr(
        "seq", "topic IS NOT NULL AND keywords <> '' AS labelled"
    )
    expected_sql = "SELECT seq, coalesce(trim(record_value, ' ') <> '', false) AS labelled FROM text_lines"
    assert_matches_sql(labels_df, expected_sql, stored_data)


@pytest.mark.parametrize(
    ("model", "rows"),
    [
        (account_segments, 1),
        (next_color_model, 1),
        (buyer_lapse_model, 1),
        (product_recommendations, 0),
        (line_topics, 1),
    ],
)
def test_models_handle_empty_and_single_user_input(
    spark, empty_data, tmp_path, model, rows
):
    single_user_tables = {
        TRANSACTIONS: [(seq, "a", payment(-(2**63))) for seq in range(5)],
        VOTES: [(1, None, "a,red"), (2, None, "a,blue")],
        PURCHASES: [(1, "a", "tea")],
        LINES: [(1, None, "one line")],
    }
    assert (
        len(
            collect_sorted_rows(
                model(spark, write_data_dir(tmp_path, single_user_tables))
            )
        )
        == rows
    )
    assert collect_sorted_rows(model(spark, empty_data)) == []
