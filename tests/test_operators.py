"""Compare the operators with brute-force results on skewed inputs where one key holds at least a third of the rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logfold.operators.frequent import SUMMARY_SCHEMA, merge_summary
from logfold.operators.graph import connected_components
from logfold.operators.joins import asof_join, lookup_join, next_join
from logfold.operators.ordered import (
    running_max,
    last_non_null,
    with_running_aggregates,
    total,
)
from logfold.operators.ranking import lower_medians, top_n_per_key
from logfold.operators.skew import find_hot_key_ranges, find_hot_keys
from logfold.session import materialize, session_settings
from logfold.sources.folders import read_folders
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "seq BIGINT, key STRING, value BIGINT"


def generate_skewed_rows(seed, num_rows=300):
    rng = random.Random(seed)
    keys = ["hot"] * 20 + ["warm"] * 5 + [None] * 5 + list("abcdefghijklmnopqrst")
    return [
        (seq, rng.choice(keys), rng.choice([None, *range(-3, 6)]))
        for seq in rng.sample(range(2 * num_rows), num_rows)
    ]


@pytest.fixture(params=["whole", "split"])
def either_path(request):
    if request.param == "split":
        request.getfixturevalue("split_early")


@pytest.fixture
def million_rows(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(1_000_000).select(
        (F.col("id") * F.col("id")).alias("seq"), key.alias("key")
    )


def test_hot_key_is_split_into_balanced_ordered_ranges(million_rows):
    bucketed_df = find_hot_key_ranges(million_rows, ["key"], ["seq"]).with_piece(
        million_rows, "piece"
    )
    ranges = collect_sorted_rows(
        bucketed_df.filter("key = 'hot'")
        .groupBy("piece")
        .agg(F.min("seq"), F.max("seq"), F.count("*"))
    )
    assert max(count for *_, count in ranges) < 1_000_000 / 16
    assert all(
        previous[2] < current[1]
        for previous, current in zip(ranges, ranges[1:], strict=False)
    )
    assert bucketed_df.filter("key <> 'hot' AND piece <> 0").isEmpty()


def test_timestamp_ties_are_split_by_next_sort_column(million_rows):
    tied_df = million_rows.withColumn(
        "moment", F.timestamp_micros(F.lit(1_700_000_000_000_123))
    )
    bucketed_df = find_hot_key_ranges(tied_df, [], ["moment", "seq"]).with_piece(
        tied_df, "piece"
    )
    assert (
        bucketed_df.groupBy("piece").count().agg(F.max("count")).first()[0]
        < 1_000_000 / 16
    )


def test_hot_key_is_salted_evenly(million_rows):
    hot_keys = find_hot_keys(million_rows, ["key"], ["seq"])
    assert len(hot_keys.pieces) == 1
    assert (
        million_rows.groupBy("key", hot_keys.salt(["seq"]))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_000_000 / 16
    )


@pytest.mark.usefixtures("split_early")
def test_range_boundary_count_is_bounded_on_large_input(million_rows):
    assert 24 <= len(find_hot_key_ranges(million_rows, [], ["seq"]).cuts) <= 40


def test_small_or_uniform_inputs_have_no_hot_keys(spark, million_rows):
    assert (
        find_hot_key_ranges(
            create_dataframe(spark, generate_skewed_rows(0), SCHEMA), ["key"], ["seq"]
        )
        is None
    )
    assert find_hot_keys(million_rows.filter("key <> 'hot'"), ["key"], ["seq"]) is None


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_continue_from_initial_state(spark, inclusive):
    rows = generate_skewed_rows(1)
    initial_values = {"hot": 4, "a": 100, "unseen": 1}
    history = defaultdict(list, {key: [value] for key, value in initial_values.items()})
    expected = []
    for seq, key, value in sorted(rows):
        updated_values = history[key] + ([] if value is None else [value])
        values = updated_values if inclusive else history[key]
        expected.append(
            (
                seq,
                key,
                value,
                *((sum(values), max(values), values[-1]) if values else (None,) * 3),
            )
        )
        history[key] = updated_values

    aggregates = {
        "sum": total(F.col("value")),
        "max": running_max(F.col("value")),
        "last": last_non_null(F.col("value")),
    }
    initial_rows = [(key, value, value, value) for key, value in initial_values.items()]
    initial_df = create_dataframe(
        spark, initial_rows, "key STRING, sum BIGINT, max BIGINT, last BIGINT"
    )
    result_df = with_running_aggregates(
        create_dataframe(spark, rows, SCHEMA),
        ["key"],
        ["seq"],
        aggregates,
        opening=initial_df,
        inclusive=inclusive,
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize(("join", "direction"), [(asof_join, 1), (next_join, -1)])
def test_temporal_joins_match_nearest_change_including_tombstones(
    spark, join, direction
):
    events = generate_skewed_rows(2)
    changes = generate_skewed_rows(3)

    def find_nearest_change(seq, key):
        key_changes = [
            (change_seq, value)
            for change_seq, change_key, value in changes
            if key and change_key == key
        ]
        candidates = [
            (change_seq, value)
            for change_seq, value in key_changes
            if direction * (seq - change_seq) >= 0
        ]
        return min(
            candidates, key=lambda change: abs(change[0] - seq), default=(None, None)
        )

    joined_df = join(
        create_dataframe(spark, events, SCHEMA),
        create_dataframe(spark, changes, SCHEMA),
        ["key"],
        "change",
    )
    assert collect_sorted_rows(
        joined_df.select("seq", "change.*").toDF("a", "b", "c")
    ) == [(seq, *find_nearest_change(seq, key)) for seq, key, _ in sorted(events)]


@pytest.mark.parametrize(
    ("join", "inclusive", "found"),
    [
        (asof_join, True, 4),
        (asof_join, False, 9),
        (next_join, True, 2),
        (next_join, False, 1),
    ],
)
def test_temporal_joins_break_ties(spark, join, inclusive, found):
    changes_df = create_dataframe(
        spark, [(9, "a", 10), (2, "a", 20), (4, "a", 20), (1, "a", 30)], SCHEMA
    )
    event_df = create_dataframe(spark, [(3, "a", 20)], SCHEMA)
    joined_df = join(
        event_df,
        changes_df,
        ["key"],
        "change",
        ["value"],
        ties=["seq"],
        inclusive=inclusive,
    )
    assert collect_sorted_rows(joined_df.select("change.seq")) == [(found,)]


@pytest.mark.usefixtures("split_early")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    events_df = create_dataframe(spark, generate_skewed_rows(4), SCHEMA)
    lookup_df = create_dataframe(
        spark, [("hot", 1), ("a", 2), ("unseen", 3), (None, 4)], "key STRING, label INT"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            lookup_join(events_df, lookup_df, ["key"], how)
        ) == collect_sorted_rows(events_df.join(lookup_df, "key", how))


def test_lookup_join_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(
            create_dataframe(spark, [], SCHEMA),
            create_dataframe(spark, [], "key STRING"),
            ["key"],
            "full",
        )


@pytest.mark.parametrize("group_limit", ["1000", "-1"])
def test_top_rows_per_key(spark, group_limit):
    rows = [row for row in generate_skewed_rows(5) if row[1]]
    expected = [
        (key, rank, seq)
        for key in sorted({key for _, key, _ in rows})
        for rank, seq in enumerate(
            sorted(seq for seq, row_key, _ in rows if row_key == key)[:3], start=1
        )
    ]
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        top_df = top_n_per_key(
            create_dataframe(spark, rows, SCHEMA), ["key"], [F.asc("seq")], 3
        )
        assert collect_sorted_rows(top_df.select("key", "place", "seq")) == expected


@pytest.mark.usefixtures("either_path")
def test_lower_median_per_key(spark):
    rows = [(seq, key, seq % 40) for seq, key, _ in generate_skewed_rows(6) if key]
    values_by_key = {
        key: sorted(value for _, row_key, value in rows if row_key == key)
        for _, key, _ in rows
    }
    histogram_df = create_dataframe(spark, rows, SCHEMA).groupBy("key", "value").count()
    expected = sorted(
        (key, sorted_values[(len(sorted_values) - 1) // 2])
        for key, sorted_values in values_by_key.items()
    )
    assert (
        collect_sorted_rows(lower_medians(histogram_df, ["key"], "value", "median"))
        == expected
    )


@pytest.mark.usefixtures("split_early")
def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(7).sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                create_dataframe(spark, edges, "node INT, neighbour INT")
            )
        )
        == expected
    )


def test_frequency_summary_respects_capacity_and_error_bound(spark):
    rng, capacity = random.Random(8), 5
    batches = [
        Counter("uvwxyz"),
        *(
            Counter(str(int(rng.paretovariate(0.7))) for _ in range(300))
            for _ in range(3)
        ),
    ]
    summary_df = read_folders(spark, [], SUMMARY_SCHEMA)
    for counts in batches:
        counts_df = create_dataframe(
            spark, [*counts.items()], "item STRING, count BIGINT"
        )
        summary_df = materialize(merge_summary(summary_df, counts_df, capacity))
    exact_counts, (counters, total_count, max_error) = (
        sum(batches, Counter()),
        summary_df.first(),
    )
    assert (
        len(counters) <= capacity
        and total_count == exact_counts.total()
        and 0 < max_error <= total_count / (capacity + 1)
    )
    assert all(
        0 <= count - dict(counters).get(item, 0) <= max_error
        for item, count in exact_counts.items()
    )
