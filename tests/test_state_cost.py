"""What one record costs an application that already holds many keys, and what a batch costs in task results."""

import pytest
from pyspark.sql import functions as F

from logfold.functions.instants import timestamp_literal
from logfold.session import session_settings
from logfold.sources.datasets import LOG_SCHEMA, TRANSACTIONS
from logfold.streaming import activity, balances, colors, enrichment, payments, profiles
from logfold.streaming.counts import read_counts
from logfold.streaming.micro_batch import multiplex_streams
from logfold.streaming.runner import AVAILABLE_NOW, open_log, run_batches
from tests.support import START, at, payment, collect_sorted_rows


def produce_user_records(site, num_users, value_expr, to="in"):
    """Write one record per user. The SQL expression `value_expr` may reference the `user` column."""
    users_df = site.spark.range(num_users).select(
        F.col("id").alias("seq"), F.concat(F.lit("u"), "id").alias("user")
    )
    log_df = users_df.select(
        "seq", "user", F.expr(value_expr), timestamp_literal(START.isoformat())
    )
    log_df.toDF("seq", "record_key", "record_value", "sent_at").write.parquet(
        site[f"{to}/history"]
    )


def test_single_vote_updates_one_state_row_with_a_million_users(
    spark, site, records_read
):
    run_app, queries = (
        site.application(colors.run_favorite_color, "in", "stage", "out"),
        [],
    )
    produce_user_records(site, 1_000_000, "user || ',red'")
    queries += run_app()
    site.deliver([(2_000_000, None, "u500000,blue")])
    assert 0 < records_read(lambda: queries.extend(run_app())) < 100

    def count_updated_state_rows(query):
        return sum(
            op.numRowsUpdated
            for op in query.lastProgress.stateOperators
            if "WithState" in op.operatorName
        )

    assert (
        count_updated_state_rows(queries[3]) == 1
        and count_updated_state_rows(queries[1]) > 100
    )
    assert collect_sorted_rows(read_counts(spark, site["out"], "color")) == [
        ("blue", 1),
        ("red", 999_999),
    ]


def test_enrichment_reads_one_page_per_purchase_with_a_million_profiles(
    site, records_read
):
    run_app = site.application(
        enrichment.run_enricher, "purchases", "profiles", "inner", "left"
    )
    produce_user_records(site, 1_000_000, "'First=' || user", to="profiles")
    run_app()
    site.deliver(
        [(2_000_000 + n, f"u{n}", "Tea") for n in range(7, 1_000_000, 50_000)],
        to="purchases",
    )
    assert 0 < records_read(run_app) < 50_000
    assert site.log("inner").count() == 20


@pytest.mark.parametrize(
    ("entry_point", "folders"),
    [
        (profiles.run_profile_upserts, ["in", "out"]),
        (activity.run_idle_alerts, ["in", "out"]),
        (payments.run_payment_matching, ["in", "in", "out"]),
        (balances.run_top_balances, ["in", "out", "quarantine"]),
    ],
    ids=["profiles", "idle_alerts", "payments", "leaderboard"],
)
def test_single_record_reads_under_five_percent_of_stored_rows(
    site, records_read, entry_point, folders
):
    run_app = site.application(entry_point, *folders)
    produce_user_records(site, 200_000, f"'{payment(5)}'")
    run_app()
    site.deliver(
        [(300_000, "u100000", payment(-9), at(minutes=1))], TRANSACTIONS.schema
    )
    assert 0 < records_read(run_app) < 10_000


def test_rereading_batch_reports_no_state_metrics_and_leaves_no_files(
    spark, site, task_total
):
    result_bytes_per_task = []

    def process_batch(batch):
        (totals_df,) = batch.sides()
        result_bytes = task_total(
            "resultSize", totals_df.write.format("noop").mode("append").save
        )
        result_bytes_per_task.append(result_bytes / totals_df.rdd.getNumPartitions())
        batch.append(totals_df, site["out"])

    produce_user_records(site, 1000, "user")
    counts_df = open_log(spark, site["in"], LOG_SCHEMA).groupBy("record_key").count()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        run_batches(
            multiplex_streams(totals=counts_df),
            process_batch,
            site["checkpoint"],
            AVAILABLE_NOW,
        )
    assert collect_sorted_rows(site.log("out")) == sorted(
        (f"u{n}", 1) for n in range(1000)
    )
    assert 0 < max(result_bytes_per_task) < 4000
    assert not list(site.root.glob("checkpoint/tables/**/*.parquet"))
