"""Buyer churn prediction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.instants import (
    timestamp_literal,
    duration_to_micros,
    micros_between,
)
from logfold.models.training import fit_classifier, save_and_reload, with_probabilities
from logfold.plans.records import valid_purchases
from logfold.session import materialize, scratch_dir
from logfold.sources.datasets import PURCHASES
from logfold.sources.outputs import publish

FEATURES = ("volume", "recent_volume", "active_days", "days_silent")


def build_buyer_features(
    purchases: DataFrame, cutoff: Column, horizon: timedelta
) -> DataFrame:
    """Build log-scaled features as of `cutoff` for each existing buyer, labelled by whether they `lapsed` after it."""
    age_micros = micros_between(F.col("sent_at"), cutoff)
    days_ago = age_micros / duration_to_micros(timedelta(days=1))
    is_before_cutoff = age_micros > 0
    day = F.when(is_before_cutoff, F.floor(days_ago)).alias("day")
    daily_stats = purchases.groupBy("record_key", day).agg(
        F.count_if(is_before_cutoff).alias("past"),
        F.count_if(
            is_before_cutoff & (age_micros <= duration_to_micros(horizon) // 2)
        ).alias("recent"),
        F.count_if(
            ~is_before_cutoff & (-age_micros < duration_to_micros(horizon))
        ).alias("following"),
        F.min(F.when(is_before_cutoff, days_ago)).alias("days_ago"),
    )
    buyers = daily_stats.groupBy("record_key").agg(
        F.sum("past").alias("purchases"),
        (F.sum("following") == 0).alias("lapsed"),
        F.log1p(F.sum("past")).alias("volume"),
        F.log1p(F.sum("recent")).alias("recent_volume"),
        F.log1p(F.count("day")).alias("active_days"),
        F.log1p(F.min("days_ago")).alias("days_silent"),
    )
    return buyers.filter(F.col("purchases") > 0).withColumn(
        "label", F.col("lapsed").cast("double")
    )


def buyer_lapse_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-03-18T00:00:00Z",
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Train a model to predict which buyers will make no purchase within `horizon` after `cutoff`.

    Returns one row per `record_key` with `purchases` before the cutoff, including whether the buyer `lapsed` and
    the predicted `risk` from 0 to 1. Training uses a cutoff one horizon earlier, whose labels are known by
    `cutoff`, so later purchases cannot leak into the predictions. The model is saved as `model`, and its area
    under the ROC curve is written to the `report` table.
    """
    output_dir = output_dir or scratch_dir(spark, "lapse")
    purchases = valid_purchases(PURCHASES.read(spark, data_dir))
    training_cutoff = F.timestamp_micros(
        F.unix_micros(timestamp_literal(cutoff)) - duration_to_micros(horizon)
    )
    examples = build_buyer_features(
        purchases.filter(F.col("sent_at") < timestamp_literal(cutoff)),
        training_cutoff,
        horizon,
    )
    training = materialize(
        examples.select("label", F.lit(1).alias("weight"), *FEATURES)
    )
    model = save_and_reload(
        spark, fit_classifier(training, FEATURES, classes=2), f"{output_dir}/model"
    )

    buyers = with_probabilities(
        model,
        build_buyer_features(purchases, timestamp_literal(cutoff), horizon),
        FEATURES,
    )
    scored = materialize(
        buyers.select(
            "record_key",
            "purchases",
            "lapsed",
            F.col("chances")[1].alias("risk"),
            "label",
        )
    )
    auc = (
        None
        if scored.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored)
    )
    metrics = scored.agg(
        F.count("*").alias("buyers"), F.avg("label").alias("lapse_rate")
    )
    publish(
        metrics.withColumn("area_under_roc", F.lit(auc).cast("double")),
        f"{output_dir}/report",
    )
    return scored.drop("label")
