"""Predict the color that a user will vote for next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.models.training import fit_classifier, save_and_reload, with_probabilities
from logfold.operators.changelog import latest_by_key
from logfold.operators.ordered import last_non_null, with_running_aggregates, total
from logfold.plans.records import COLORS, valid_votes
from logfold.session import materialize, scratch_dir
from logfold.sources.datasets import VOTES
from logfold.sources.outputs import publish


def feature_names(colors: Sequence[str]) -> list[str]:
    """Return two feature names per color: whether it was the user's last vote, and its share of their earlier votes."""
    return [
        f"{prefix}_{index}"
        for index in range(len(colors))
        for prefix in ("was_last", "share")
    ]


def build_vote_examples(
    votes: DataFrame, colors: Sequence[str], full_weight_votes: int | None = None
) -> DataFrame:
    """Build one example per valid vote, with its color index as `label` and features from the user's earlier votes.

    Shares are smoothed and rounded to two decimals, which keeps the number of distinct examples small at any scale.
    """
    indexes = range(len(colors))
    labelled = votes.withColumn(
        "label", (F.array_position(F.lit(list(colors)), F.col("color")) - 1).cast("int")
    )
    count_aggs = {
        f"votes_{index}": total((F.col("label") == index).cast("int"))
        for index in indexes
    }
    history = with_running_aggregates(
        labelled,
        ["user_key"],
        ["seq"],
        count_aggs | {"last": last_non_null(F.col("label"))},
        inclusive=False,
    )
    smoothed_counts = [F.coalesce(name, F.lit(0)) + 1 for name in count_aggs]
    decay_exponent = (
        F.ceil(F.log2(sum(smoothed_counts) / full_weight_votes))
        if full_weight_votes
        else F.lit(0)
    )
    return history.select(
        "user_key",
        "seq",
        "label",
        F.col("last").isNotNull().alias("has_history"),
        F.greatest(decay_exponent, F.lit(0)).alias("halvings"),
        *(
            F.col("last").eqNullSafe(index).cast("double").alias(f"was_last_{index}")
            for index in indexes
        ),
        *(
            F.round(smoothed_counts[index] / sum(smoothed_counts), 2).alias(
                f"share_{index}"
            )
            for index in indexes
        ),
    )


def _compute_log_losses(
    scored: DataFrame, training: DataFrame, n_classes: int
) -> DataFrame:
    """Compute the mean log loss on the scored votes for the model and for a baseline of training class priors."""
    label = F.col("label")
    priors = (
        F.sum(F.when(label == index, F.col("votes"))) / F.sum("votes")
        for index in range(n_classes)
    )
    return scored.withColumn(
        "baseline", training.select(F.array(*priors)).scalar()
    ).agg(
        F.count("*").alias("held_out_votes"),
        F.avg(-F.log(F.col("chances")[label])).alias("log_loss"),
        F.avg(F.coalesce(-F.log(F.col("baseline")[label]), F.lit(float("inf")))).alias(
            "baseline_log_loss"
        ),
    )


def next_color_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    colors: Sequence[str] = COLORS,
    full_weight_votes: int | None = None,
) -> DataFrame:
    """Train a model to predict a user's next color from their voting history.

    The last vote of every repeat voter is held out. Returns each such `user_key` with its `actual` color and
    the probability of each color (`p_red`, etc.). A multinomial regression is trained on all other votes and
    saved as `model`. The `report` table compares its held-out log loss with a baseline that always predicts
    the training class priors.

    Votes are weighted equally by default. To keep a very active voter from dominating the model, set
    `full_weight_votes`: beyond that many, each doubling of a user's history halves the weight of their next vote.
    """
    output_dir = output_dir or scratch_dir(spark, "next_color")
    features = feature_names(colors)
    votes = valid_votes(VOTES.read(spark, data_dir), colors)
    examples = materialize(build_vote_examples(votes, colors, full_weight_votes))
    held_out = materialize(latest_by_key(examples, ["user_key"]).filter("has_history"))

    # Subtract the held-out votes from the example counts to avoid an anti join.
    signed_counts = examples.withColumn("votes", F.lit(1)).unionByName(
        held_out.withColumn("votes", F.lit(-1))
    )
    vote_counts = signed_counts.groupBy("label", "halvings", *features).agg(
        F.sum("votes").alias("votes")
    )
    weighted = vote_counts.filter(F.col("votes") > 0).withColumn(
        "weight", F.col("votes") / F.pow(2, "halvings")
    )
    training = materialize(weighted)
    model = save_and_reload(
        spark, fit_classifier(training, features, len(colors)), f"{output_dir}/model"
    )

    scored = with_probabilities(model, held_out, features)
    publish(_compute_log_losses(scored, training, len(colors)), f"{output_dir}/report")
    probabilities = (
        F.col("chances")[index].alias(f"p_{color}")
        for index, color in enumerate(colors)
    )
    return scored.select(
        "user_key", F.lit(list(colors))[F.col("label")].alias("actual"), *probabilities
    )
