"""Topic modelling for the line log."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.text import words
from logfold.models.training import order_deterministically, save_and_reload
from logfold.operators.combine import union_all
from logfold.operators.ranking import top_n_per_key
from logfold.session import cached, materialize, scratch_dir
from logfold.sources.datasets import LINES
from logfold.sources.outputs import publish

KEYWORDS_PER_TOPIC = 5

# Added to every IDF weight, so that a line whose words all occur in every line still has a non-zero vector.
_MIN_WEIGHT = 0.01


def fit_topic_model(
    lines: DataFrame, themes: int, dimensions: int, seed: int
) -> PipelineModel:
    """Fit spherical k-means on hashed TF-IDF vectors of `words`. Every line must have at least one word."""
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=dimensions)
    idf_weights = (
        IDF(inputCol="counts", outputCol="features")
        .fit(hashing_tf.transform(lines))
        .idf
    )
    idf_scaler = ElementwiseProduct(
        inputCol="counts", outputCol="features", scalingVec=idf_weights + _MIN_WEIGHT
    )
    kmeans = KMeans(
        k=themes,
        seed=seed,
        initMode="random",
        distanceMeasure="cosine",
        predictionCol="topic",
    )
    return PipelineModel(
        [
            hashing_tf,
            idf_scaler,
            kmeans.fit(idf_scaler.transform(hashing_tf.transform(lines))),
        ]
    )


def extract_topic_keywords(predictions: DataFrame) -> DataFrame:
    """Return each `topic` with its space-separated `keywords`, the words most overrepresented relative to the corpus."""
    word_counts = materialize(
        predictions.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    topic_sizes = word_counts.groupBy("topic").agg(F.sum("count").alias("size"))
    overall_rate = (
        F.sum("count").over(Window.partitionBy("word"))
        / word_counts.select(F.sum("count")).scalar()
    )
    score = F.col("count") * F.log(
        F.col("count") / F.col("size") / F.col("overall_rate")
    )
    word_stats = word_counts.withColumn("overall_rate", overall_rate).join(
        F.broadcast(topic_sizes), "topic"
    )
    top_words = top_n_per_key(
        word_stats, ["topic"], [score.desc(), F.asc("word")], KEYWORDS_PER_TOPIC
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("keywords")
    )


def line_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    themes: int = 8,
    dimensions: int = 2**17,
    seed: int = 0,
) -> DataFrame:
    """Fit a topic model on the full vocabulary of the line log and label every line.

    Writes and returns `labels`: each line's `seq`, its `topic` ID and that topic's `keywords`. The last two are null
    only for lines with no words. The `model`, which hashes words into `dimensions` features, is saved alongside.
    """
    output_dir = output_dir or scratch_dir(spark, "themes")
    lines = LINES.read(spark, data_dir).select(
        "seq", words(F.coalesce("record_value", F.lit(""))).alias("words")
    )
    with cached(order_deterministically(lines, "seq")) as ordered:
        non_empty_lines = ordered.filter(F.size("words") > 0)
        empty_lines = ordered.filter(F.size("words") == 0)
        labels = [
            empty_lines.selectExpr(
                "seq", "CAST(NULL AS INT) AS topic", "CAST(NULL AS STRING) AS keywords"
            )
        ]
        if not non_empty_lines.isEmpty():
            model = save_and_reload(
                spark,
                fit_topic_model(non_empty_lines, themes, dimensions, seed),
                f"{output_dir}/model",
            )
            predictions = model.transform(non_empty_lines)
            labels.append(
                predictions.select("seq", "topic").join(
                    F.broadcast(extract_topic_keywords(predictions)), "topic"
                )
            )
        return publish(union_all(labels), f"{output_dir}/labels")
