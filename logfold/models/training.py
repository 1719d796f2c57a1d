"""Shared helpers for model jobs: model persistence and classifier training on datasets of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logfold.session import shuffle_partitions
from logfold.sources.folders import StagedWrite
from logfold.sources.outputs import commit_version

Fitted = TypeVar("Fitted", bound=Model)


def save_and_reload(spark: SparkSession, model: Fitted, path: str) -> Fitted:
    """Save a model as the next version at `path`, and load it as a later scoring job would."""
    return type(model).load(commit_version(StagedWrite(spark, path, model.save), path))


def order_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by a unique key, so that a seeded estimator does not depend on the storage layout."""
    return df.repartition(
        shuffle_partitions(df.sparkSession), F.xxhash64(key)
    ).sortWithinPartitions(key)


def indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse vector with ones at the ascending `indices`. Parsing JSON is the only way to avoid a UDF."""
    fields = {"type": F.lit(0), "size": F.lit(size), "indices": indices}
    fields["values"] = F.array_repeat(F.lit(1.0), F.size(indices))
    vector_struct = F.struct(
        F.struct(*(field.alias(name) for name, field in fields.items())).alias("vector")
    )
    return F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_classifier(
    examples: DataFrame, features: Sequence[str], classes: int
) -> LogisticRegressionModel:
    """Fit a logistic regression on rows with a zero-based `label` and a `weight`.

    Each class gets one pseudo-observation, so that none has zero probability even with very few examples.
    """
    columns = [F.col(name).cast("double") for name in ("label", "weight", *features)]
    prior = examples.sparkSession.range(classes, numPartitions=1).select(
        "id", F.lit(1), *(F.lit(0) for _ in features)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
    )
    return estimator.fit(
        _assemble_features(examples.select(*columns).union(prior), features)
    )


def with_probabilities(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `chances`, an array of class probabilities."""
    scored = model.transform(_assemble_features(df, features))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability")).alias("chances")
    )
