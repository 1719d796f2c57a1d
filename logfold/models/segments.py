"""Account segmentation by transaction behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.models.training import save_and_reload
from logfold.plans.records import valid_transactions
from logfold.session import materialize, scratch_dir
from logfold.sources.datasets import TRANSACTIONS

FEATURES = ("activity", "magnitude", "debit_share")


def build_account_features(transactions: DataFrame, min_transactions: int) -> DataFrame:
    """Compute the log transaction count, mean log absolute amount and debit share of each active account."""
    amount = F.col("amount").cast("double")
    account_stats = transactions.groupBy("account").agg(
        F.count("*").alias("count"),
        F.avg(F.log1p(F.abs(amount))).alias("magnitude"),
        F.avg((amount < 0).cast("double")).alias("debit_share"),
    )
    active_accounts = account_stats.filter(F.col("count") >= min_transactions)
    return active_accounts.withColumn("activity", F.log("count")).select(
        "account", *FEATURES
    )


def account_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 4,
    min_transactions: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment accounts by behaviour using k-means on standardized features.

    Returns each `account` with at least `min_transactions` valid transactions, with its `activity` (log count),
    `magnitude` (mean log absolute amount), `debit_share` and zero-based `segment`. The scaler and cluster
    centres are saved together as `model`.
    """
    output_dir = output_dir or scratch_dir(spark, "segments")
    accounts = materialize(
        build_account_features(
            valid_transactions(TRANSACTIONS.read(spark, data_dir)), min_transactions
        )
    )
    if accounts.isEmpty():
        return accounts.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct accounts than segments.
        KMeans(
            k=segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        ),
    ]
    model = save_and_reload(
        spark, Pipeline(stages=stages).fit(accounts), f"{output_dir}/model"
    )
    return model.transform(accounts).select(*accounts.columns, "segment")
