"""Product recommendations based on the purchases of similar buyers.

Buyers are clustered by purchase history, and the full catalogue is ranked for each cluster. This avoids
both a buyer-product cross join and generating product pairs within a basket.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.instants import timestamp_literal
from logfold.models.training import (
    order_deterministically,
    indicator_vector,
    save_and_reload,
)
from logfold.operators.combine import union_all
from logfold.operators.joins import lookup_join
from logfold.operators.ordered import row_count, with_running_aggregates
from logfold.plans.records import valid_purchases
from logfold.session import cached, materialize, scratch_dir
from logfold.sources.datasets import PURCHASES
from logfold.sources.outputs import publish, publish_all

# Every buyer also belongs to this baseline cluster, which ranks products by overall popularity.
BASELINE_CLUSTER_ID = -1

# Smooths each cluster's ranking towards overall popularity, as if it had this many extra average buyers.
_PRIOR_BUYERS = 50


def index_catalogue(buyer_products: DataFrame) -> DataFrame:
    """Assign each distinct `product` a zero-based feature index, `dimension`."""
    numbered = with_running_aggregates(
        materialize(buyer_products.select("product").distinct()),
        [],
        ["product"],
        {"number": row_count()},
    )
    return numbered.select(
        "product", (F.col("number") - 1).cast("int").alias("dimension")
    )


def cluster_buyers(
    buyer_products: DataFrame,
    catalogue: DataFrame,
    tastes: int,
    seed: int,
    model_dir: str,
) -> DataFrame:
    """Cluster buyers by the cosine similarity of their baskets and return (record_key, taste) rows."""
    indexed = lookup_join(
        buyer_products, catalogue, ["product"], spread_by=["record_key"]
    )
    basket_vector = indicator_vector(
        F.sort_array(F.collect_list("dimension")), catalogue.count()
    ).alias("features")
    with cached(
        order_deterministically(
            indexed.groupBy("record_key").agg(basket_vector), "record_key"
        )
    ) as baskets:
        if baskets.isEmpty():
            return baskets.select("record_key", F.lit(0).alias("taste"))
        kmeans = KMeans(
            k=tastes,
            seed=seed,
            maxIter=15,
            initMode="random",
            distanceMeasure="cosine",
            predictionCol="taste",
        )
        model = save_and_reload(
            buyer_products.sparkSession, kmeans.fit(baskets), model_dir
        )
        return materialize(model.transform(baskets).select("record_key", "taste"))


def rank_products(
    cluster_purchases: DataFrame, tastes: int, num_buyers: int
) -> DataFrame:
    """Compute each product's 1-based `rank` in every cluster from (record_key, taste, product) rows."""
    buyer_counts = cluster_purchases.groupBy("taste", "product").agg(
        F.count("*").alias("fans")
    )
    cluster_ids = F.explode(
        F.sequence(F.lit(BASELINE_CLUSTER_ID), F.lit(tastes - 1))
    ).alias("taste")
    catalogue = buyer_counts.filter(F.col("taste") == BASELINE_CLUSTER_ID).select(
        "product", F.col("fans").alias("overall"), cluster_ids
    )
    score = F.coalesce("fans", F.lit(0)) + F.col("overall") * (
        _PRIOR_BUYERS / max(num_buyers, 1)
    )
    scored = catalogue.join(buyer_counts, ["taste", "product"], "left").select(
        "taste", "product", (-score).alias("order")
    )
    return with_running_aggregates(
        materialize(scored), ["taste"], ["order", "product"], {"rank": row_count()}
    ).drop("order")


def recommend_new_products(
    memberships: DataFrame, cluster_purchases: DataFrame, ranking: DataFrame, size: int
) -> DataFrame:
    """Return the top `size` unpurchased products for each buyer and cluster.

    The rank of the n-th unpurchased product is n plus the number of purchased products with fewer than n
    unpurchased ones ahead of them. This is exact, and linear in the number of purchases for any basket size.
    """
    member_keys = ["record_key", "taste"]
    purchased_ranks = materialize(
        lookup_join(
            cluster_purchases, ranking, ["taste", "product"], spread_by=["record_key"]
        ).drop("product")
    )
    running_counts = with_running_aggregates(
        purchased_ranks, member_keys, ["rank"], {"held_so_far": row_count()}
    )
    unpurchased_ahead = F.col("rank") - F.col("held_so_far")
    ranks = F.array(
        *(
            position + F.count_if(unpurchased_ahead < position)
            for position in range(1, size + 1)
        )
    )
    target_ranks = materialize(
        union_all([memberships, running_counts])
        .groupBy(*member_keys)
        .agg(ranks.alias("ranks"))
    )
    exploded_ranks = target_ranks.select(
        *member_keys, F.posexplode("ranks").alias("index", "rank")
    )
    recommendations = lookup_join(
        exploded_ranks, ranking, ["taste", "rank"], spread_by=["record_key"]
    )
    return recommendations.select(
        *member_keys, (F.col("index") + 1).alias("place"), "product"
    )


def compute_hit_rates(
    recommendations: DataFrame, buyers: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute the share of returning buyers who bought a recommended product, for the model and the baseline."""
    purchased = holdout.distinct()
    returning_buyers = (
        purchased.select("record_key")
        .distinct()
        .join(buyers, "record_key", "left_semi")
    )
    is_baseline = F.col("taste") == BASELINE_CLUSTER_ID
    hits = (
        recommendations.join(purchased, ["record_key", "product"], "left_semi")
        .select("record_key", "taste")
        .distinct()
    )
    counts = hits.agg(
        F.count_if(~is_baseline).alias("hits"),
        F.count_if(is_baseline).alias("baseline_hits"),
    )
    return counts.withColumn(
        "returning_buyers", returning_buyers.select(F.count("*")).scalar()
    ).select(
        "returning_buyers",
        F.try_divide("hits", "returning_buyers").alias("hit_rate"),
        F.try_divide("baseline_hits", "returning_buyers").alias("baseline_hit_rate"),
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-03-18T00:00:00Z",
    size: int = 10,
    tastes: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Recommend `size` new products to each buyer, training on the purchases sent before `cutoff`.

    Writes and returns `recommendations`: the buyer's `record_key`, the 1-based `place` and the `product`. The
    model is saved as `catalogue`, `tastes` (the buyer clusters) and `ranking`. The `report` table compares the
    hit rate on later purchases with a popularity baseline.
    """
    output_dir = output_dir or scratch_dir(spark, "recommendations")
    purchases = valid_purchases(PURCHASES.read(spark, data_dir)).withColumnRenamed(
        "record_value", "product"
    )
    is_training = F.col("sent_at") < timestamp_literal(cutoff)
    buyer_products = materialize(
        purchases.filter(is_training).select("record_key", "product").distinct()
    )

    catalogue = publish(index_catalogue(buyer_products), f"{output_dir}/catalogue")
    buyers = cluster_buyers(
        buyer_products, catalogue, tastes, seed, f"{output_dir}/tastes"
    )
    cluster_ids = F.explode(F.array("taste", F.lit(BASELINE_CLUSTER_ID)))
    memberships = buyers.withColumn("taste", cluster_ids)
    cluster_purchases = lookup_join(
        buyer_products, buyers, ["record_key"], spread_by=["product"]
    ).withColumn("taste", cluster_ids)
    ranking = publish(
        rank_products(cluster_purchases, tastes, buyers.count()),
        f"{output_dir}/ranking",
    )

    recommendations = materialize(
        recommend_new_products(memberships, cluster_purchases, ranking, size)
    )
    tables = {
        "recommendations": recommendations.filter(
            F.col("taste") != BASELINE_CLUSTER_ID
        ).drop("taste"),
        "report": compute_hit_rates(
            recommendations,
            buyers,
            purchases.filter(~is_training).select("record_key", "product"),
        ),
    }
    return publish_all(tables, output_dir)["recommendations"]
