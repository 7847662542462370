"""SKU recommendations using cluster-based collaborative filtering.

Buyers are clustered by their purchases, and each is recommended their cluster's most popular SKUs
that they have not bought. Every SKU is eligible, but buyers are never cross-joined with SKUs or with
each other: for a buyer with n purchased SKUs, the cluster's top n + 5 contain five new ones.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.learning.training import SEED, cache_training_set
from tillbook.operators.matching import has_mobile
from tillbook.operators.ranking import ranking_order, top_k_per_group
from tillbook.operators.running import sort_within_groups
from tillbook.operators.skew import lookup
from tillbook.runtime import materialize

NUM_CLUSTERS = 32
# SKUs are hashed into this many buckets, which bounds the feature vector size regardless of purchase history.
SKU_HASH_BUCKETS = 1 << 13
# A cluster's purchase rates are smoothed towards the global rates, with a prior weight of this many buyers.
PRIOR_BUYERS = 10


def _cluster_buyers(purchases: DataFrame) -> DataFrame:
    """Return each buyer's cluster (``taste``) and number of purchased SKUs (``bought``)."""
    buyers = purchases.groupBy("mobile_number").agg(
        F.count("*").alias("bought"),
        F.collect_set(F.pmod(F.hash("sku_id"), F.lit(SKU_HASH_BUCKETS * 8))).alias(
            "slots"
        ),
    )
    hashing_tf = HashingTF(
        inputCol="slots",
        outputCol="features",
        numFeatures=SKU_HASH_BUCKETS,
        binary=True,
    )
    with cache_training_set(
        hashing_tf.transform(buyers).drop("slots"), "mobile_number"
    ) as vectors:
        if purchases.isEmpty():
            clustered = vectors.withColumn("taste", F.lit(0))
        else:
            kmeans = KMeans(
                k=NUM_CLUSTERS,
                predictionCol="taste",
                distanceMeasure="cosine",
                initMode="random",
                maxIter=10,
                seed=SEED,
            )
            clustered = kmeans.fit(vectors).transform(vectors)
        return materialize(clustered.select("mobile_number", "bought", "taste"))


def _rank_skus_by_cluster(purchases: DataFrame, buyer_clusters: DataFrame) -> DataFrame:
    """Return every SKU's smoothed purchase rate (``score``) and ``rank`` within each cluster."""
    buyer_counts = dict(buyer_clusters.groupBy("taste").count().collect())
    cluster_sizes = [buyer_counts.get(cluster, 0) for cluster in range(NUM_CLUSTERS)]
    sku_stats = (
        lookup(purchases, buyer_clusters, "mobile_number", spread_by="sku_id")
        .groupBy("sku_id", "taste")
        .agg(F.count("*").alias("buyers"))
        .groupBy("sku_id")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.map_from_entries(F.collect_list(F.struct("taste", "buyers"))).alias(
                "by_taste"
            ),
        )
    )
    prior = PRIOR_BUYERS * F.col("buyers") / max(sum(cluster_sizes), 1)
    score = (zero_if_null(F.try_element_at("by_taste", "taste")) + prior) / (
        F.col("members") + PRIOR_BUYERS
    )
    scores = sku_stats.select(
        "*", F.posexplode(F.lit(cluster_sizes)).alias("taste", "members")
    ).select("taste", "sku_id", score.alias("score"))
    return (
        sort_within_groups(
            materialize(scores), ["taste"], ranking_order("score", "sku_id")
        )
        .numbered("rank")
        .rows
    )


def recommend(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` top-scoring unpurchased SKUs for each mobile number in ``lines``."""
    purchases = materialize(
        lines.filter(has_mobile()).select("mobile_number", "sku_id").dropna().distinct()
    )
    buyer_clusters = _cluster_buyers(purchases)
    join_key = F.struct("taste", "rank").alias("place")
    candidate_ranks = buyer_clusters.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("bought") + count))
    )
    candidates = lookup(
        candidate_ranks.select("mobile_number", join_key),
        _rank_skus_by_cluster(purchases, buyer_clusters).select(
            join_key, "sku_id", "score"
        ),
        "place",
        spread_by="mobile_number",
    )
    unpurchased = candidates.join(purchases, ["mobile_number", "sku_id"], "left_anti")
    top_skus = top_k_per_group(
        unpurchased, ["mobile_number"], ranking_order("score", "sku_id"), count
    )
    return top_skus.select("mobile_number", "position", "sku_id", "score")
