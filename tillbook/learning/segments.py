"""Customer segmentation: k-means on log-transformed, standardised recency, frequency and spend."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.learning.training import SEED, to_feature_vector, cache_training_set
from tillbook.runtime import run_in_parallel, create_small_dataframe

RFM_FEATURES = ("recency_days", "order_count", "total_spend")
# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)


def _log_transform_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(_log_transform_features(), means, stddevs)
    ]


def train_segments(rfm_metrics: DataFrame, num_segments: int = 5) -> DataFrame:
    """Fit k-means and return each segment's centroid and scaling parameters, numbered by ascending spend."""
    stddev_exprs = [
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
        for value in _log_transform_features()
    ]
    mean_exprs = [F.avg(value) for value in _log_transform_features()]
    num_buyers, means, stddevs = rfm_metrics.agg(
        F.count("*"), F.array(mean_exprs), F.array(stddev_exprs)
    ).first()
    centroids = [[0.0] * len(RFM_FEATURES)] if num_buyers else []
    if any(stddevs):
        vectors = rfm_metrics.select(
            "customer_id", to_feature_vector(*_standardize_features(means, stddevs))
        )
        estimators = [
            KMeans(k=num_segments, seed=SEED + i, maxIter=100, tol=5e-3)
            for i in range(NUM_INITIALIZATIONS)
        ]
        with cache_training_set(vectors, "customer_id") as training_df:
            models = run_in_parallel(
                rfm_metrics.sparkSession,
                [partial(kmeans.fit, training_df) for kmeans in estimators],
            )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            (centroid.tolist() for centroid in best_model.clusterCenters()),
            key=lambda centroid: centroid[::-1],
        )
    rows = [
        (segment, centroid, means, stddevs)
        for segment, centroid in enumerate(centroids)
    ]
    return create_small_dataframe(rfm_metrics.sparkSession, rows, _MODEL_SCHEMA)


def assign_segments(rfm_metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer to the ``segment`` with the nearest centroid."""
    candidates = []
    for segment, centroid, means, stddevs in model.collect():
        distance = sum(
            (value - coord) ** 2
            for value, coord in zip(_standardize_features(means, stddevs), centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    nearest = (
        F.array_min(F.array(*candidates))["segment"]
        if candidates
        else F.lit(None).cast("int")
    )
    return rfm_metrics.withColumn("segment", nearest)
