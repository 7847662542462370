"""Predict each customer's probability of a repeat purchase.

A logistic regression is trained on point-in-time customer features at cutoffs one, two and three
horizons before the split. The label is whether the customer ordered in the following horizon.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.customers import filter_orders_with_customer_and_time
from tillbook.functions.dates import day_of
from tillbook.learning.training import to_feature_vector, cache_training_set
from tillbook.runtime import create_small_dataframe

HORIZON_DAYS = 30
TRAINING_HORIZONS = 3
LOOKBACK_DAYS = (30, 90, 365)

_INTERCEPT = "intercept"
_FEATURES = (
    "prior_orders",
    "days_since_last",
    "days_since_first",
    *(f"orders_{days}d" for days in LOOKBACK_DAYS),
)
# Weights are rounded to this many decimals to hide floating-point noise from task summation order.
_WEIGHT_DECIMALS = 6


def _build_labeled_features(orders: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build features and the ``ordered`` label for each cutoff and each customer with an earlier order."""
    age = F.datediff("cutoff", day_of("order_date_time"))
    return (
        filter_orders_with_customer_and_time(orders)
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.count_if(age > 0).alias("prior_orders"),
            F.min(F.when(age > 0, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            *(
                F.count_if(age.between(1, days)).alias(f"orders_{days}d")
                for days in LOOKBACK_DAYS
            ),
            F.bool_or(age.between(1 - HORIZON_DAYS, 0)).alias("ordered"),
        )
        .filter(F.col("prior_orders") > 0)
    )


def train(orders: DataFrame, split: date) -> DataFrame:
    """Fit the model on the orders before ``split`` and return it as a table of ``term`` and ``weight``."""
    cutoffs = [
        split - timedelta(days=HORIZON_DAYS * lag)
        for lag in range(1, TRAINING_HORIZONS + 1)
    ]
    labeled_features = _build_labeled_features(
        orders.filter(day_of("order_date_time") < F.lit(split)), cutoffs
    )
    ordered = F.col("ordered")
    with cache_training_set(labeled_features, "customer_id", "cutoff") as training_df:
        num_positive, num_negative = training_df.agg(
            F.count_if(ordered), F.count_if(~ordered)
        ).first()
        if num_positive and num_negative:
            examples = training_df.select(
                to_feature_vector(*map(F.log1p, _FEATURES)),
                ordered.cast("double").alias("label"),
            )
            glm = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(
                examples
            )
            weights = {
                _INTERCEPT: glm.intercept,
                **dict(zip(_FEATURES, glm.coefficients.toArray().tolist())),
            }
        else:
            weights = {_INTERCEPT: math.log((num_positive + 1) / (num_negative + 1))}
    model = create_small_dataframe(
        orders.sparkSession, list(weights.items()), "term string, weight double"
    )
    return model.withColumn("weight", F.round("weight", _WEIGHT_DECIMALS))


def _build_log_odds(model: DataFrame) -> Column:
    weights = dict(model.select("term", "weight").collect())
    terms = (weights[name] * F.log1p(name) for name in _FEATURES if name in weights)
    return sum(terms, F.lit(weights[_INTERCEPT]))


def score(orders: DataFrame, model: DataFrame, split: date) -> DataFrame:
    """Return each existing customer's ``probability`` of ordering in the horizon from ``split``, and the outcome."""
    probability = (1 / (1 + F.exp(-_build_log_odds(model)))).alias("probability")
    return _build_labeled_features(orders, [split]).select(
        "customer_id", "prior_orders", "ordered", probability
    )
