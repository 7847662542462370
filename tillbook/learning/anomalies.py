"""Detect orders that are anomalous for their basket or their customer.

Three deviations are measured on a log scale: the order total against the basket's value at fitted
prices, and the total and line count against the customer's other orders. The normal range of each
deviation is also estimated from the data, so no amount or size threshold is hard-coded.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import local_time, placed_before
from tillbook.functions.numbers import zero_if_null
from tillbook.learning.prices import fit_prices, price_orders
from tillbook.operators.matching import with_owner
from tillbook.operators.merging import get_arrival_columns
from tillbook.operators.skew import with_group_totals
from tillbook.runtime import materialize
from tillbook.schema import Masters

# Customer baselines use the global mean as a prior, weighted as this many orders.
PRIOR_ORDERS = 5
# A score of 1 corresponds to the deviation at this quantile, floored at MIN_INLIER_DEVIATION.
INLIER_FRACTION = 0.99
MIN_INLIER_DEVIATION = 0.1
ANOMALY_THRESHOLD = 1.75


def _add_customer_baselines(orders: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Add ``usual_<metric>``: the customer's leave-one-out mean, shrunk towards the global mean."""
    global_means = orders.agg(
        *(zero_if_null(F.avg(value)).alias(name) for name, value in metrics.items())
    ).first()
    totals, baselines = {}, {}
    for name, value in metrics.items():
        totals |= {f"{name}_sum": F.sum(value), f"{name}_count": F.count(value)}
        others_sum = zero_if_null(f"{name}_sum") - zero_if_null(value)
        others_count = F.col(f"{name}_count") - value.isNotNull().cast("int")
        baselines[f"usual_{name}"] = (
            others_sum + PRIOR_ORDERS * global_means[name]
        ) / (others_count + PRIOR_ORDERS)
    return (
        with_group_totals(orders, ["mobile_number"], totals)
        .withColumns(baselines)
        .drop(*totals)
    )


def _estimate_order_values(lines: DataFrame) -> DataFrame:
    """Return each order with its value at fitted prices, its timestamp, and its last line's mobile number."""
    last_line = F.max(F.struct(*get_arrival_columns(lines), "mobile_number"))
    return price_orders(
        lines,
        fit_prices(lines),
        F.bool_or("is_guess").alias("is_guess"),
        F.max("order_date_time").alias("order_date_time"),
        last_line["mobile_number"].alias("mobile_number"),
    )


def _scores(orders: DataFrame, deviations: dict[str, Column]) -> dict[str, Column]:
    """Score each deviation as a multiple of its inlier bound."""
    inlier_bounds = orders.agg(
        *(F.percentile_approx(value, INLIER_FRACTION) for value in deviations.values())
    ).first()
    return {
        reason: zero_if_null(value) / max(bound or 0.0, MIN_INLIER_DEVIATION)
        for (reason, value), bound in zip(deviations.items(), inlier_bounds)
    }


def detect_anomalous_orders(
    masters: Masters,
    as_of: datetime | None = None,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return orders to review before they feed the KPIs, with their ``score`` and ``reasons``.

    An order is flagged if it scores at least ``threshold``, has a non-positive total, or is dated at
    or after ``as_of``. Future-dated orders would stay in every trailing window until their date.
    """
    log_total = F.log("known_total")
    log_line_count = F.log("line_count")
    orders = materialize(_estimate_order_values(masters.lines))
    orders_with_baselines = materialize(
        _add_customer_baselines(orders, {"spend": log_total, "size": log_line_count})
    )
    deviations = {
        "total_unlike_basket": F.when(
            ~F.col("is_guess"), F.abs(log_total - F.log("estimated_total"))
        ),
        "large_total_for_buyer": log_total - F.col("usual_spend"),
        "many_lines_for_buyer": log_line_count - F.col("usual_size"),
    }
    scores = _scores(orders_with_baselines, deviations)
    conditions = {reason: score >= threshold for reason, score in scores.items()}
    conditions["total_not_positive"] = F.col("known_total") <= 0
    conditions["dated_in_future"] = ~placed_before(local_time(as_of))
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in conditions.items())
    )
    flagged_orders = orders_with_baselines.filter(
        reduce(or_, conditions.values())
    ).withColumn("reasons", reasons)
    return with_owner(materialize(flagged_orders), masters.customers).select(
        "order_id",
        "customer_id",
        "mobile_number",
        "order_date_time",
        "line_count",
        F.col("known_total").alias("order_total"),
        F.col("estimated_total").alias("basket_value"),
        F.round(F.exp("usual_spend"), 2).alias("buyer_usual_total"),
        F.round(F.greatest(*scores.values()), 2).alias("score"),
        "reasons",
    )
