"""Per-customer spend and order frequency metrics, RFM scores and revenue concentration."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import TRAILING_DAYS, day_of, placed_before
from tillbook.functions.numbers import (
    money_sum,
    zero_if_null,
    safe_divide,
    integer_divide,
)
from tillbook.kpis.warehouse import customer_totals
from tillbook.operators.ranking import ranking_order
from tillbook.operators.running import sort_within_groups, sort_globally
from tillbook.runtime import materialize
from tillbook.schema import MONEY, MONEY_SUM, Warehouse

SCORE_STEPS = 5
# Minimum distinct order dates for a regular customer, and the multiple of their mean gap after which they lapse.
MIN_REGULAR_ORDER_DAYS = 4
LAPSE_GAP_MULTIPLIER = 3


def filter_orders_with_customer_and_time(orders: DataFrame) -> DataFrame:
    """Drop orders with a null customer ID or timestamp."""
    return orders.dropna(subset=["customer_id", "order_date_time"])


def compute_lifetime_summary(warehouse: Warehouse) -> DataFrame:
    """Compute each customer's order count, spend, first and last order time, and days between orders.

    Only distinct order dates are collected, so the array size is bounded by the date range. Additional
    orders on those dates only add zero-day gaps, which can be derived from the order count.
    """
    totals = warehouse.orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("total_spend"),
        F.min("order_date_time").alias("first_order_time"),
        F.max("order_date_time").alias("last_order_time"),
        (F.count("order_date_time") - 1).alias("gap_count"),
        F.sort_array(F.collect_set(day_of("order_date_time"))).alias("days"),
    )
    day_gaps = F.transform(
        "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
    )
    gap_count = F.col("gap_count")

    def nth_smallest_gap(index: Column) -> Column:
        zero_gap_count = gap_count - F.size("gaps")
        return F.when(
            gap_count > 0,
            zero_if_null(F.get("gaps", (index - zero_gap_count).try_cast("int"))),
        )

    lower, upper = (
        nth_smallest_gap(integer_divide(count, 2))
        for count in (gap_count - 1, gap_count)
    )
    return (
        warehouse.customers.join(totals, "customer_id", "left")
        .withColumn("gaps", F.sort_array(F.array_compact(day_gaps)))
        .select(
            "customer_id",
            "region",
            zero_if_null("order_count").alias("order_count"),
            zero_if_null("total_spend").cast(MONEY_SUM).alias("total_spend"),
            "first_order_time",
            "last_order_time",
            ((lower + upper) / 2).alias("median_gap_days"),
            nth_smallest_gap(gap_count - 1).alias("longest_gap_days"),
        )
    )


def find_lapsed_customers(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Find regular customers inactive for much longer than their usual gap, using orders before ``as_of``.

    A customer's usual gap is the mean number of days between their distinct order dates.
    """
    day = day_of("order_date_time")
    customer_stats = customer_totals(
        warehouse._replace(orders=warehouse.orders.filter(placed_before(as_of))),
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("total_spend"),
        F.datediff(F.lit(as_of), F.max(day)).alias("days_silent"),
        F.datediff(F.max(day), F.min(day)).alias("active_days"),
        (F.count_distinct(day) - 1).alias("gaps"),
    )
    is_regular = F.col("gaps") + 1 >= MIN_REGULAR_ORDER_DAYS
    has_lapsed = F.col("days_silent") * F.col("gaps") > LAPSE_GAP_MULTIPLIER * F.col(
        "active_days"
    )
    lapsed = customer_stats.filter(is_regular & has_lapsed)
    return lapsed.withColumn("usual_gap_days", safe_divide("active_days", "gaps")).drop(
        "active_days", "gaps"
    )


def add_trailing_spend(orders: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Number each customer's orders and add their order count and spend over the trailing ``days``.

    A sliding window frame is re-aggregated for every row, which is quadratic for high-volume customers.
    Instead, each order is added to a running sum at its timestamp and subtracted ``days`` later.
    Events with equal timestamps sort as add, read, subtract, so both window bounds are inclusive.
    """
    order_time = F.col("order_date_time")
    amount = zero_if_null("total_amount")

    def make_event(event_time: Column, delta: int) -> Column:
        return F.struct(event_time.alias("moment"), F.lit(delta).alias("step"))

    add = make_event(order_time, 1)
    read = make_event(order_time, 0)
    subtract = make_event(order_time + F.lit(timedelta(days=days)), -1)
    events = filter_orders_with_customer_and_time(orders).select(
        "order_id",
        "customer_id",
        amount.alias("amount"),
        F.inline(F.array(add, read, subtract)),
    )
    delta = F.col("step")
    running_totals = sort_within_groups(
        events, ["customer_id"], ["moment", delta.desc(), "order_id"]
    ).running_sum(
        order_number=(delta == 0).cast("int"),
        orders_30d=delta,
        spend_30d=(delta * F.col("amount")).cast(MONEY),
    )
    return running_totals.rows.filter(delta == 0).select(
        "order_id",
        "customer_id",
        F.col("moment").alias("order_date_time"),
        "order_number",
        "orders_30d",
        F.col("spend_30d").cast(MONEY_SUM),
    )


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency_days, order_count and total_spend per customer from orders before ``as_of``."""
    return (
        filter_orders_with_customer_and_time(orders)
        .filter(placed_before(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), day_of(F.max("order_date_time"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("total_spend"),
        )
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers with a strictly worse value.

    Scores are monotonic in their metric, so customers do not need to be ranked. A histogram per
    metric gives the minimum value for each score, at most fifteen thresholds in total.
    """
    metrics = materialize(metrics)
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_spend"),
    }
    histogram = (
        metrics.select(
            [
                column.cast(MONEY_SUM).alias(name)
                for name, column in score_inputs.items()
            ]
        )
        .unpivot([], list(score_inputs), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("buyers"))
    )
    cumulative = (
        sort_within_groups(histogram, ["measure"], ["merit"])
        .running_sum(through=F.col("buyers"))
        .rows
    )
    score = 1 + integer_divide(
        SCORE_STEPS * (F.col("through") - F.col("buyers")), max(metrics.count(), 1)
    )
    thresholds = (
        cumulative.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    scores = dict.fromkeys(score_inputs, F.lit(1))
    for name, score_value, threshold in sorted(thresholds):
        scores[name] = F.when(
            score_inputs[name] >= F.lit(threshold), score_value
        ).otherwise(scores[name])
    return metrics.withColumns(scores)


def compute_revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank customers with positive spend, highest first, and add cumulative spend and share."""
    spend = (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(money_sum("total_amount").alias("total_spend"))
        .filter(F.col("total_spend") > 0)
    )
    ranking = sort_globally(spend, ranking_order("total_spend", "customer_id"))
    grand_total = ranking.rows.agg(F.sum("total_spend")).scalar()
    return ranking.running_sum(
        position=F.lit(1), cumulative_spend=F.col("total_spend")
    ).rows.select(
        "customer_id",
        "position",
        "total_spend",
        F.col("cumulative_spend").cast(MONEY_SUM),
        safe_divide("cumulative_spend", grand_total).alias("cumulative_share"),
    )
