"""SKU demand and market basket analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.numbers import zero_if_null
from tillbook.operators.itemsets import (
    find_frequent_pairs,
    frequent_sets,
    build_baskets,
)
from tillbook.operators.skew import with_group_totals
from tillbook.schema import LINE_KEY, ORDER_KEY


def compute_monthly_demand(lines: DataFrame) -> DataFrame:
    """Compute order count, units and revenue per month and SKU.

    Each order's total is allocated to its lines in proportion to units, or equally if no line has any.
    """
    per_sku = lines.groupBy(*LINE_KEY).agg(
        F.count("*").alias("lines"),
        F.sum(F.greatest("sku_count", F.lit(0))).alias("units"),
        F.max("order_date_time").alias("time"),
        F.max(zero_if_null("total_amount")).alias("amount"),
    )
    order_aggregates = {
        "order_lines": F.sum("lines"),
        "order_units": F.sum("units"),
        "order_time": F.max("time"),
        "order_total": F.max("amount"),
    }
    share = F.coalesce(
        F.try_divide("units", "order_units"), F.col("lines") / F.col("order_lines")
    )
    return (
        with_group_totals(per_sku, ORDER_KEY, order_aggregates, keyed_like=lines)
        .groupBy(month_start("order_time").alias("month"), "sku_id")
        .agg(
            F.count("*").alias("orders_count"),
            F.sum("units").alias("units"),
            F.sum(F.col("order_total").cast("double") * share).alias(
                "allocated_revenue"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def find_sku_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find SKU pairs that co-occur in at least ``min_orders`` baskets and compute their ``lift``."""
    baskets = build_baskets(lines)
    count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("pair_orders").cast("double") * baskets.count / count_product
    return find_frequent_pairs(baskets, min_orders).withColumn("lift", lift)


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, inverse_min_support: int = 5_000
) -> DataFrame:
    """Find SKU sets of any size in at least ``min_orders`` baskets with support >= ``1 / inverse_min_support``."""
    baskets = build_baskets(lines)
    return frequent_sets(
        baskets, max(min_orders, math.ceil(baskets.count / inverse_min_support))
    ).select(
        "skus",
        F.size("skus").alias("set_size"),
        "order_count",
        F.try_divide("order_count", F.lit(baskets.count)).alias("support"),
    )
