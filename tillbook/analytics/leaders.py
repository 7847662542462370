"""Regional and daily leaderboards of customers by spend."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    TRAILING_DAYS,
    day_of,
    placed_since,
    trailing_cutoff,
)
from tillbook.functions.numbers import money_sum, zero_if_null, safe_divide
from tillbook.kpis.warehouse import customer_totals
from tillbook.operators.matching import orders_with_region
from tillbook.operators.ranking import ranking_order, top_k_per_group
from tillbook.operators.skew import join_null_safe
from tillbook.schema import MONEY_SUM, Warehouse


def top_customers_per_region(
    warehouse: Warehouse, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return each region's top customers by trailing 30-day spend, with their share of regional revenue."""
    recent = warehouse._replace(
        orders=warehouse.orders.filter(placed_since(trailing_cutoff(as_of)))
    )
    spend = customer_totals(recent, money_sum("total_amount").alias("total_spend"))
    top_customers = top_k_per_group(
        spend, ["region"], ranking_order("total_spend", "customer_id"), limit
    )
    region_totals = spend.groupBy("region").agg(
        F.sum("total_spend").alias("region_spend")
    )
    return join_null_safe(top_customers, region_totals, ["region"]).select(
        "region",
        "position",
        "customer_id",
        "total_spend",
        safe_divide("total_spend", "region_spend").alias("region_share"),
    )


def _build_spend_intervals(orders: DataFrame, days: int) -> DataFrame:
    """Build the [first_day, last_day] intervals over which each customer's trailing spend is constant."""
    day = day_of("order_date_time")
    amount = zero_if_null("total_amount")

    def make_delta(event_day: Column, orders_delta: int, spend_delta: Column) -> Column:
        return F.struct(
            event_day.alias("first_day"),
            F.lit(orders_delta).alias("orders"),
            spend_delta.alias("spend"),
        )

    customer_window = Window.partitionBy("customer_id").orderBy("first_day")
    return (
        orders.select(
            "customer_id",
            F.inline(
                F.array(make_delta(day, 1, amount), make_delta(day + days, -1, -amount))
            ),
        )
        .groupBy("customer_id", "first_day")
        .agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
        .select(
            "customer_id",
            "first_day",
            (F.lead("first_day").over(customer_window) - 1).alias("last_day"),
            F.sum("orders").over(customer_window).alias("order_count"),
            F.sum("spend").over(customer_window).cast(MONEY_SUM).alias("total_spend"),
        )
        .filter(F.col("order_count") > 0)
    )


def daily_top_customers(
    warehouse: Warehouse, limit: int = 10, days: int = TRAILING_DAYS
) -> DataFrame:
    """Return the top spenders over the trailing ``days`` for each date from the first order to the last.

    Customers with the same constant-spend interval keep their relative order throughout it, so only the
    top ``limit`` can appear in the result. Pruning the rest bounds the row count by the date range
    before the intervals are exploded into days.
    """
    orders = orders_with_region(warehouse).dropna(subset="order_date_time")
    sort_order = ranking_order("total_spend", "customer_id")
    candidates = top_k_per_group(
        _build_spend_intervals(orders, days),
        ["first_day", "last_day"],
        sort_order,
        limit,
    )
    daily_candidates = candidates.withColumn(
        "report_date", F.explode(F.sequence("first_day", "last_day"))
    ).filter(
        F.col("report_date") <= orders.agg(day_of(F.max("order_date_time"))).scalar()
    )
    return top_k_per_group(daily_candidates, ["report_date"], sort_order, limit).select(
        "report_date", "position", "customer_id", "order_count", "total_spend"
    )
