"""Distinct counts, quantiles and heavy hitters computed from bounded-size summaries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import TRAILING_DAYS, day_of, month_label, month_start
from tillbook.functions.numbers import integer_divide
from tillbook.operators.matching import has_mobile, orders_with_region
from tillbook.schema import MONEY, Warehouse

# 2**15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6 percent.
HLL_LOG_REGISTERS = 15
# KLL sketches of this size have a rank error below 0.1 percent, with 99 percent confidence.
KLL_SIZE = 4_000
PERCENTILES = (25, 50, 75, 90, 99)
# Each input task builds its own sketches. Large tables produce too many to merge in a single task,
# so sketches are first merged in groups of this many tasks.
TASKS_PER_BUNDLE = 1_000


def _partition_group_id() -> Column:
    return integer_divide(F.spark_partition_id(), TASKS_PER_BUNDLE)


def _sketch_merge_aggregates() -> list[Column]:
    sketches = [F.hll_union_agg(name).alias(name) for name in ("orders", "mobiles")]
    return [F.sum("line_count").alias("line_count"), *sketches]


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Return each month's exact line_count and HLL sketches of its order IDs and mobile numbers."""
    return (
        lines.withColumn("bundle", _partition_group_id())
        .groupBy(month_start("order_date_time").alias("month"), "bundle")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.xxhash64("order_id"), HLL_LOG_REGISTERS).alias("orders"),
            F.hll_sketch_agg(
                F.when(has_mobile(), F.xxhash64("mobile_number")), HLL_LOG_REGISTERS
            ).alias("mobiles"),
        )
        .groupBy(month_label("month").alias("month"))
        .agg(*_sketch_merge_aggregates())
    )


def estimate_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into line, order and mobile number counts per month, year and ``all``."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(*_sketch_merge_aggregates())
        .select(
            "period",
            "line_count",
            F.hll_sketch_estimate("orders").alias("approx_orders"),
            F.hll_sketch_estimate("mobiles").alias("approx_mobiles"),
        )
    )


def active_customers(warehouse: Warehouse, days: int = TRAILING_DAYS) -> DataFrame:
    """Count orders and distinct customers over the trailing ``days`` for each date and region.

    Orders are reduced to two deltas per region and day. A customer is active from each order date until
    their next one, for at most ``days``. These intervals never overlap, so the running sum of the deltas
    is the distinct count. This is exact, and cheaper than merging thirty sketches per day.
    """
    orders = orders_with_region(warehouse).dropna(subset="order_date_time")
    day, count = F.col("day"), F.col("orders")
    next_order_day = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))

    def make_delta(
        event_day: Column, orders_delta: Column | int, customers_delta: int
    ) -> Column:
        deltas = F.lit(orders_delta).cast("bigint").alias("orders"), F.lit(
            customers_delta
        ).alias("customers")
        return F.struct(event_day.alias("day"), *deltas)

    region_window = Window.partitionBy("region").orderBy(day)
    return (
        orders.groupBy("region", "customer_id", day_of("order_date_time").alias("day"))
        .agg(F.count("*").alias("orders"))
        .withColumn("handover", F.least(next_order_day, day + days))
        .select(
            "region",
            F.inline(
                F.array(
                    make_delta(day, count, 1),
                    make_delta(F.col("handover"), 0, -1),
                    make_delta(day + days, -count, 0),
                )
            ),
        )
        .groupBy("region", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("customers").alias("customers"))
        .select(
            "region",
            F.sequence(day, F.lead(day).over(region_window) - 1).alias("dates"),
            F.sum("orders").over(region_window).alias("orders_count"),
            F.sum("customers").over(region_window).alias("approx_customers"),
        )
        .filter(F.col("orders_count") > 0)
        .select(
            F.explode("dates").alias("report_date"),
            "region",
            "orders_count",
            "approx_customers",
        )
        .filter(
            F.col("report_date")
            <= orders.agg(day_of(F.max("order_date_time"))).scalar()
        )
    )


def estimate_order_value_quantiles(
    warehouse: Warehouse, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order amount percentiles per region. Every estimate is an amount present in the data."""
    cents = (F.col("total_amount") * 100).cast("bigint")
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    return (
        orders_with_region(warehouse)
        .dropna(subset="total_amount")
        .withColumn("bundle", _partition_group_id())
        .groupBy("region", "bundle")
        .agg(
            F.count("*").alias("orders_count"),
            F.kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
        .groupBy("region")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
        .select(
            "*",
            F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
                "index", "cents"
            ),
        )
        .select(
            "region",
            F.get(F.lit(list(percentiles)), "index").alias("percent"),
            "orders_count",
            (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("amount"),
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the non-null values of each string column that occur in at least ``min_share`` of the rows.

    A single pass builds a frequent-items sketch per column, sized for an error below ``min_share / 4``.
    The reporting threshold is ``0.75 * min_share``, so values rarer than ``min_share / 2`` never appear.
    """
    k = F.lit(math.ceil(2 / min_share) + 1)
    capacity = F.lit(math.ceil(16 / min_share))
    sketches = [
        F.call_function("approx_top_k_accumulate", name, capacity).alias(name)
        for name in columns
    ]
    top_k = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", "sketch", capacity),
        k,
    )
    return (
        rows.withColumn("bundle", _partition_group_id())
        .groupBy("bundle")
        .agg(F.count("*").alias("lines"), *sketches)
        .unpivot("lines", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("lines").alias("total_lines"), top_k.alias("top"))
        .select(
            "column_name", F.inline("top").alias("value", "approx_lines"), "total_lines"
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("approx_lines") >= 0.75 * min_share * F.col("total_lines"))
        )
    )
