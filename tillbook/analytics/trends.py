"""Monthly trends in orders, customers and revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, month_number, month_start
from tillbook.functions.numbers import money_sum, safe_divide
from tillbook.operators.matching import orders_with_region
from tillbook.operators.median import compute_histogram_median
from tillbook.operators.skew import join_null_safe
from tillbook.schema import MONEY_SUM, Warehouse


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer and month, and add each customer's ``first_month``."""
    return (
        orders.dropna(subset="order_date_time")
        .groupBy("customer_id", month_start("order_date_time").alias("month"))
        .agg(F.count("*").alias("orders_count"), F.sum("total_amount").alias("revenue"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )


def compute_monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute revenue, customer counts and order growth for every month from the first order to the last."""
    has_customer = F.col("customer_id").isNotNull()
    is_new = F.col("month") == F.col("first_month")
    monthly_totals = (
        _aggregate_customer_months(orders)
        .groupBy("month")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            money_sum("revenue").alias("revenue"),
            F.count_if(has_customer & is_new).alias("new_customers"),
            F.count_if(has_customer & ~is_new).alias("returning_customers"),
        )
    )
    min_month = month_start(F.min("order_date_time"))
    max_month = month_start(F.max("order_date_time"))
    month_spine = (
        orders.agg(
            min_month.alias("first"),
            (month_number(max_month) - month_number(min_month)).alias("span"),
        )
        .select("first", F.explode(F.sequence(F.lit(0), "span")).alias("offset"))
        .select(F.add_months("first", "offset").alias("month"))
    )
    # An unpartitioned window is safe here: one row per calendar month fits in a single task.
    month_window = Window.orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        return (
            safe_divide(
                "orders_count", F.lag("orders_count", lag_months).over(month_window)
            )
            - 1
        )

    return (
        month_spine.join(monthly_totals, "month", "left")
        .fillna(0)
        .select(
            month_label("month").alias("month"),
            "orders_count",
            "revenue",
            F.sum("revenue")
            .over(month_window)
            .cast(MONEY_SUM)
            .alias("cumulative_revenue"),
            "new_customers",
            "returning_customers",
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first order month."""
    # Every cohort member orders in the first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return (
        _aggregate_customer_months(orders.dropna(subset="customer_id"))
        .groupBy("first_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            month_label("first_month").alias("cohort_month"),
            (month_number("month") - month_number("first_month")).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def _grouping_level() -> Column:
    """Label the grouping level. A null month always means all months, but a null region may come from the data."""
    by_region = F.grouping("region") == 0
    by_month = F.col("month").isNotNull()
    return (
        F.when(by_region & by_month, "region_month")
        .when(by_region, "region")
        .when(by_month, "month")
        .otherwise("total")
        .alias("level")
    )


def _compute_subtotals(orders: DataFrame) -> DataFrame:
    # Each customer has one region, so customer counts are additive across regions but not across months.
    customer_keys = ["region", "customer_id"]
    return (
        orders.groupingSets(
            [[*customer_keys, "month"], customer_keys], *customer_keys, "month"
        )
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("spend"))
        .groupingSets([["region", "month"], ["month"]], "region", "month")
        .agg(
            _grouping_level(),
            F.sum("orders").alias("orders_count"),
            F.count("*").alias("customers"),
            F.count_if(F.col("orders") > 1).alias("repeat_customers"),
            money_sum("spend").alias("revenue"),
        )
    )


def _build_amount_histograms(orders: DataFrame) -> DataFrame:
    """Build an order amount histogram per subtotal, pre-aggregating before grouping sets expand the rows."""
    levels = [["region", "month"], ["region"], ["month"], []]
    return (
        orders.dropna(subset="total_amount")
        .groupBy("region", "month", "total_amount")
        .agg(F.count("*").alias("copies"))
        .groupingSets(
            [[*keys, "total_amount"] for keys in levels],
            "region",
            "month",
            "total_amount",
        )
        .agg(_grouping_level(), F.sum("copies").alias("copies"))
    )


def region_month_totals(warehouse: Warehouse) -> DataFrame:
    """Return orders, customers, repeat customers, revenue and median amount by region and month, with subtotals."""
    dated_orders = orders_with_region(warehouse).dropna(subset="order_date_time")
    orders = dated_orders.withColumn("month", month_start("order_date_time"))
    group_keys = ["level", "region", "month"]
    medians = compute_histogram_median(
        _build_amount_histograms(orders), group_keys, "total_amount", "copies"
    )
    return join_null_safe(
        _compute_subtotals(orders), medians, group_keys, "left"
    ).select(
        "level",
        "region",
        month_label("month").alias("month"),
        "orders_count",
        "customers",
        "repeat_customers",
        "revenue",
        F.col("median").alias("median_order_value"),
    )
