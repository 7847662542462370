"""Entry points that run the analytics reports on a data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    baskets,
    customers,
    estimates,
    history,
    identity,
    leaders,
    trends,
)
from tillbook.operators.cleaning import (
    clean_customers,
    clean_lines,
    get_valid_customers,
)
from tillbook.operators.columns import union_all
from tillbook.operators.merging import as_master_rows, get_latest_lines
from tillbook.periods import SCORING_DATE, SEPTEMBER_CLOSE
from tillbook.sources.snapshots import publish_table
from tillbook.sources.tables import DataFolder


def _load_customer_versions(data: DataFolder) -> DataFrame:
    return history.customer_versions(
        data.read("master_customers"), clean_customers(data.read("raw_customers"))
    )


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each customer's name, mobile number and region."""
    return publish_table(
        _load_customer_versions(DataFolder(spark, data_dir)),
        out_dir,
        "customer_history",
    )


def regional_revenue_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by customer region as of the order date, unaffected by later region changes."""
    data = DataFolder(spark, data_dir)
    lines = union_all(
        [
            data.read("master_order_lines"),
            as_master_rows(clean_lines(data.read("raw_order_lines"))),
        ]
    )
    return history.compute_point_in_time_revenue(
        get_latest_lines(lines), _load_customer_versions(data)
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate customers: same region, and names at most one edit apart."""
    return identity.similar_customers(
        DataFolder(spark, data_dir).read("master_customers")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by current or past mobile numbers."""
    data = DataFolder(spark, data_dir)
    return identity.build_identity_clusters(
        data.read("master_customers"),
        data.read("warehouse_customers"),
        get_valid_customers(data.read("raw_customers")),
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, spend and reorder intervals per customer, including customers with no orders."""
    return customers.compute_lifetime_summary(DataFolder(spark, data_dir).warehouse())


def lapsed_customers(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Find repeat customers who have stopped ordering but still count toward the all-time KPI."""
    return customers.find_lapsed_customers(
        DataFolder(spark, data_dir).warehouse(), as_of
    )


def trailing_spend_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's trailing 30-day order count and spend."""
    return customers.add_trailing_spend(
        DataFolder(spark, data_dir).read("warehouse_orders")
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and spend."""
    orders = DataFolder(spark, data_dir).read("warehouse_orders")
    return customers.rfm_scores(customers.compute_rfm_metrics(orders, as_of))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute their cumulative share of revenue."""
    return customers.compute_revenue_concentration(
        DataFolder(spark, data_dir).read("warehouse_orders")
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series of revenue, growth, and new versus returning customers."""
    return trends.compute_monthly_growth(
        DataFolder(spark, data_dir).read("warehouse_orders")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return trends.compute_cohort_retention(
        DataFolder(spark, data_dir).read("warehouse_orders")
    )


def region_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a drill-down table of orders, customers and revenue by region, by month, by both and overall."""
    return trends.region_month_totals(DataFolder(spark, data_dir).warehouse())


def top_customers_per_region(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = SEPTEMBER_CLOSE,
    limit: int = 10,
) -> DataFrame:
    """Return each region's top customers by spend in the 30 days before ``as_of``."""
    return leaders.top_customers_per_region(
        DataFolder(spark, data_dir).warehouse(), as_of, limit
    )


def daily_top_customers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top customers by trailing 30-day spend as of each historical date."""
    return leaders.daily_top_customers(DataFolder(spark, data_dir).warehouse(), limit)


def sku_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly units and allocated revenue per SKU."""
    return baskets.compute_monthly_demand(
        DataFolder(spark, data_dir).read("master_order_lines")
    )


def sku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs bought together more than once and compute their lift."""
    return baskets.find_sku_pairs(
        DataFolder(spark, data_dir).read("master_order_lines")
    )


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent SKU itemsets that are candidates for product bundles."""
    return baskets.find_frequent_itemsets(
        DataFolder(spark, data_dir).read("master_order_lines")
    )


def approx_monthly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct orders and mobile numbers per period."""
    sketches = estimates.monthly_sketches(
        DataFolder(spark, data_dir).read("master_order_lines")
    )
    return estimates.estimate_counts_by_period(
        publish_table(sketches, out_dir, "monthly_sketches")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who ordered in the trailing 30 days, for each date and region."""
    return estimates.active_customers(DataFolder(spark, data_dir).warehouse())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per region, with a rank error within 0.5 percent."""
    return estimates.estimate_order_value_quantiles(
        DataFolder(spark, data_dir).warehouse()
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter mobile numbers and SKUs in the order lines, such as a store counter's number."""
    return estimates.find_heavy_hitters(
        DataFolder(spark, data_dir).read("master_order_lines"),
        ["mobile_number", "sku_id"],
    )
