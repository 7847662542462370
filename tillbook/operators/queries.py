"""Standalone queries that run individual cleaning, merging and reporting steps on a data folder.

Use them to inspect a job's intermediate results when a metric looks wrong.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import placed_since, trailing_cutoff
from tillbook.operators import cleaning, columns, dedupe, matching, merging, ranking
from tillbook.periods import SEPTEMBER_CLOSE
from tillbook.schema import ORDER_TYPES, REQUIRED_CUSTOMER_FIELDS, REQUIRED_LINE_FIELDS
from tillbook.sources.tables import DataFolder


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and deduplicate the daily customer batches, dropping rows with missing keys."""
    return cleaning.clean_customers(DataFolder(spark, data_dir).read("raw_customers"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the daily order batches, dropping invalid rows."""
    return cleaning.clean_lines(DataFolder(spark, data_dir).read("raw_order_lines"))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines after validating that the columns required for cleaning exist."""
    raw_df = DataFolder(spark, data_dir).read("raw_order_lines")
    return columns.require_columns(raw_df, REQUIRED_LINE_FIELDS, "order")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers that have an ID and a mobile number, before normalisation."""
    raw_df = DataFolder(spark, data_dir).read("raw_customers")
    return cleaning.drop_incomplete_rows(raw_df, REQUIRED_CUSTOMER_FIELDS, "customer")


def transform_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the normalisation rules to all raw customers, passing through columns that have no rule."""
    raw_df = DataFolder(spark, data_dir).read("raw_customers")
    return columns.transform_existing_columns(
        cleaning.replace_null_tokens(raw_df), cleaning.CUSTOMER_RULES
    )


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed order lines that have their keys and a valid timestamp, before deduplication."""
    return cleaning.get_valid_lines(DataFolder(spark, data_dir).read("raw_order_lines"))


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates within each batch of raw order lines."""
    return dedupe.drop_exact_duplicates(
        DataFolder(spark, data_dir).read("raw_order_lines"), "seq"
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customer master with the cleaned batches, giving the full input to a merge."""
    master_df = DataFolder(spark, data_dir).read("master_customers")
    return columns.union_all([master_df, clean_customers(spark, data_dir)])


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest master line, which is the one loaded into the warehouse."""
    return merging.get_latest_lines(
        DataFolder(spark, data_dir).read("master_order_lines")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cleaned order lines to the warehouse schema, dropping extra columns and leaving customer_id null."""
    return columns.conform_to_schema(clean_orders(spark, data_dir), ORDER_TYPES)


def join_orders_by_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each master line to every customer with its mobile number, as the files profile does."""
    customers, lines = DataFolder(spark, data_dir).masters()
    return matching.with_matching_customers(lines, customers).select(
        *lines.columns, "customer_id", "region"
    )


def resolve_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each master line to the warehouse customer who currently owns its mobile number."""
    data_folder = DataFolder(spark, data_dir)
    lines = data_folder.read("master_order_lines")
    return matching.with_owner(lines, data_folder.read("warehouse_customers")).select(
        *lines.columns, "customer_id"
    )


def join_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse orders that have a known customer, with that customer's region."""
    return matching.orders_with_region(DataFolder(spark, data_dir).warehouse()).select(
        *ORDER_TYPES, "region"
    )


def drop_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master orders that match a customer by mobile number and so feed the customer and region KPIs."""
    return matching.orders_by_holder(DataFolder(spark, data_dir).masters()).dropna(
        subset="customer_id"
    )


def filter_trailing_days(
    spark: SparkSession, data_dir: str, as_of: datetime | None = SEPTEMBER_CLOSE
) -> DataFrame:
    """Return warehouse orders in the top-spenders trailing window, including future-dated orders."""
    return (
        DataFolder(spark, data_dir)
        .read("warehouse_orders")
        .filter(placed_since(trailing_cutoff(as_of)))
    )


def _mobile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.totals_by_mobile(
        matching.orders_by_mobile(
            DataFolder(spark, data_dir).read("master_order_lines")
        )
    )


def count_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per mobile number, regardless of how many lines they have."""
    return _mobile_totals(spark, data_dir).select("mobile_number", "order_count")


def sum_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per mobile number, counting each order's total once."""
    return _mobile_totals(spark, data_dir).select("mobile_number", "revenue")


def filter_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mobile numbers with more than one order, whether or not they match a customer."""
    return count_distinct_orders(spark, data_dir).filter(F.col("order_count") > 1)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per mobile number, sorted by mobile number."""
    return _mobile_totals(spark, data_dir).orderBy("mobile_number")


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per mobile number, sorted by revenue descending."""
    return _mobile_totals(spark, data_dir).orderBy(
        ranking.ranking_order("revenue", "mobile_number")
    )


def top_k(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the largest warehouse orders. Check these first when a ranking looks wrong."""
    orders = DataFolder(spark, data_dir).read("warehouse_orders")
    return ranking.top_k(
        orders, ranking.ranking_order("total_amount", "order_id"), limit
    )
