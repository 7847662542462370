"""Previews of column transformation rules: each distinct ``value`` in a data folder, its ``result`` and row count.

Use them to inspect a rule's effect on real source data, before or after changing the rule.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import dates, numbers, parsing, text
from tillbook.periods import SEPTEMBER_CLOSE
from tillbook.sources.tables import DataFolder


def _preview_rule(
    df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    value_counts = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )
    return value_counts.select(
        "value", rule(F.col("value")).alias("result"), "row_count"
    )


def normalize_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview mobile numbers from raw order lines, normalised to digits."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("raw_order_lines"),
        "mobile_number",
        text.normalize_mobile,
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview raw customer names with leading and trailing whitespace removed."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("raw_customers"),
        "customer_name",
        text.strip_text,
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview raw customer names converted to title case."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("raw_customers"),
        "customer_name",
        text.title_case,
    )


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how numeric amounts are cast to strings for cleaning, using the master order lines."""
    lines = DataFolder(spark, data_dir).read("master_order_lines")
    amount_type = lines.schema["total_amount"].dataType
    return _preview_rule(
        lines, "total_amount", lambda amount: text.as_text(amount, amount_type)
    )


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview parsing of raw order timestamps; null means the line would be dropped."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("raw_order_lines"),
        "order_date_time",
        parsing.parse_time,
    )


def parse_timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a string round trip of master timestamps. Fails if the strict parser rejects any."""
    lines = DataFolder(spark, data_dir).read("master_order_lines")
    return _preview_rule(
        lines,
        "order_date_time",
        lambda ts: parsing.parse_time_strict(ts.cast("string")),
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview parsing of raw amounts; invalid or overflowing values become null."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("raw_order_lines"),
        "total_amount",
        parsing.parse_amount,
    )


def fill_missing_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview master amounts with nulls replaced by 0, as in the files profile."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("master_order_lines"),
        "total_amount",
        numbers.zero_if_null,
    )


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the reporting month of each warehouse order timestamp."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("warehouse_orders"),
        "order_date_time",
        dates.month_label,
    )


def trailing_cutoff(
    spark: SparkSession, data_dir: str, as_of: datetime | None = SEPTEMBER_CLOSE
) -> DataFrame:
    """Preview whether each warehouse order timestamp is at or after the cutoff 30 days before ``as_of``."""
    cutoff = dates.timestamp_ntz_literal(dates.trailing_cutoff(as_of))
    orders = DataFolder(spark, data_dir).read("warehouse_orders")
    return _preview_rule(orders, "order_date_time", lambda ts: ts >= cutoff).withColumn(
        "cutoff", cutoff
    )


def default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the report label of each warehouse region."""
    return _preview_rule(
        DataFolder(spark, data_dir).read("warehouse_customers"),
        "region",
        text.region_label,
    )
