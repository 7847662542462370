"""SCD Type 2 customer history, which the master table does not retain, and point-in-time revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, month_label, month_start
from tillbook.functions.numbers import money_sum
from tillbook.operators.columns import union_all
from tillbook.operators.dedupe import keep_latest_by_key
from tillbook.operators.matching import has_mobile
from tillbook.schema import CUSTOMER_TYPES

_TRACKED_COLUMNS = ("customer_name", "mobile_number", "region")


def customer_versions(master: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Build customer versions, each valid from its batch date (inclusive) to the next change (exclusive).

    Each batch is first deduplicated to the latest row per customer, so a window has at most one row per day.
    """
    daily_latest = keep_latest_by_key(cleaned, ["customer_id", "batch_date"], ["seq"])
    states = union_all([master, daily_latest]).select(
        *CUSTOMER_TYPES, F.col("batch_date").alias("valid_from")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    attributes = F.struct(*_TRACKED_COLUMNS)
    return (
        states.withColumn(
            "is_change", ~attributes.eqNullSafe(F.lag(attributes).over(customer_window))
        )
        .filter("is_change")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version"),
            *_TRACKED_COLUMNS,
            "valid_from",
            F.lead("valid_from").over(customer_window).alias("valid_to"),
        )
    )


def compute_point_in_time_revenue(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute monthly orders and revenue by the region of the mobile number's owner on the order date.

    Orders are pre-aggregated per number and day, and versions deduplicated per number and validity period.
    The date range therefore bounds the rows per key on both sides of the range join, even for hot keys.
    """
    daily_totals = orders.groupBy(
        "mobile_number", day_of("order_date_time").alias("day")
    ).agg(F.count("*").alias("orders_count"), F.sum("total_amount").alias("revenue"))
    ownership_periods = (
        versions.filter(has_mobile())
        .groupBy("mobile_number", "valid_from", "valid_to")
        .agg(F.max(F.struct("customer_id", "region")).alias("holder"))
    )
    day = F.col("day")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    return (
        daily_totals.join(ownership_periods, "mobile_number")
        .filter(
            (valid_from.isNull() | (valid_from <= day))
            & (valid_to.isNull() | (valid_to > day))
        )
        .groupBy(*daily_totals.columns)
        .agg(F.max("holder").alias("holder"))
        .groupBy(
            month_start(day).alias("month"), F.col("holder.region").alias("region")
        )
        .agg(
            F.sum("orders_count").alias("orders_count"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("month", month_label("month"))
    )
