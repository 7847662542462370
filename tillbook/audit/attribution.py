"""Audits of revenue that is unmatched, double-counted or misattributed when joining on mobile number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.numbers import money_sum, zero_if_null
from tillbook.functions.text import subscriber_number
from tillbook.operators.matching import (
    find_reassigned_mobiles,
    has_mobile,
    order_time_and_total,
    orders_by_mobile,
    totals_by_mobile,
    with_owner,
)
from tillbook.operators.merging import get_arrival_columns, get_latest_lines
from tillbook.operators.skew import lookup
from tillbook.schema import MONEY_SUM, Masters, Warehouse


def _reported_revenue() -> Column:
    return money_sum(F.col("order_total") * F.col("customer_count"))


def find_profile_mismatches(masters: Masters) -> DataFrame:
    """Return orders whose revenue, timestamp or customer count differs between the two KPI profiles."""
    line_struct = F.struct(
        *get_arrival_columns(masters.lines), "order_date_time", "total_amount"
    )
    by_mobile = masters.lines.groupBy("order_id", "mobile_number").agg(
        *order_time_and_total(), F.max(line_struct).alias("last")
    )
    is_matched = F.col("last.customer_id").isNotNull()
    profile_comparison = (
        with_owner(by_mobile, masters.customers, masters.lines)
        .groupBy("order_id")
        .agg(
            zero_if_null(F.sum("customer_count")).alias("files_customers"),
            _reported_revenue().alias("files_revenue"),
            F.max("order_date_time").alias("files_time"),
            F.max(F.col("last").withField("customer_id", F.col("customer_id"))).alias(
                "last"
            ),
        )
        .withColumns(
            {
                "warehouse_customer_id": F.col("last.customer_id"),
                "warehouse_revenue": zero_if_null(
                    F.when(is_matched, F.col("last.total_amount"))
                ).cast(MONEY_SUM),
                "warehouse_time": F.col("last.order_date_time"),
            }
        )
    )
    return profile_comparison.filter(
        (F.col("files_revenue") != F.col("warehouse_revenue"))
        | (F.col("files_time") != F.col("warehouse_time"))
        | (F.col("files_customers") != is_matched.cast("bigint"))
    ).drop("last")


def reconcile_revenue(masters: Masters) -> DataFrame:
    """Reconcile each month's sum of line amounts with its reported revenue."""
    by_mobile = masters.lines.groupBy("order_id", "mobile_number").agg(
        *order_time_and_total(), F.sum("total_amount").alias("line_sum")
    )
    orders = (
        with_owner(by_mobile, masters.customers, masters.lines)
        .groupBy("order_id")
        .agg(
            *order_time_and_total("order_total"),
            F.sum("line_sum").alias("line_sum"),
            _reported_revenue().alias("reported_revenue"),
            (F.count("customer_count") == 0).alias("is_unmatched"),
        )
    )
    attribution_gap = (
        F.col("reported_revenue") + F.col("unmatched_sum") - F.col("order_sum")
    )
    return (
        orders.groupBy(month_start("order_date_time").alias("month"))
        .agg(
            F.count("*").alias("orders_count"),
            money_sum("line_sum").alias("line_sum"),
            money_sum("order_total").alias("order_sum"),
            money_sum(F.when(F.col("is_unmatched"), F.col("order_total"))).alias(
                "unmatched_sum"
            ),
            money_sum("reported_revenue").alias("reported_revenue"),
        )
        .withColumns(
            {
                "month": month_label("month"),
                "attribution_gap": attribution_gap.cast(MONEY_SUM),
            }
        )
    )


def find_unmatched_mobiles(masters: Masters) -> DataFrame:
    """Return mobile numbers with orders but no customer, suggesting a match by subscriber number."""
    subscriber = subscriber_number("mobile_number").alias("subscriber")
    candidates = masters.customers.groupBy(subscriber).agg(
        F.count("*").alias("candidate_count"),
        F.max("customer_id").alias("suggested_customer_id"),
    )
    mobile_totals = totals_by_mobile(orders_by_mobile(masters.lines))
    customer_mobiles = (
        masters.customers.filter(has_mobile()).select("mobile_number").distinct()
    )
    joined = mobile_totals.join(
        customer_mobiles.withColumn("held", F.lit(True)), "mobile_number", "left"
    )
    unmatched = joined.filter(F.col("held").isNull()).select("*", subscriber)
    return (
        lookup(
            unmatched,
            candidates,
            "subscriber",
            "left",
            spread_by="mobile_number",
            keyed_like=masters.lines.select(subscriber),
        )
        .withColumn("candidate_count", zero_if_null("candidate_count"))
        .drop("subscriber", "held")
    )


def find_shared_mobiles(masters: Masters) -> DataFrame:
    """Return mobile numbers shared by multiple customers, with the revenue the files profile overcounts."""
    shared = (
        masters.customers.filter(has_mobile())
        .groupBy("mobile_number")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_distinct("region").alias("region_count"),
            F.max("customer_id").alias("resolved_customer_id"),
        )
        .filter(F.col("customer_count") > 1)
    )
    mobile_totals = totals_by_mobile(orders_by_mobile(masters.lines))
    revenue = zero_if_null("revenue").cast(MONEY_SUM)
    return shared.join(mobile_totals, "mobile_number", "left").select(
        *shared.columns,
        zero_if_null("order_count").alias("order_count"),
        revenue.alias("revenue"),
        (revenue * (F.col("customer_count") - 1))
        .cast(MONEY_SUM)
        .alias("overcounted_revenue"),
    )


def _classify_customer_change(old_id: Column, new_id: Column) -> Column:
    return (
        F.when(new_id.isNull(), "lost")
        .when(old_id.isNull(), "gained")
        .otherwise("moved")
        .alias("change")
    )


def find_reassigned_orders(
    lines: DataFrame, old_customers: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Return orders that a load would attribute differently after the customer update."""
    old_id = F.col("old_customer_id")
    new_id = F.col("new_customer_id")
    reassigned_mobiles = find_reassigned_mobiles(old_customers, new_customers)
    orders = get_latest_lines(lines).select("order_id", "mobile_number", "total_amount")
    affected = lookup(
        orders,
        reassigned_mobiles,
        "mobile_number",
        spread_by="order_id",
        keyed_like=lines,
    )
    return affected.select(
        *orders.columns, old_id, new_id, _classify_customer_change(old_id, new_id)
    )


def find_stale_customer_links(warehouse: Warehouse) -> DataFrame:
    """Return warehouse orders whose stored customer is not the current owner of their mobile number.

    A load only re-resolves orders in the master tables, so all others keep their previously assigned customer.
    """
    stored_id = F.col("stored_customer_id")
    owner_id = F.col("customer_id")
    orders = warehouse.orders.withColumnRenamed("customer_id", "stored_customer_id")
    return (
        with_owner(orders, warehouse.customers)
        .filter(~stored_id.eqNullSafe(owner_id))
        .select(
            "order_id",
            "mobile_number",
            "total_amount",
            stored_id,
            owner_id.alias("owner_customer_id"),
            _classify_customer_change(stored_id, owner_id),
        )
    )
