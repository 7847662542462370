"""Audits of how re-sent, corrected and duplicate orders affect previously reported figures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.numbers import weighted_count_if, money_sum, zero_if_null
from tillbook.operators.columns import union_with_label
from tillbook.operators.matching import (
    has_mobile,
    order_time_and_total,
    orders_by_mobile,
)
from tillbook.operators.membership import semi_join
from tillbook.operators.merging import upsert_line_batches
from tillbook.operators.running import sort_within_groups
from tillbook.operators.skew import with_group_totals
from tillbook.runtime import materialize
from tillbook.schema import LINE_KEY, ORDER_KEY, Masters

DOUBLE_SUBMIT_GAP = timedelta(seconds=600)


def find_stale_lines(master: DataFrame, raw: DataFrame) -> DataFrame:
    """Return lines left stale after upserting ``raw`` because a later batch re-sent their order without them.

    Only orders in the ``raw`` daily batches can have stale lines, so the upsert is limited to those orders.
    """
    merged = upsert_line_batches(semi_join(master, raw, "order_id"), raw)
    merged = materialize(
        merged.select(*LINE_KEY, "total_amount", "batch_date", "row_no")
    )
    latest_line = F.max(F.struct("batch_date", "row_no", "total_amount"))
    latest_batch_date = F.col("last.batch_date")
    latest_amount = F.col("last.total_amount")
    return (
        with_group_totals(merged, ORDER_KEY, {"last": latest_line})
        .filter(~F.col("batch_date").eqNullSafe(latest_batch_date))
        .select(
            "order_id",
            "sku_id",
            F.col("batch_date").alias("line_batch_date"),
            latest_batch_date.alias("last_sent"),
            "total_amount",
            latest_amount.alias("latest_amount"),
            (zero_if_null("total_amount") > zero_if_null(latest_amount)).alias(
                "inflates_total"
            ),
        )
    )


def _aggregate_month_transitions(
    lines_before: DataFrame, lines_after: DataFrame
) -> DataFrame:
    """Aggregate order counts and totals by (month_before, month_after); a month is null if the order is absent."""

    def aggregate_orders(lines: DataFrame, state: str) -> DataFrame:
        orders = lines.groupBy("order_id").agg(*order_time_and_total())
        month = month_start("order_date_time")
        total = F.col("order_total")
        return orders.select(
            "order_id", month.alias(f"month_{state}"), total.alias(f"total_{state}")
        )

    return (
        aggregate_orders(lines_before, "before")
        .join(aggregate_orders(lines_after, "after"), "order_id", "full")
        .groupBy("month_before", "month_after")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_before").alias("total_before"),
            F.sum("total_after").alias("total_after"),
        )
    )


def compute_monthly_restatement(
    lines_before: DataFrame, lines_after: DataFrame
) -> DataFrame:
    """Compare monthly orders and revenue across two master table versions, counting orders that changed month."""

    def in_month(state: str) -> Column:
        return F.col(f"month_{state}") == F.col("month")

    transitions = _aggregate_month_transitions(lines_before, lines_after)
    affected_months = F.array_distinct(
        F.array_compact(F.array("month_before", "month_after"))
    )
    return (
        transitions.withColumn("month", F.explode(affected_months))
        .groupBy("month")
        .agg(
            weighted_count_if(in_month("before"), "orders").alias("orders_before"),
            weighted_count_if(in_month("after"), "orders").alias("orders_after"),
            weighted_count_if(F.col("month_before").isNull(), "orders").alias(
                "orders_new"
            ),
            weighted_count_if(~in_month("before"), "orders").alias("orders_moved_in"),
            weighted_count_if(~in_month("after"), "orders").alias("orders_moved_out"),
            money_sum(F.when(in_month("before"), F.col("total_before"))).alias(
                "revenue_before"
            ),
            money_sum(F.when(in_month("after"), F.col("total_after"))).alias(
                "revenue_after"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def compute_regional_restatement(before: Masters, after: Masters) -> DataFrame:
    """Compare regional revenue across two versions of the master tables and split the change into two effects.

    ``customer_effect`` is the impact of new customers, region changes and mobile number changes on existing orders.
    ``order_effect`` is the additional impact of new and corrected orders.
    """
    is_before = F.col("state") == "before"
    customer_counts = (
        union_with_label(
            "state", {"before": before.customers, "after": after.customers}
        )
        .filter(has_mobile())
        .groupBy("mobile_number", "region")
        .agg(
            F.count_if(is_before).alias("old_holders"),
            F.count_if(~is_before).alias("new_holders"),
        )
    )
    revenue = (
        orders_by_mobile(
            union_with_label("state", {"before": before.lines, "after": after.lines}),
            "state",
        )
        .groupBy("mobile_number")
        .agg(
            money_sum(F.when(is_before, F.col("order_total"))).alias("old_revenue"),
            money_sum(F.when(~is_before, F.col("order_total"))).alias("new_revenue"),
        )
    )
    old_customer_count = F.col("old_holders")
    new_customer_count = F.col("new_holders")
    old_revenue = F.col("old_revenue")
    new_revenue = F.col("new_revenue")
    return (
        customer_counts.join(revenue, "mobile_number")
        .groupBy("region")
        .agg(
            money_sum(old_customer_count * old_revenue).alias("revenue_before"),
            money_sum((new_customer_count - old_customer_count) * old_revenue).alias(
                "customer_effect"
            ),
            money_sum(new_customer_count * (new_revenue - old_revenue)).alias(
                "order_effect"
            ),
            money_sum(new_customer_count * new_revenue).alias("revenue_after"),
        )
    )


def find_duplicate_submissions(
    orders: DataFrame, max_gap: timedelta = DOUBLE_SUBMIT_GAP
) -> DataFrame:
    """Return orders placed within ``max_gap`` of a previous order with the same mobile number and amount.

    Each row includes the IDs of the previous order and of the first order in its chain of duplicates.
    """
    candidates = (
        orders.select("order_id", "mobile_number", "order_date_time", "total_amount")
        .dropna()
        .filter(has_mobile())
    )
    sort_columns = ["order_date_time", "order_id"]
    current_order = F.struct(*sort_columns)
    is_duplicate = F.col("order_date_time") <= F.col(
        "previous.order_date_time"
    ) + F.lit(max_gap)
    return (
        sort_within_groups(candidates, ["mobile_number", "total_amount"], sort_columns)
        .max_before(previous=current_order)
        .running_max(first=F.when(is_duplicate, None).otherwise(current_order))
        .rows.filter(is_duplicate)
        .select(
            *candidates.columns,
            F.col("previous.order_id").alias("previous_order_id"),
            F.col("first.order_id").alias("first_order_id"),
        )
    )
