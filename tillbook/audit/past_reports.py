"""Point-in-time backfill of the files profile's four KPIs as of each daily batch.

To avoid merging the master tables once per day, days are indexed from 0 and each row version has a validity
interval from ``since`` (inclusive) to ``until`` (exclusive). An order that no batch updates stays a single row,
regardless of the number of days.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    REPORT_TIME,
    month_label,
    trailing_cutoff,
    timestamp_ntz_literal,
)
from tillbook.functions.text import region_label
from tillbook.operators.cleaning import clean_customers, clean_lines
from tillbook.operators.columns import union_with_label, union_all
from tillbook.operators.dedupe import keep_latest_by_key
from tillbook.operators.matching import has_mobile, orders_by_mobile
from tillbook.operators.membership import semi_join
from tillbook.operators.merging import as_master_rows
from tillbook.operators.ranking import ranking_order, top_k_per_group
from tillbook.operators.skew import lookup
from tillbook.runtime import materialize
from tillbook.schema import (
    CUSTOMER_KEY,
    CUSTOMER_TYPES,
    LINE_KEY,
    LINE_TYPES,
    Masters,
    RawRows,
)

_VALIDITY_COLUMNS = ("since", "until")


def _explode_days() -> Column:
    return F.explode(F.sequence("since", F.col("until") - 1)).alias("day")


def _build_row_versions(
    master: DataFrame, cleaned: DataFrame, key: Sequence[str], batch_dates: list[date]
) -> DataFrame:
    """Return every end-of-day row version for each key, with its validity interval."""
    since = F.coalesce(
        F.array_position(F.lit(batch_dates).cast("array<date>"), F.col("batch_date"))
        - 1,
        F.lit(0),
    )
    versions = union_all([master, as_master_rows(cleaned)]).withColumn(
        "since", F.greatest(since, F.lit(0)).cast("int")
    )
    next_since = F.lead("since", default=len(batch_dates)).over(
        Window.partitionBy(*key).orderBy("since")
    )
    return (
        keep_latest_by_key(versions, [*key, "since"], ["batch_date", "row_no"])
        .withColumn("until", next_since)
        .filter("since < until")
    )


def _build_order_versions(lines: DataFrame, num_days: int) -> DataFrame:
    """Compute ``orders_by_mobile`` for each interval in which none of the order's lines changed."""
    changes = (
        lines.filter("since > 0")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("since")).alias("changes"))
    )
    change_days = F.coalesce("changes", F.array())
    order_intervals = F.zip_with(
        F.array_prepend(change_days, 0),
        F.array_append(change_days, num_days),
        lambda since, until: F.struct(since.alias("since"), until.alias("until")),
    )
    line_intervals = F.filter(
        order_intervals,
        lambda interval: interval["since"].between(F.col("since"), F.col("until") - 1),
    )
    lines_with_changes = lookup(
        lines, materialize(changes), "order_id", "left", spread_by="sku_id"
    )
    return orders_by_mobile(
        lines_with_changes.select(*LINE_TYPES, F.inline(line_intervals)),
        *_VALIDITY_COLUMNS,
    )


def _aggregate_over_intervals(df: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Sum ``measures`` and count the active rows per key and interval, omitting intervals with no active rows."""
    boundaries = (
        F.struct(F.col(bound).alias("day"), F.lit(sign).alias("sign"))
        for bound, sign in zip(_VALIDITY_COLUMNS, (1, -1))
    )
    measures["standing"], key_window = F.lit(1), Window.partitionBy(key).orderBy("day")
    return (
        df.select("*", F.inline(F.array(*boundaries)))
        .groupBy(key, "day")
        .agg(
            *(
                F.sum(F.col("sign") * measure).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            key,
            F.col("day").alias("since"),
            F.lead("day").over(key_window).alias("until"),
            *(F.sum(name).over(key_window).alias(name) for name in measures),
        )
        .filter("standing > 0")
    )


def _attribute_totals_to_customers(
    customers: DataFrame, mobile_totals: DataFrame
) -> DataFrame:
    """Join customers to their mobile number's totals, intersecting the two validity intervals."""
    totals = mobile_totals.withColumnsRenamed(
        {"since": "totals_since", "until": "totals_until"}
    )
    overlap = {
        "since": F.greatest("since", "totals_since"),
        "until": F.least("until", "totals_until"),
    }
    return (
        lookup(customers, totals, "mobile_number", spread_by="customer_id")
        .withColumns(overlap)
        .filter("since < until")
    )


def _compute_daily_totals(df: DataFrame, label: Column, value: Column) -> DataFrame:
    """Sum ``value`` per day and label, numbering each day's rows in label order."""
    totals = _aggregate_over_intervals(
        df.withColumn("label", label), "label", value=value
    ).select(_explode_days(), "label", "value")
    return totals.withColumn(
        "position", F.row_number().over(Window.partitionBy("day").orderBy("label"))
    )


def _count_orders_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders per ``month``. Only orders whose per-mobile rows span multiple months depend on ``customers``."""
    order_months = orders.select(
        "order_id",
        "mobile_number",
        *_VALIDITY_COLUMNS,
        month_label("order_date_time").alias("month"),
    )
    order_counts = materialize(
        order_months.groupBy("order_id", *_VALIDITY_COLUMNS)
        .agg(F.min("month").alias("first_month"), F.max("month").alias("month"))
        .groupBy(
            *_VALIDITY_COLUMNS,
            "month",
            F.when(
                F.col("first_month") < F.col("month"), F.struct("order_id", "since")
            ).alias("version"),
        )
        .agg(F.count("*").alias("orders"))
    )
    versions = order_months.withColumn("version", F.struct("order_id", "since"))
    multi_month_orders = materialize(
        semi_join(versions, order_counts.dropna(subset="version"), "version")
    )
    ownership_intervals = _aggregate_over_intervals(
        semi_join(customers, multi_month_orders, "mobile_number"), "mobile_number"
    )
    ownership_days = (
        ownership_intervals.select("mobile_number", _explode_days())
        .groupBy("mobile_number")
        .agg(F.collect_list("day").alias("held_on"))
    )
    matched_mobile = F.when(
        F.array_contains("held_on", F.col("day")), F.col("mobile_number")
    )
    multi_month_counts = (
        lookup(
            multi_month_orders,
            ownership_days,
            "mobile_number",
            "left",
            spread_by="order_id",
        )
        .select("*", _explode_days())
        .groupBy("order_id", "day", matched_mobile)
        .agg(F.max("month").alias("month"))
        .groupBy(
            F.col("day").alias("since"), (F.col("day") + 1).alias("until"), "month"
        )
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        order_counts.filter(F.col("version").isNull())
        .drop("version")
        .unionByName(multi_month_counts)
    )


def _rank_top_customers(
    orders: DataFrame, customers: DataFrame, batch_dates: list[date], limit: int
) -> DataFrame:
    cutoffs = [
        timestamp_ntz_literal(
            trailing_cutoff(datetime.combine(day + timedelta(days=1), REPORT_TIME))
        )
        for day in batch_dates
    ]
    qualifying_cutoffs = F.filter(
        F.array(*cutoffs).cast("array<timestamp_ntz>"),
        lambda cutoff: cutoff <= F.col("order_date_time"),
    )
    recent_orders = orders.withColumn(
        "until", F.least("until", F.size(qualifying_cutoffs))
    ).filter("since < until")
    customer_spend = _attribute_totals_to_customers(
        customers,
        _aggregate_over_intervals(
            recent_orders, "mobile_number", value=F.col("order_total")
        ),
    )
    # Prune before exploding: a row outside the top k for its exact interval cannot be in any day's top k.
    candidates = top_k_per_group(
        customer_spend, _VALIDITY_COLUMNS, ranking_order("value", "customer_id"), limit
    )
    daily_spend = candidates.select(
        _explode_days(), F.col("customer_id").alias("label"), "value"
    )
    return top_k_per_group(daily_spend, ["day"], ranking_order("value", "label"), limit)


def backfill_daily_reports(
    masters: Masters, raw: RawRows, limit: int = 10
) -> DataFrame:
    """Rebuild the report for the morning after each ``batch_date``, using only the data received by then.

    Rows match the dashboard, except that repeat customers are counted rather than listed.
    """
    batch_dates = sorted(
        day
        for (day,) in union_all(df.select("batch_date") for df in raw)
        .distinct()
        .collect()
    )
    customers = _build_row_versions(
        masters.customers, clean_customers(raw.customers), CUSTOMER_KEY, batch_dates
    )
    customers_with_mobile = materialize(
        customers.filter(has_mobile())
        .select(*CUSTOMER_TYPES, *_VALIDITY_COLUMNS)
        .drop("customer_name")
    )
    lines = materialize(
        _build_row_versions(
            masters.lines, clean_lines(raw.lines), LINE_KEY, batch_dates
        ).select(*LINE_TYPES, *_VALIDITY_COLUMNS)
    )
    orders = materialize(_build_order_versions(lines, len(batch_dates)))

    customer_totals = _attribute_totals_to_customers(
        customers_with_mobile,
        _aggregate_over_intervals(
            orders, "mobile_number", revenue=F.col("order_total")
        ),
    )
    aggregations = F.sum("revenue").alias("revenue"), F.count_if(
        F.col("standing") > 1
    ).alias("repeaters")
    region_totals = materialize(
        customer_totals.groupBy("region", *_VALIDITY_COLUMNS).agg(*aggregations)
    )
    revenue = _compute_daily_totals(region_totals, F.col("region"), F.col("revenue"))
    zero_counts = raw.lines.sparkSession.range(len(batch_dates)).selectExpr(
        "int(id) AS since", "int(id) + 1 AS until", "0 AS repeaters"
    )
    kpis = {
        "repeat_customers": _compute_daily_totals(
            union_all([region_totals, zero_counts]),
            F.lit(None).cast("string"),
            F.col("repeaters"),
        ),
        "monthly_trends": _compute_daily_totals(
            _count_orders_by_month(orders, customers_with_mobile),
            F.col("month"),
            F.col("orders"),
        ),
        "regional_revenue": revenue.withColumn("label", region_label(F.col("label"))),
        "top_customers": _rank_top_customers(
            orders, customers_with_mobile, batch_dates, limit
        ),
    }
    return union_with_label("kpi", kpis).select(
        F.lit(batch_dates).cast("array<date>")[F.col("day")].alias("batch_date"),
        "kpi",
        F.col("position").cast("bigint"),
        "label",
        F.col("value").cast("double"),
    )
