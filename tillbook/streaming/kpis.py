"""Streaming jobs that incrementally maintain the four KPIs, using the rules of the files profile.

The initial master tables are aggregated once, with the first increment. After that, a job aggregates only
the orders and customers affected by an increment, and applies the deltas to its stored state.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    REPORT_TIME,
    month_label,
    placed_since,
    trailing_cutoff,
    timestamp_ntz_literal,
)
from tillbook.kpis.files import top_spenders
from tillbook.operators.cleaning import get_valid_lines
from tillbook.operators.columns import union_with_label, union_all
from tillbook.operators.matching import (
    has_mobile,
    mobile_holders,
    order_time_and_total,
    orders_by_mobile,
)
from tillbook.operators.membership import anti_join
from tillbook.operators.ranking import ranking_order, top_k_per_group
from tillbook.operators.skew import lookup
from tillbook.runtime import create_small_dataframe
from tillbook.schema import CUSTOMER_TYPES, LINE_TYPES, Masters
from tillbook.sources.snapshots import Draft
from tillbook.streaming.changes import apply_customer_increment, apply_line_increment

MONTHLY_TRENDS = "monthly_trends"
REGIONAL_REVENUE = "regional_revenue"
ANNOUNCEMENTS = "repeat_announcements"
TOP_CUSTOMERS = "top_customers"

_MOBILE_REVENUE = "mobile_revenue"
_MOBILE_HOLDERS = "mobile_holders"
_MOBILE_ORDER_COUNTS = "mobile_standings"
_RECENT_ORDERS = "recent_orders"
_TOP_CUSTOMERS_SCHEMA = (
    "position int, customer_id string, total_spend double, cutoff timestamp_ntz"
)


def _read_state(draft: Draft, table: str) -> list[DataFrame]:
    """Return a state table as a single-element list, or an empty list on the first increment."""
    return [draft.read(table)] if table in draft else []


def update_monthly_trends(draft: Draft, raw: DataFrame, opening: Masters) -> None:
    """Update monthly order counts: retract each affected order from its old month and add it to its current one."""
    orders_df = (
        apply_line_increment(draft, raw, opening.lines)
        .rows.groupBy("order_id", "sign")
        .agg(*order_time_and_total())
    )
    deltas_df = orders_df.select(
        month_label("order_date_time").alias("month"),
        F.col("sign").alias("orders_count"),
    )
    by_month = union_all([deltas_df, *_read_state(draft, MONTHLY_TRENDS)]).groupBy(
        "month"
    )
    draft.write(
        MONTHLY_TRENDS,
        by_month.agg(F.sum("orders_count").alias("orders_count")).filter(
            "orders_count > 0"
        ),
    )


def raw_stream(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Union raw customers and raw order lines into one stream, with ``entity`` as the discriminator column."""
    return union_with_label("entity", {"customer": customers, "order_line": lines})


def _attribute_revenue_to_regions(
    holders_df: DataFrame, revenue_df: DataFrame
) -> DataFrame:
    return holders_df.join(revenue_df, "mobile_number").select(
        "region",
        (F.col("orders") * F.col("holders")).alias("credited_orders"),
        (F.col("amount") * F.col("holders")).alias("exact_revenue"),
    )


def _apply_deltas(
    draft: Draft, table: str, deltas_df: DataFrame, *measures: str
) -> DataFrame:
    """Apply signed deltas to a table of running totals per mobile number, and return the checkpointed deltas."""
    any_nonzero = " OR ".join(f"{measure} != 0" for measure in measures)
    deltas_df = draft.checkpoint(f"{table}.steps", deltas_df.filter(any_nonzero))

    def merge_totals(*existing_dfs: DataFrame) -> DataFrame:
        grouped = union_all([*existing_dfs, deltas_df]).groupBy(
            deltas_df.drop(*measures).columns
        )
        return grouped.agg(
            *(F.sum(measure).alias(measure) for measure in measures)
        ).filter(any_nonzero)

    draft.rewrite(table, "mobile_number", deltas_df, merge_totals)
    return deltas_df


def update_regional_revenue(draft: Draft, raw: DataFrame, opening: Masters) -> None:
    """Update regional revenue from an increment of ``raw_stream``.

    A region's revenue is the sum, over mobile numbers, of the number's customer count in that region times
    its revenue. Both factors are stored per mobile number. The product changes by each factor's delta times
    the new value of the other, minus the product of the two deltas.
    """
    raw_customers_df = raw.filter(F.col("entity") == "customer").drop(
        "entity", *LINE_TYPES.keys() - CUSTOMER_TYPES
    )
    raw_lines_df = raw.filter(F.col("entity") == "order_line").drop(
        "entity", *CUSTOMER_TYPES.keys() - LINE_TYPES
    )

    def apply_holder_deltas() -> DataFrame:
        holders_df = apply_customer_increment(
            draft, raw_customers_df, opening.customers
        ).rows.filter(has_mobile())
        deltas_df = holders_df.groupBy("mobile_number", "region").agg(
            F.sum("sign").alias("holders")
        )
        return _apply_deltas(draft, _MOBILE_HOLDERS, deltas_df, "holders")

    def apply_revenue_deltas() -> DataFrame:
        orders_df = orders_by_mobile(
            apply_line_increment(draft, raw_lines_df, opening.lines).rows, "sign"
        )
        deltas_df = orders_df.groupBy("mobile_number").agg(
            F.sum("sign").alias("orders"),
            F.sum(F.col("sign") * F.col("order_total")).alias("amount"),
        )
        return _apply_deltas(draft, _MOBILE_REVENUE, deltas_df, "orders", "amount")

    holder_deltas_df, revenue_deltas_df = draft.together(
        apply_holder_deltas, apply_revenue_deltas
    )
    terms = [
        _attribute_revenue_to_regions(
            draft.lookup(_MOBILE_HOLDERS, revenue_deltas_df, "mobile_number"),
            revenue_deltas_df,
        ),
        _attribute_revenue_to_regions(
            holder_deltas_df,
            draft.lookup(_MOBILE_REVENUE, holder_deltas_df, "mobile_number"),
        ),
        _attribute_revenue_to_regions(
            holder_deltas_df.withColumn("holders", -F.col("holders")), revenue_deltas_df
        ),
        *_read_state(draft, REGIONAL_REVENUE),
    ]
    totals_df = (
        union_all(terms)
        .groupBy("region")
        .agg(
            F.sum("credited_orders").alias("credited_orders"),
            F.sum("exact_revenue").alias("exact_revenue"),
        )
        .filter("credited_orders > 0")
    )
    draft.write(
        REGIONAL_REVENUE,
        totals_df.withColumn("revenue", F.col("exact_revenue").cast("double")),
    )


def _limit_to_two_orders_per_mobile(lines: DataFrame) -> DataFrame:
    """Return up to two distinct order ids per mobile number."""
    order_ids = F.array_distinct(F.array(F.min("order_id"), F.max("order_id")))
    return lines.groupBy("mobile_number").agg(F.explode(order_ids).alias("order_id"))


def _count_orders_per_mobile(mobile_orders_df: DataFrame) -> DataFrame:
    """Count ``orders`` and ``prior_orders`` per mobile number, capped at two; ``since`` is when the count was reached.

    Orders from the initial master table have no date and sort first.
    """
    first_seen = F.when(F.count("since") == F.count("*"), F.min("since")).alias("since")
    orders_df = (
        mobile_orders_df.filter(has_mobile())
        .groupBy("mobile_number", "order_id")
        .agg(first_seen)
    )
    return (
        top_k_per_group(orders_df, ["mobile_number"], ["since", "order_id"], 2)
        .groupBy("mobile_number")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("since").isNull()).alias("prior_orders"),
            F.max("since").alias("since"),
            F.max("order_id").alias("order_id"),
        )
    )


def announce_repeat_customers(draft: Draft, raw: DataFrame, opening: Masters) -> None:
    """Emit the customers whose second order arrives in this increment. Batches must arrive in order.

    The state has one row per mobile number. It is final once it reaches two orders, so no customer is emitted twice.
    """
    orders_df = get_valid_lines(raw).select(
        "mobile_number", "order_id", F.col("batch_date").alias("since")
    )
    is_repeat = F.col("orders") == 2
    if _MOBILE_ORDER_COUNTS in draft:
        orders_df = draft.checkpoint("credits", orders_df)
        state_df = draft.lookup(_MOBILE_ORDER_COUNTS, orders_df, "mobile_number")
        previous_df = state_df.filter(~is_repeat).select(orders_df.columns)
        orders_df = lookup(
            orders_df,
            state_df.filter(is_repeat),
            "mobile_number",
            "left_anti",
            spread_by="order_id",
        )
    else:
        previous_df = _limit_to_two_orders_per_mobile(opening.lines)
    updated_df = draft.upsert(
        _MOBILE_ORDER_COUNTS,
        _count_orders_per_mobile(union_all([orders_df, previous_df])),
        "mobile_number",
    )
    newly_repeat_df = updated_df.filter(is_repeat & (F.col("prior_orders") < 2))
    events_df = lookup(
        mobile_holders(opening.customers),
        newly_repeat_df,
        "mobile_number",
        spread_by="customer_id",
    )
    draft.append(
        ANNOUNCEMENTS,
        events_df.select(
            "customer_id", "prior_orders", F.col("since").alias("repeat_since")
        ),
    )


def _advance_cutoff(draft: Draft, raw: DataFrame) -> datetime | None:
    """Record the latest batch date seen so far, and return the window cutoff for the next day's report."""
    batch_dates = [
        draft.notes.get("last_batch"),
        raw.agg(F.max("batch_date").cast("string")).first()[0],
    ]
    last_batch = draft.notes["last_batch"] = max(
        filter(None, batch_dates), default=None
    )
    if last_batch is None:
        return None
    return trailing_cutoff(
        datetime.combine(
            date.fromisoformat(last_batch) + timedelta(days=1), REPORT_TIME
        )
    )


def update_top_customers(
    draft: Draft, raw: DataFrame, opening: Masters, limit: int = 10
) -> None:
    """Advance the 30-day sliding window to the latest batch, and rank its top customers by spend.

    The window only moves forward, so expired orders are evicted from the state.
    """
    cutoff = _advance_cutoff(draft, raw)
    if cutoff is None:
        draft.write(
            TOP_CUSTOMERS,
            create_small_dataframe(raw.sparkSession, [], _TOP_CUSTOMERS_SCHEMA),
        )
        return
    candidate_ids_df = None
    if _RECENT_ORDERS not in draft:
        in_window_df = (
            opening.lines.filter(placed_since(cutoff)).select("order_id").distinct()
        )
        candidate_ids_df = draft.checkpoint("orders_that_may_count", in_window_df)
    changes = apply_line_increment(draft, raw, opening.lines, candidate_ids_df)
    unaffected_dfs = [
        anti_join(df, changes.keys, "order_id")
        for df in _read_state(draft, _RECENT_ORDERS)
    ]
    orders_df = union_all([orders_by_mobile(changes.after), *unaffected_dfs])
    recent_df = draft.write(_RECENT_ORDERS, orders_df.filter(placed_since(cutoff)))
    rank = F.row_number().over(
        Window.orderBy(ranking_order("total_spend", "customer_id"))
    )
    top_df = top_spenders(recent_df, opening.customers, limit)
    draft.write(
        TOP_CUSTOMERS,
        top_df.select(
            rank.alias("position"), "*", timestamp_ntz_literal(cutoff).alias("cutoff")
        ),
    )
