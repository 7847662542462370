"""Match orders to customers and aggregate SKU lines to order level.

An order line identifies its buyer only by mobile number, which several customers may share. A null or
empty mobile number never matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import money_sum, zero_if_null
from tillbook.operators.columns import conform_to_schema, union_with_label
from tillbook.operators.skew import detect_hot_keys, lookup
from tillbook.schema import CUSTOMER_TYPES, Masters, Warehouse


def has_mobile() -> Column:
    """Return a predicate that selects rows with a non-null, non-empty mobile number."""
    return F.col("mobile_number") != ""


def mobile_holders(customers: DataFrame) -> DataFrame:
    """Return mobile_number, customer_id and region for every customer with a mobile number."""
    matchable = conform_to_schema(customers, CUSTOMER_TYPES).filter(has_mobile())
    return matchable.select("mobile_number", "customer_id", "region")


def resolve_mobile_owners(customers: DataFrame) -> DataFrame:
    """Return one row per mobile number with its owner (the maximum ``customer_id``) and ``customer_count``."""
    return (
        customers.filter(has_mobile())
        .groupBy("mobile_number")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.count("*").alias("customer_count"),
        )
    )


def find_reassigned_mobiles(
    old_customers: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Return mobile numbers whose owner differs between the tables, with old_customer_id and new_customer_id."""

    def aggregate_owner_id(state: str) -> Column:
        return F.max(F.when(F.col("state") == state, F.col("customer_id"))).alias(
            f"{state}_customer_id"
        )

    return (
        union_with_label("state", {"old": old_customers, "new": new_customers})
        .filter(has_mobile())
        .groupBy("mobile_number")
        .agg(aggregate_owner_id("old"), aggregate_owner_id("new"))
        .filter(~F.col("old_customer_id").eqNullSafe(F.col("new_customer_id")))
    )


def _join_on_mobile(
    df: DataFrame, lookup_df: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    salt_cols = [name for name in ("order_id", "row_no") if name in df.columns]
    return lookup(
        df,
        lookup_df,
        "mobile_number",
        "left",
        spread_by=salt_cols,
        keyed_like=keyed_like,
    )


def with_buyer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``buyer`` to each order row: its mobile number if that matches a customer, otherwise null."""
    known_mobiles = customers.filter(has_mobile()).select("mobile_number").distinct()
    return _join_on_mobile(
        df, known_mobiles.withColumn("buyer", F.col("mobile_number"))
    )


def with_matching_customers(
    df: DataFrame, customers: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Left join order rows to customers on mobile number, producing one row per matching customer.

    The customer side can also be skewed, e.g. by a placeholder number. For those keys, the customers are salted.
    """
    matchable = mobile_holders(customers)
    is_hot = detect_hot_keys(matchable, ["mobile_number"])
    if is_hot is None:
        return _join_on_mobile(df, matchable, keyed_like)
    hot_matches = lookup(
        matchable.filter(is_hot),
        df.filter(is_hot),
        "mobile_number",
        spread_by="customer_id",
    )
    return _join_on_mobile(
        df.filter(~is_hot), matchable.filter(~is_hot), keyed_like
    ).unionByName(hot_matches)


def with_owner(
    df: DataFrame, customers: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Add the columns of ``resolve_mobile_owners`` to each order row, null if its mobile number is unmatched."""
    return _join_on_mobile(df, resolve_mobile_owners(customers), keyed_like)


def orders_with_region(warehouse: Warehouse) -> DataFrame:
    """Return warehouse orders that have a known customer, with that customer's current region."""
    regions = warehouse.customers.select("customer_id", "region")
    return lookup(warehouse.orders, regions, "customer_id", spread_by="order_id")


def order_time_and_total(amount_col: str = "total_amount") -> list[Column]:
    """Return order-level aggregates: the latest timestamp and the maximum amount, treating null amounts as 0."""
    return [
        F.max("order_date_time").alias("order_date_time"),
        F.max(zero_if_null(amount_col)).alias("order_total"),
    ]


def orders_by_mobile(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate lines by order, mobile number and any ``extra_keys``.

    A customer has one mobile number, so the orders for that number are exactly that customer's orders.
    Totals can be computed per number and joined to customers afterwards, which avoids join fan-out
    on shared numbers.
    """
    return lines.groupBy("order_id", "mobile_number", *extra_keys).agg(
        *order_time_and_total()
    )


def totals_by_mobile(orders: DataFrame) -> DataFrame:
    """Compute order_count, revenue and last_order_time per mobile number from ``orders_by_mobile`` output."""
    return orders.groupBy("mobile_number").agg(
        F.count("*").alias("order_count"),
        money_sum("order_total").alias("revenue"),
        F.max("order_date_time").alias("last_order_time"),
    )


def orders_by_holder(masters: Masters) -> DataFrame:
    """Return one row per order and matching customer, plus one for the order's unmatched lines.

    Lines are aggregated before the join fans out on shared mobile numbers, so the copies are never shuffled.
    """
    lines = with_buyer(masters.lines, masters.customers)
    orders = lines.groupBy("order_id", F.col("buyer").alias("mobile_number")).agg(
        *order_time_and_total()
    )
    customer_orders = with_matching_customers(orders, masters.customers, masters.lines)
    return customer_orders.select(
        "order_id", "customer_id", "order_date_time", "order_total", "region"
    )


def orders_by_owner(masters: Masters) -> DataFrame:
    """Return one row per order and mobile number owner. Null amounts stay null."""
    return (
        with_owner(masters.lines, masters.customers)
        .groupBy("order_id", "customer_id")
        .agg(
            F.count("*").alias("line_count"), F.max("total_amount").alias("order_total")
        )
    )
