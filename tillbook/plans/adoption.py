"""Adopt existing tables as the warehouse after validating key and length constraints.

The KPIs rely on those keys: a table with one row per SKU line would count each order's total several times.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import LoadRefused
from tillbook.operators.columns import conform_to_schema, union_with_label
from tillbook.operators.constraints import is_too_long
from tillbook.operators.skew import lookup, with_group_totals
from tillbook.plans.load import CUSTOMERS, ORDERS, create_warehouse, replace_orders
from tillbook.runtime import create_small_dataframe
from tillbook.schema import CUSTOMER_TYPES, ORDER_TYPES, Warehouse
from tillbook.sources.snapshots import Draft, Snapshot, Store

log = logging.getLogger(__name__)

VIOLATION_TYPES = ("bad_key", "orphan", "too_long")


def _conform_to_warehouse_schema(source: Warehouse) -> Warehouse:
    return Warehouse(
        conform_to_schema(source.customers, CUSTOMER_TYPES),
        conform_to_schema(source.orders, ORDER_TYPES),
    )


def _with_table_violations(df: DataFrame, key: str) -> DataFrame:
    is_invalid_key = F.col(key).isNull() | (F.col("copies") > 1)
    with_counts = with_group_totals(df, [key], {"copies": F.count("*")})
    return with_counts.select(
        *df.columns,
        is_invalid_key.alias("bad_key"),
        is_too_long(df.columns).alias("too_long"),
    )


def find_invalid_rows(source: Warehouse) -> DataFrame:
    """Return source rows with any of the ``VIOLATION_TYPES``. All rows sharing a duplicate key are invalid."""
    customers, orders = _conform_to_warehouse_schema(source)
    known_ids = customers.select(
        "customer_id", F.lit(True).alias("is_known")
    ).distinct()
    joined_orders = lookup(
        _with_table_violations(orders, "order_id"),
        known_ids,
        "customer_id",
        "left",
        spread_by=orders.columns,
        keyed_like=orders,
    )
    tables = {
        CUSTOMERS: _with_table_violations(customers, "customer_id").withColumn(
            "orphan", F.lit(False)
        ),
        ORDERS: joined_orders.withColumn(
            "orphan", F.col("customer_id").isNotNull() & F.col("is_known").isNull()
        ),
    }
    return (
        union_with_label("table_name", tables)
        .drop("is_known")
        .filter(" OR ".join(VIOLATION_TYPES))
    )


def adopt_warehouse(source: Warehouse, store: Store) -> Snapshot:
    """Replace both warehouse tables with the source tables, or raise ``LoadRefused`` and change neither."""
    customers, orders = _conform_to_warehouse_schema(source)

    def replace_tables(draft: Draft) -> None:
        rejected = draft.stage("refused_rows", find_invalid_rows(source))
        if rejected.rows:
            raise LoadRefused(
                rejected.rows,
                store.locate(rejected.folders[0]),
                "break a key or a length limit",
            )
        draft.together(
            partial(draft.write_by_key, CUSTOMERS, customers, "customer_id"),
            partial(replace_orders, draft, orders),
        )

    return store.update(replace_tables)


def adopt_and_audit(source: Warehouse, store: Store) -> DataFrame:
    """Try to adopt the source tables and return each table's source, per-violation and published row counts."""
    create_warehouse(store)
    violations = {}
    try:
        adopt_warehouse(source, store)
    except LoadRefused as exc:
        log.warning("%s", exc)
        report = store.spark.read.parquet(exc.report_folder).groupBy("table_name")
        violations = {
            name: counts
            for name, *counts in report.agg(*map(F.count_if, VIOLATION_TYPES)).collect()
        }
    published = store.current()
    audit_rows = [
        (
            name,
            df.count(),
            *violations.get(name, [0] * len(VIOLATION_TYPES)),
            not violations,
            published.read(name).count(),
        )
        for name, df in zip((CUSTOMERS, ORDERS), source, strict=True)
    ]
    violation_fields = ", ".join(
        f"{violation}_rows bigint" for violation in VIOLATION_TYPES
    )
    schema = f"table_name string, offered_rows bigint, {violation_fields}, adopted boolean, rows_after bigint"
    return create_small_dataframe(store.spark, audit_rows, schema)
