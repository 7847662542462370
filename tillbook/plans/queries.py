"""Batch jobs that run against a data folder.

The input tables are read-only. Each job publishes to stores under ``out_dir``, which defaults to the
shared work folder, and returns rows read back from the published output.
"""

import logging
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import LoadRefused, RunStopped
from tillbook.operators.columns import union_with_label, union_all
from tillbook.operators.merging import number_lines
from tillbook.operators.skew import lookup
from tillbook.periods import FAULTY_BATCH_DATE, NOVEMBER_CLOSE, SEPTEMBER_CLOSE
from tillbook.plans import adoption, ingest, masters, withdrawal
from tillbook.plans.daily import PipelinePaths, run_daily_pipeline
from tillbook.runtime import materialize, new_work_folder_path
from tillbook.schema import (
    CUSTOMER_FIELDS,
    CUSTOMER_TYPES,
    LINE_FIELDS,
    ORDER_TYPES,
    Masters,
    Warehouse,
)
from tillbook.sources.snapshots import Draft, Snapshot, Store, output_store
from tillbook.sources.tables import DataFolder

log = logging.getLogger(__name__)

_UPLOAD_METADATA_COLUMNS = ("upload_id", "upload_date", "position")
_UNION_COLUMNS = (
    "entity",
    "customer_id",
    "order_id",
    "sku_id",
    "customer_name",
    "mobile_number",
    "region",
    "order_date_time",
    "sku_count",
    "total_amount",
)


def masters_store(data_folder: DataFolder, out_dir: str | None) -> Store:
    """Return a store initialized from the data folder's master tables."""
    store = output_store(data_folder.spark, out_dir, "masters")
    masters.adopt_masters(
        store,
        data_folder.path("master_customers"),
        data_folder.path("master_order_lines"),
    )
    return store


def union_masters(tables: Masters, *extra_columns: str) -> DataFrame:
    """Union both master tables, with an ``entity`` column identifying each row's source."""
    union_df = union_with_label(
        "entity", {"customer": tables.customers, "order_line": tables.lines}
    )
    return union_df.select(*_UNION_COLUMNS, *extra_columns)


def _orders_with_customer(warehouse: Warehouse) -> DataFrame:
    customers_df = warehouse.customers.select("customer_id", "customer_name", "region")
    orders_df = lookup(
        warehouse.orders, customers_df, "customer_id", "left", spread_by="order_id"
    )
    return orders_df.select(*ORDER_TYPES, "customer_name", "region")


def ingest_customer_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest every record in the uploaded customer files as strings, with its upload metadata and position."""
    files_df = DataFolder(spark, data_dir).read("customer_files")
    snapshot = ingest.ingest_customers(
        files_df, output_store(spark, out_dir, "raw_customers")
    )
    return snapshot.read(ingest.RECORDS).select(
        *_UPLOAD_METADATA_COLUMNS, *CUSTOMER_FIELDS
    )


def ingest_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest every order line from well-formed files as strings. Malformed files produce no rows."""
    files_df = DataFolder(spark, data_dir).read("order_files")
    snapshot = ingest.ingest_orders(
        files_df, output_store(spark, out_dir, "raw_order_lines")
    )
    return snapshot.read(ingest.RECORDS).select(*_UPLOAD_METADATA_COLUMNS, *LINE_FIELDS)


def ingest_order_files_tolerant(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest order lines, also accepting files whose only defect is invalid dashes in XML comments."""
    files_df = DataFolder(spark, data_dir).read("order_files")
    snapshot = ingest.ingest_orders(
        files_df, output_store(spark, out_dir, "raw_order_lines"), tolerant=True
    )
    return snapshot.read(ingest.RECORDS).select(
        *_UPLOAD_METADATA_COLUMNS, *LINE_FIELDS, "repaired"
    )


def run_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the valid uploads, merge them into the masters, and return the union of both masters."""
    data_folder = DataFolder(spark, data_dir)
    snapshot = masters.merge_uploads(
        data_folder.uploads(), masters_store(data_folder, out_dir)
    )
    return union_masters(
        masters.read_masters(snapshot), "loyalty_tier", "channel", "upload_id"
    )


def merge_customer_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the daily batches and return the latest record for each customer, with its batch date."""
    data_folder = DataFolder(spark, data_dir)
    store = output_store(spark, out_dir, "customer_master")
    store.adopt({masters.CUSTOMERS: data_folder.path("master_customers")})
    snapshot = masters.merge_daily_batches(
        store, customers=data_folder.read("raw_customers")
    )
    return snapshot.read(masters.CUSTOMERS).select(*CUSTOMER_FIELDS, "batch_date")


def merge_order_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the daily batches and return the line master, with each order's lines numbered by arrival."""
    data_folder = DataFolder(spark, data_dir)
    store = output_store(spark, out_dir, "line_master")
    store.adopt({masters.LINES: data_folder.path("master_order_lines")})
    snapshot = masters.merge_daily_batches(
        store, lines=[masters.RawLineBatches(data_folder.read("raw_order_lines"))]
    )
    return number_lines(snapshot.read(masters.LINES)).select(
        *LINE_FIELDS, "batch_date", "line_no"
    )


def roll_back_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_date: date = FAULTY_BATCH_DATE,
) -> DataFrame:
    """Merge the daily batches, roll one back, and report which rows were restored or removed."""
    data_folder = DataFolder(spark, data_dir)
    raw_rows = data_folder.raw()
    store = masters_store(data_folder, out_dir)
    snapshot = masters.merge_daily_batches(
        store, raw_rows.customers, [masters.RawLineBatches(raw_rows.lines)]
    )
    changes_df = withdrawal.get_rollback_changes(
        snapshot, withdrawal.withdraw_batch(store, batch_date), batch_date
    )
    leading_columns = (
        "entity",
        "customer_id",
        "order_id",
        "sku_id",
        "action",
        "restored_from",
    )
    return changes_df.select(
        *dict.fromkeys([*leading_columns, *CUSTOMER_FIELDS, *LINE_FIELDS])
    )


def _publish_upsert(upsert_df: DataFrame, store: Store, table_name: str) -> DataFrame:
    def write_tables(draft: Draft) -> None:
        draft.write(
            table_name,
            draft.write("actions", upsert_df).drop("action", "changed_columns"),
        )

    return store.update(write_tables).read("actions")


def adopt_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try four table pairs in turn to initialize an empty warehouse, and report which satisfy the key constraints."""
    data_folder = DataFolder(spark, data_dir)
    store = output_store(spark, out_dir, "adopted_warehouse")
    table_pairs = (
        ("warehouse_customers", "warehouse_orders"),
        ("master_customers", "master_order_lines"),
        ("master_customers", "warehouse_orders"),
        ("raw_customers", "warehouse_orders"),
    )
    audit_dfs = (
        adoption.adopt_and_audit(Warehouse(*map(data_folder.read, pair)), store)
        for pair in table_pairs
    )
    return union_all(
        audit_df.select(F.lit(pair_number).alias("offer"), "*")
        for pair_number, audit_df in enumerate(audit_dfs, 1)
    )
