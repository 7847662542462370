"""Streaming job entry points that replay a data folder's backlog and return the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tillbook.plans.masters import read_masters
from tillbook.plans.queries import masters_store, union_masters
from tillbook.schema import ORDER_TYPES
from tillbook.sources.snapshots import output_store
from tillbook.sources.tables import DataFolder
from tillbook.streaming import kpis, tables
from tillbook.streaming.replay import Backlog, replay
from tillbook.streaming.runner import FILE_SCHEMA, RAW_CUSTOMER_SCHEMA, RAW_LINE_SCHEMA


def _raw_lines_backlog(data_folder: DataFolder) -> Backlog:
    return Backlog(data_folder.read("raw_order_lines"), RAW_LINE_SCHEMA, "batch_date")


def stream_uploads_into_masters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge uploads into both master tables as their files arrive."""
    data_folder = DataFolder(spark, data_dir)
    backlogs = [
        Backlog(files, FILE_SCHEMA, "upload_date") for files in data_folder.uploads()
    ]
    snapshot = replay(
        backlogs,
        masters_store(data_folder, out_dir),
        tables.update_masters,
        tables.upload_stream,
    )
    return union_masters(read_masters(snapshot), "loyalty_tier", "channel", "upload_id")


def stream_clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming order lines and append them to a table, deduplicating within each batch date."""
    store = output_store(spark, out_dir, "clean_lines")
    snapshot = replay(
        [_raw_lines_backlog(DataFolder(spark, data_dir))],
        store,
        tables.append_clean_lines,
    )
    return snapshot.read(tables.CLEAN_LINES)


def stream_monthly_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly order counts, handling corrections that move an order to another month."""
    data_folder = DataFolder(spark, data_dir)
    job = partial(kpis.update_monthly_trends, opening=data_folder.masters())
    snapshot = replay(
        [_raw_lines_backlog(data_folder)],
        output_store(spark, out_dir, "live_monthly_trends"),
        job,
    )
    return snapshot.read(kpis.MONTHLY_TRENDS)


def stream_regional_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain revenue per region from incoming orders and customer updates."""
    data_folder = DataFolder(spark, data_dir)
    backlogs = [
        Backlog(data_folder.read("raw_customers"), RAW_CUSTOMER_SCHEMA, "batch_date"),
        _raw_lines_backlog(data_folder),
    ]
    job = partial(kpis.update_regional_revenue, opening=data_folder.masters())
    snapshot = replay(
        backlogs,
        output_store(spark, out_dir, "live_regional_revenue"),
        job,
        kpis.raw_stream,
    )
    return snapshot.read(kpis.REGIONAL_REVENUE).select("region", "revenue")


def stream_repeat_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each repeat customer once, with the batch that contained their second order."""
    data_folder = DataFolder(spark, data_dir)
    job = partial(kpis.announce_repeat_customers, opening=data_folder.masters())
    snapshot = replay(
        [_raw_lines_backlog(data_folder)],
        output_store(spark, out_dir, "live_repeat_customers"),
        job,
    )
    return snapshot.read(kpis.ANNOUNCEMENTS)


def stream_top_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten customers by spend over a 30-day sliding window that advances with the batches."""
    data_folder = DataFolder(spark, data_dir)
    job = partial(kpis.update_top_customers, opening=data_folder.masters())
    snapshot = replay(
        [_raw_lines_backlog(data_folder)],
        output_store(spark, out_dir, "live_top_customers"),
        job,
    )
    return snapshot.read(kpis.TOP_CUSTOMERS)
