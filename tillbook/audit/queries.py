"""Audit queries that run against a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.audit import (
    attribution,
    corrections,
    intake,
    past_reports,
    repairs,
    uploads,
)
from tillbook.operators import cleaning
from tillbook.operators.columns import union_with_label
from tillbook.operators.merging import upsert_customer_batches, upsert_line_batches
from tillbook.runtime import scratch_scope
from tillbook.schema import CUSTOMER_KEY, DAILY_BATCHES, LINE_KEY, UPLOADS, Masters
from tillbook.sources.snapshots import output_store, publish_table
from tillbook.sources.tables import DataFolder


def stage_row_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the raw, dropped, duplicate, clean and new-key row counts for each daily batch."""
    data = DataFolder(spark, data_dir)
    raw, masters = data.raw(), data.masters()
    counts = {
        "customer": intake.compute_batch_row_counts(
            raw.customers,
            cleaning.get_valid_customers(raw.customers),
            masters.customers,
            CUSTOMER_KEY,
        ),
        "order_line": intake.compute_batch_row_counts(
            raw.lines, cleaning.get_valid_lines(raw.lines), masters.lines, LINE_KEY
        ),
    }
    return publish_table(
        union_with_label("entity", counts), out_dir, "stage_row_counts"
    )


def quarantine_raw_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full raw rows that cleaning drops, and return their keys and rejection reasons."""
    dropped = intake.dropped_rows(DataFolder(spark, data_dir).raw())
    return intake.build_rejection_report(
        publish_table(dropped, out_dir, "quarantine"), DAILY_BATCHES
    )


def quarantine_upload_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the records that cleaning drops from accepted uploads, and return their source file positions."""
    store = output_store(spark, out_dir, "checked_uploads")
    snapshot = uploads.check_uploads(DataFolder(spark, data_dir).uploads(), store)
    return intake.build_rejection_report(snapshot.read(uploads.QUARANTINE), UPLOADS)


def recoverable_order_lines(
    spark: SparkSession,
    data_dir: str,
    time_formats: Sequence[str] = repairs.DAY_FIRST_FORMATS,
) -> DataFrame:
    """Preview the dropped order lines that could be recovered by accepting day-first timestamps."""
    return repairs.find_recoverable_lines(
        DataFolder(spark, data_dir).read("raw_order_lines"), time_formats
    )


def misspelt_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely region typos that would split the revenue report after the merge, with suggested corrections."""
    data = DataFolder(spark, data_dir)
    return repairs.find_misspelt_regions(
        upsert_customer_batches(
            data.read("master_customers"), data.read("raw_customers")
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of each daily batch to detect upstream data drift early."""
    raw = DataFolder(spark, data_dir).raw()
    profiles = {
        "customer": intake.profile_columns(raw.customers),
        "order_line": intake.profile_columns(raw.lines),
    }
    return union_with_label("entity", profiles)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily batch's order line arrival delays and the number of closed months affected."""
    return intake.compute_arrival_delays(
        cleaning.clean_lines(DataFolder(spark, data_dir).read("raw_order_lines"))
    )


def profile_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that cause mismatches between the files report and the warehouse report."""
    return attribution.find_profile_mismatches(DataFolder(spark, data_dir).masters())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's sum of line amounts with its reported revenue."""
    return attribution.reconcile_revenue(DataFolder(spark, data_dir).masters())


def unmatched_mobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unattributed revenue by mobile number, with a suggested customer match."""
    return attribution.find_unmatched_mobiles(DataFolder(spark, data_dir).masters())


def shared_mobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue attributed to multiple customers, by mobile number."""
    return attribution.find_shared_mobiles(DataFolder(spark, data_dir).masters())


def orders_reassigned_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which orders are reassigned when the pending customer batches are merged."""
    data = DataFolder(spark, data_dir)
    customers, lines = data.masters()
    return attribution.find_reassigned_orders(
        lines, customers, upsert_customer_batches(customers, data.read("raw_customers"))
    )


def outdated_customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse orders that keep their load-time customer although their mobile number has changed owner."""
    return attribution.find_stale_customer_links(
        DataFolder(spark, data_dir).warehouse()
    )


def stale_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which master lines become stale when the pending batches re-send an order."""
    data = DataFolder(spark, data_dir)
    return corrections.find_stale_lines(
        data.read("master_order_lines"), data.read("raw_order_lines")
    )


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the pending batches change each month's order count and revenue."""
    data = DataFolder(spark, data_dir)
    master = data.read("master_order_lines")
    return corrections.compute_monthly_restatement(
        master, upsert_line_batches(master, data.read("raw_order_lines"))
    )


def regional_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the pending batches change each region's revenue, split into customer and order effects."""
    data = DataFolder(spark, data_dir)
    before, raw = data.masters(), data.raw()
    after = Masters(
        upsert_customer_batches(before.customers, raw.customers),
        upsert_line_batches(before.lines, raw.lines),
    )
    return corrections.compute_regional_restatement(before, after)


def kpi_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four KPIs as of each daily batch, before any later corrections."""
    data = DataFolder(spark, data_dir)
    with scratch_scope(spark):
        return publish_table(
            past_reports.backfill_daily_reports(data.masters(), data.raw()),
            out_dir,
            "kpi_history",
        )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse orders that duplicate another's mobile number and amount within ten minutes, under a new ID."""
    return corrections.find_duplicate_submissions(
        DataFolder(spark, data_dir).read("warehouse_orders")
    )
