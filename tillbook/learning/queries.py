"""Machine learning jobs that run on a data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.customers import compute_rfm_metrics
from tillbook.functions.dates import placed_before
from tillbook.learning import (
    anomalies,
    duplicates,
    forecast,
    prices,
    recommendations,
    repeat_purchase,
    segments,
)
from tillbook.operators.merging import upsert_customer_batches
from tillbook.periods import (
    LAST_MONTH_START,
    LAST_QUARTER_START,
    SCORING_DATE,
    SEPTEMBER_CLOSE,
)
from tillbook.runtime import materialize
from tillbook.sources.snapshots import Draft, output_store, publish_table
from tillbook.sources.tables import DataFolder


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: date = LAST_MONTH_START,
) -> DataFrame:
    """Train and publish a 30-day repeat purchase model, and score customers as of ``split``."""
    orders = DataFolder(spark, data_dir).read("warehouse_orders")
    model = publish_table(
        repeat_purchase.train(orders, split), out_dir, "repeat_purchase_model"
    )
    return repeat_purchase.score(orders, model, split)


def regional_order_forecast(
    spark: SparkSession, data_dir: str, start: date = LAST_MONTH_START
) -> DataFrame:
    """Return each region's forecast and actual daily orders for the four weeks from ``start``."""
    return forecast.forecast_regional_orders(
        DataFolder(spark, data_dir).warehouse(), start
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Publish a five-segment model of recency, frequency and spend, and assign every buyer to a segment."""
    rfm_metrics = materialize(
        compute_rfm_metrics(DataFolder(spark, data_dir).read("warehouse_orders"), as_of)
    )
    return segments.assign_segments(
        rfm_metrics,
        publish_table(segments.train_segments(rfm_metrics), out_dir, "segment_model"),
    )


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: date = LAST_QUARTER_START,
) -> DataFrame:
    """Publish each buyer's top five unpurchased SKUs, based on the purchases of similar buyers."""
    lines = (
        DataFolder(spark, data_dir)
        .read("master_order_lines")
        .filter(placed_before(learn_before))
    )
    return publish_table(recommendations.recommend(lines), out_dir, "recommendations")


def estimate_missing_totals(
    spark: SparkSession, data_dir: str, learn_before: date = LAST_MONTH_START
) -> DataFrame:
    """Estimate missing order totals from SKUs and quantities, including recent orders as a holdout check."""
    return prices.estimate_totals(
        DataFolder(spark, data_dir).read("master_order_lines"), learn_before
    )


def unusual_orders(
    spark: SparkSession, data_dir: str, as_of: datetime | None = SEPTEMBER_CLOSE
) -> DataFrame:
    """Return master orders that are anomalous for their basket or buyer, with the reasons."""
    return anomalies.detect_anomalous_orders(
        DataFolder(spark, data_dir).masters(), as_of
    )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate accounts from the customer master and pending batches into one record per person.

    The result is published as ``people``, together with ``accounts``, which maps each account to its person.
    """
    data = DataFolder(spark, data_dir)
    master, lines = data.masters()
    linked_accounts = duplicates.link_accounts(
        materialize(upsert_customer_batches(master, data.read("raw_customers"))), lines
    )

    def write_tables(draft: Draft) -> None:
        draft.write(
            "people",
            duplicates.build_golden_records(draft.write("accounts", linked_accounts)),
        )

    return output_store(spark, out_dir, "people").update(write_tables).read("people")
