"""Streaming jobs that read Parquet files from an inbox's ``customers`` and ``order_lines`` directories.

Each function starts a query that processes the available data and stops, or keeps running if given a trigger
``interval``. Calling it again with the same store resumes from the checkpoint. ``further`` lists extra string
columns in the input files; they are preserved and included in duplicate detection.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.errors import InvalidParameter
from tillbook.plans.intake import merge_landing
from tillbook.plans.load import create_warehouse
from tillbook.plans.masters import read_masters
from tillbook.plans.validation import STRICT, Leniency
from tillbook.schema import CUSTOMER_FIELDS, LINE_FIELDS, Masters
from tillbook.sources.landing import LandingListing
from tillbook.sources.snapshots import Store
from tillbook.streaming import kpis, tables
from tillbook.streaming.runner import start_stream, raw_schema, read_inbox_stream

KPI_JOBS = {
    "repeat_customers": kpis.announce_repeat_customers,
    "monthly_trends": kpis.update_monthly_trends,
    "regional_revenue": kpis.update_regional_revenue,
    "top_customers": kpis.update_top_customers,
}


def _read_line_stream(
    spark: SparkSession, inbox: str, further: Sequence[str]
) -> DataFrame:
    return read_inbox_stream(
        spark, f"{inbox}/order_lines", raw_schema(*LINE_FIELDS, *further)
    )


def _get_initial_masters(kpi: str, masters_store: Store, store: Store) -> Masters:
    """Return the master tables as of the job's first run, since all of its stored state depends on that snapshot."""
    snapshot = store.latest() or store.update(
        lambda draft: draft.notes.update(kpi=kpi, opening=masters_store.current().name)
    )
    if snapshot.notes.get("kpi") != kpi:
        raise InvalidParameter(f"{store.root} belongs to another job than {kpi}")
    return read_masters(masters_store.snapshot(snapshot.notes["opening"]))


def follow_kpi(
    kpi: str,
    inbox: str,
    masters_store: Store,
    store: Store,
    interval: str | None = None,
    further: Sequence[str] = (),
) -> StreamingQuery:
    """Start one of ``KPI_JOBS``, which maintains its KPI in ``store`` starting from the latest master tables."""
    job = partial(
        KPI_JOBS[kpi], opening=_get_initial_masters(kpi, masters_store, store)
    )
    stream = _read_line_stream(store.spark, inbox, further)
    if kpi == "regional_revenue":
        customer_stream = read_inbox_stream(
            store.spark, f"{inbox}/customers", raw_schema(*CUSTOMER_FIELDS, *further)
        )
        stream = kpis.raw_stream(customer_stream, stream)
    return start_stream(stream, store, job, interval)


def start_clean_lines_stream(
    inbox: str, store: Store, interval: str | None = None, further: Sequence[str] = ()
) -> StreamingQuery:
    """Clean incoming order lines and append them to a table in ``store``."""
    return start_stream(
        _read_line_stream(store.spark, inbox, further),
        store,
        tables.append_clean_lines,
        interval,
    )


def follow_warehouse(
    inbox: str,
    warehouse: Store,
    interval: str | None = None,
    further: Sequence[str] = (),
) -> StreamingQuery:
    """Upsert incoming order lines into the warehouse, creating it if it does not exist."""
    create_warehouse(warehouse)
    return start_stream(
        _read_line_stream(warehouse.spark, inbox, further),
        warehouse,
        tables.upsert_warehouse_orders,
        interval,
    )


def start_landing_stream(
    landing_dirs: Sequence[str],
    masters_store: Store,
    interval: str,
    leniency: Leniency = STRICT,
) -> StreamingQuery:
    """Poll the landing directories and merge their files into the master tables.

    Spark's file source ignores empty and overwritten files, so a rate stream is used only as a timer. Each
    trigger runs the batch job, which tracks its progress in the masters store.
    """
    spark = masters_store.spark

    def run_merge(_: DataFrame, __: int) -> None:
        merge_landing(LandingListing(spark, landing_dirs), masters_store, leniency)

    writer = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    ).writeStream.foreachBatch(run_merge)
    return (
        writer.option("checkpointLocation", masters_store.locate("_ticks"))
        .trigger(processingTime=interval)
        .start()
    )
