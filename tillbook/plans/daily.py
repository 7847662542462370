"""The daily pipeline: merge uploads into the master tables, load the warehouse, and publish both reports."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillbook.errors import LoadRefused
from tillbook.functions.dates import SHOP_TIMEZONE, local_time
from tillbook.operators.ranking import validate_limit
from tillbook.plans.intake import merge_deliveries
from tillbook.plans.load import try_load
from tillbook.plans.report import Profile, publish_report
from tillbook.plans.validation import STRICT, Leniency
from tillbook.runtime import run_in_parallel
from tillbook.schema import Uploads
from tillbook.sources.landing import LandingListing
from tillbook.sources.snapshots import Snapshot, Store


class PipelinePaths(NamedTuple):
    """Storage paths for the daily pipeline's state. Reports use one subfolder per profile."""

    masters: str
    warehouse: str
    reports: str


class DailyRunResult(NamedTuple):
    """The published snapshots after a daily run. ``refusal`` holds the error if the warehouse load was rejected."""

    masters: Snapshot
    warehouse: Snapshot
    reports: dict[Profile, Snapshot]
    refusal: LoadRefused | None


def run_daily_pipeline(
    spark: SparkSession,
    uploads: Uploads | LandingListing,
    paths: PipelinePaths,
    as_of: datetime | None = None,
    limit: int = 10,
    tz: str = SHOP_TIMEZONE,
    leniency: Leniency = STRICT,
) -> DailyRunResult:
    """Run the pipeline end to end. Rejected uploads and loads are recorded but do not block the reports.

    Each step tracks its inputs, so the run is idempotent: a retry after a failure skips completed
    steps, and a rerun after a success is a no-op.
    """
    as_of, limit = local_time(as_of, tz), validate_limit(limit)
    masters = merge_deliveries(uploads, Store(spark, paths.masters), leniency)

    def run_report(profile: Profile, source: Snapshot) -> Snapshot:
        return publish_report(
            profile, source, Store(spark, f"{paths.reports}/{profile}"), as_of, limit
        )

    def load_and_report() -> tuple[Snapshot, LoadRefused | None, Snapshot]:
        warehouse, load_error = try_load(masters, Store(spark, paths.warehouse))
        return warehouse, load_error, run_report(Profile.WAREHOUSE, warehouse)

    # The files report depends only on the master tables, so it runs in parallel with the load.
    files_report, load_result = run_in_parallel(
        spark, [lambda: run_report(Profile.FILES, masters), load_and_report]
    )
    warehouse, load_error, warehouse_report = load_result
    reports = {Profile.FILES: files_report, Profile.WAREHOUSE: warehouse_report}
    return DailyRunResult(masters, warehouse, reports, load_error)
