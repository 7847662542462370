"""Tests that each landing file is merged, detected as a replay, or reported. All data is synthetic."""

import time

from tests.support.compare import collect_sorted_rows
from tests.support.frames import customers_csv, write_landing_files, orders_xml
from tests.support.work import capture_task_metrics
from tillbook.plans.masters import LINES
from tillbook.sources import landing
from tillbook.sources.landing import LandingListing
from tillbook.streaming.live import start_landing_stream

CSV = customers_csv(("C", "ann", "555", "west"))


def xml(order_id: str, amount: int = 5) -> str:
    return orders_xml((order_id, "555", "2024-10-01", "S", "1", str(amount)))


def pairs(contents: dict[str, tuple[str, str]]) -> dict[str, str]:
    return {
        f"{folder}/{name}": text
        for folder, pair in contents.items()
        for name, text in zip(("customers.csv", "orders.xml"), pair)
    }


def test_reads_only_selected_files(spark, tmp_path):
    listing = LandingListing(
        spark,
        [
            write_landing_files(
                tmp_path / "it's 100% [in]",
                pairs({"1": (CSV, xml("A")), "2": (CSV, xml("B"))}),
            )
        ],
    )
    (tmp_path / "it's 100% [in]" / "1" / "orders.xml").unlink()
    assert collect_sorted_rows(
        listing.read({7: listing.uploads[1]}).order_files, "upload_id", "content"
    ) == [(7, xml("B").encode())]


def test_many_small_uploads_use_few_tasks_and_no_inset_filter(spark, tmp_path):
    num_uploads = 40 * spark.sparkContext.defaultParallelism
    landing_dir = write_landing_files(
        tmp_path / "in",
        pairs(
            {
                str(upload_id): (CSV, xml(str(upload_id)))
                for upload_id in range(num_uploads)
            }
        ),
    )
    with capture_task_metrics(spark) as metrics:
        files_df = landing.read_landing(spark, landing_dir).order_files
        contents = dict(files_df.select("upload_id", "content").collect())
    assert contents == {
        upload_id: xml(str(upload_id)).encode() for upload_id in range(num_uploads)
    }
    assert metrics.tasks < num_uploads / 4
    assert "INSET" not in files_df._jdf.queryExecution().executedPlan().toString()
