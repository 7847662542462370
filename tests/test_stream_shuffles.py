"""Tests that streaming jobs shuffle incoming lines once and do not shuffle master lines. All data is synthetic."""

from datetime import datetime
from functools import partial

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_customers, line_master, make_raw_lines
from tests.support.work import capture_task_metrics
from tests.test_streaming import process_increments
from tillbook.runtime import override_setting
from tillbook.schema import Masters
from tillbook.streaming import kpis

ORDERS, LINES_EACH = 2_000, 6
TOTAL_LINES = ORDERS * LINES_EACH


def stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


@pytest.fixture
def masters(spark, tmp_path):
    """Return master tables with two customers and January orders that all belong to the first customer."""
    lines_df = spark.range(0, TOTAL_LINES, 1, 1).selectExpr(
        "id AS row_no",
        f"format_string('O%07d', id DIV {LINES_EACH}) AS order_id",
        "'501' AS mobile_number",
        "TIMESTAMP_NTZ '2024-01-15' AS order_date_time",
        "string(id) AS sku_id",
    )
    customers_df = make_customers(
        spark, ("C1", "One", "501", "North"), ("C2", "Two", "502", "South")
    )
    return Masters(
        stored(customers_df, tmp_path / "customers"),
        stored(lines_df, tmp_path / "lines"),
    )


def read_monthly_counts(snapshot) -> dict[str, int]:
    return dict(snapshot.read(kpis.MONTHLY_TRENDS).collect())


def test_first_increment_does_not_shuffle_master_lines(spark, store, masters):
    correction_df = make_raw_lines(
        spark, (1, "O0000000", "501", "2024-10-01", "0", "1", "9")
    )
    with override_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), capture_task_metrics(spark) as metrics:
        snapshot = process_increments(
            store, partial(kpis.update_monthly_trends, opening=masters), [correction_df]
        )
    assert read_monthly_counts(snapshot) == {"2024-01": ORDERS - 1, "2024-10": 1}
    assert metrics.shuffled < 0.75 * TOTAL_LINES


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_duplicate_master_keys_use_last_row(spark, store, broadcast_threshold):
    rows = [
        ("A", "S", 3),
        ("A", "S", 1),
        ("B", None, 3),
        ("B", None, 1),
        (None, "S", 3),
        (None, "S", 2),
    ]
    rows += [("C", "S", 5), ("C", "T", 4), ("D", "S", 9), ("D", "S", 7), ("D", "T", 8)]
    lines_df = line_master(
        spark,
        *(
            (order_id, "501", datetime(2024, month, 9), sku, 1, None)
            for order_id, sku, month in rows
        ),
    )
    job = partial(
        kpis.update_monthly_trends, opening=Masters(make_customers(spark), lines_df)
    )
    with override_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
    ):
        snapshot = process_increments(
            store,
            job,
            [make_raw_lines(spark, (1, "D", "501", "2024-06-09", "T", "1", "9"))],
        )
    assert read_monthly_counts(snapshot) == {
        "2024-01": 2,
        "2024-02": 1,
        "2024-05": 1,
        "2024-07": 1,
    }


def test_job_resumes_from_line_versions_without_is_last_flag(spark, store, masters):
    def make_line_version(day: int, month: int):
        return (day, "N", "501", f"2024-0{month}-09", "S", "1", "9")

    job = partial(kpis.update_monthly_trends, opening=masters)
    process_increments(
        store,
        job,
        [make_raw_lines(spark, make_line_version(1, 5), make_line_version(1, 4))],
    )
    store.update(
        lambda draft: draft.write(
            "line_versions", draft.read("line_versions").drop("_is_last")
        )
    )
    snapshot = process_increments(
        store, job, [make_raw_lines(spark, make_line_version(2, 3), first_seq=2)]
    )
    assert read_monthly_counts(snapshot) == {"2024-01": ORDERS, "2024-03": 1}


def test_top_customers_shuffles_large_increment_once(
    spark, store, masters, small_partitions
):
    def make_daily_increment(day: int):
        return spark.range(day * TOTAL_LINES, (day + 1) * TOTAL_LINES, 1, 1).selectExpr(
            "id AS seq",
            f"make_date(2024, 10, {day}) AS batch_date",
            f"format_string('O%07d', id DIV {LINES_EACH}) AS order_id",
            f"'50{day}' AS mobile_number",
            f"'2024-10-0{day}' AS order_date_time",
            "string(id) AS sku_id",
            "'1' AS sku_count",
            f"'{day}' AS total_amount",
        )

    for day in (1, 2):
        with capture_task_metrics(spark) as metrics:
            snapshot = process_increments(
                store,
                partial(kpis.update_top_customers, opening=masters),
                [make_daily_increment(day)],
            )
        assert metrics.shuffled < 2 * TOTAL_LINES
    top_customers = collect_sorted_rows(
        snapshot.read(kpis.TOP_CUSTOMERS), "position", "customer_id", "total_spend"
    )
    assert top_customers == [(1, "C2", 2 * ORDERS), (2, "C1", ORDERS)]
    assert (
        snapshot.count("line_versions") == 2 * TOTAL_LINES
        and len(snapshot.tables["line_versions"].folders) > 10
    )
