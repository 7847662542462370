"""Tests for cleaning batches and merging them into stored master tables. All test data is synthetic."""

from datetime import datetime

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.frames import (
    customers_csv,
    day,
    orders_xml,
    raw_customers,
    make_raw_lines,
    uploads,
)
from tests.support.odd_tables import xml_text
from tillbook.errors import InvalidParameter, MissingColumns, RunStopped
from tillbook.operators.cleaning import (
    clean_customers,
    clean_lines,
    get_invalid_lines,
    get_valid_lines,
)
from tillbook.operators.merging import upsert_customer_batches, upsert_line_batches
from tillbook.plans import masters
from tillbook.plans.masters import (
    CUSTOMERS,
    LINES,
    RawLineBatches,
    merge_daily_batches,
    merge_uploads,
)
from tillbook.plans.withdrawal import withdraw_batch
from tillbook.sources.snapshots import Store
from tillbook.sources.tables import DataFolder

NOON = "2024-10-01T12:00:00"


def make_upload_pair(name: str, *skus: str) -> tuple[str, str]:
    return customers_csv(("C", name, "555", "west")), orders_xml(
        *(("O", "555", NOON, sku, "1", "9") for sku in skus)
    )


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(MissingColumns, match="customer_id, mobile_number"):
        clean_customers(raw_customers(spark).drop("customer_id", "mobile_number"))
    with pytest.raises(MissingColumns, match="order_date_time"):
        clean_lines(make_raw_lines(spark).drop("order_date_time"))


def test_allows_missing_optional_columns_and_preserves_extra_columns(spark):
    customers_df = spark.createDataFrame(
        [("C", "5-5", " x ", 7)] * 2, ["customer_id", "mobile_number", "a.b", "age"]
    )
    lines_df = spark.createDataFrame(
        [("O", "5-5", NOON, "NA")],
        ["order_id", "mobile_number", "order_date_time", "till"],
    )
    assert collect_sorted_rows(clean_customers(customers_df)) == [("C", "55", " x ", 7)]
    assert collect_sorted_rows(clean_lines(lines_df)) == [
        ("O", "55", datetime(2024, 10, 1, 12), None)
    ]


def test_float_mobile_number_is_normalized_without_extra_digits(spark):
    customers_df = spark.createDataFrame(
        [(1, 5550000001.0)], "customer_id int, mobile_number double"
    )
    assert collect_sorted_rows(clean_customers(customers_df)) == [("1", "5550000001")]


def test_every_raw_line_is_either_valid_or_quarantined(spark, odd_data):
    raw_df = DataFolder(spark, odd_data).read("raw_order_lines")
    combined_df = (
        get_valid_lines(raw_df)
        .select("seq")
        .union(get_invalid_lines(raw_df).select("seq"))
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(raw_df, "seq")


@pytest.mark.parametrize(
    ("days", "winner"), [((1, 1, 1), "B"), ((1, 2, 3), "A"), ((3, 2, 1), "A")]
)
def test_duplicate_within_batch_does_not_override_newer_version(
    spark, store, days, winner
):
    raw_df = raw_customers(
        spark,
        *((batch_day, "C", name, "5", None) for batch_day, name in zip(days, "ABA")),
    )
    assert collect_sorted_rows(
        merge_daily_batches(store, raw_df).read(CUSTOMERS), "customer_name"
    ) == [(winner,)]


def test_incremental_merge_matches_full_merge_and_is_idempotent(spark, store, odd_data):
    data = DataFolder(spark, odd_data)
    raw, initial_masters = data.raw(), data.masters()
    masters.adopt_masters(
        store, data.path("master_customers"), data.path("master_order_lines")
    )
    for condition in (
        "< '2024-10-20'",
        "= '2024-11-01'",
        "= '2024-10-20'",
        "> '2024-11-01'",
        "> '2024-11-01'",
    ):
        customers_df, lines_df = (df.filter(f"batch_date {condition}") for df in raw)
        merged = masters.read_masters(
            merge_daily_batches(store, customers_df, [RawLineBatches(lines_df)])
        )
    assert collect_sorted_rows(merged.customers) == collect_sorted_rows(
        upsert_customer_batches(initial_masters.customers, raw.customers)
    )
    assert collect_sorted_rows(merged.lines) == collect_sorted_rows(
        upsert_line_batches(initial_masters.lines, raw.lines)
    )


def test_empty_batch_without_sku_column_deduplicates_by_order_id(spark, store, caplog):
    def merge_batch(batch_day, skus, *dropped_columns):
        lines_df = make_raw_lines(
            spark, *((batch_day, "O", "5", NOON, sku, "1", "9") for sku in skus)
        ).drop(*dropped_columns)
        return collect_sorted_rows(
            merge_daily_batches(
                store, lines=[RawLineBatches(lines_df, day(batch_day))]
            ).read(LINES),
            "sku_id",
        )

    assert merge_batch(1, "XY") == [("X",), ("Y",)]
    assert merge_batch(2, "", "sku_id") == [("Y",)]
    assert "collapses to one line per order" in caplog.text
    assert merge_batch(3, "Z") == [("Y",), ("Z",)]


def test_late_upload_without_sku_column_is_applied_in_upload_id_order(spark, store):
    xml_without_sku = xml_text(
        ["order_id", "mobile_number", "order_date_time"], [("P", "555", NOON)]
    )
    merge_uploads(
        uploads(
            spark, {1: make_upload_pair("a", "X", "Y"), 5: make_upload_pair("e", "Y")}
        ),
        store,
    )
    merged = merge_uploads(
        uploads(spark, {3: (make_upload_pair("c")[0], xml_without_sku)}), store
    )
    assert collect_sorted_rows(
        merged.read(LINES), "order_id", "sku_id", "upload_id"
    ) == [("O", "Y", 5), ("P", None, 3)]
    assert collect_sorted_rows(merged.read(CUSTOMERS), "customer_name") == [("E",)]


def test_rejected_upload_merges_once_complete_and_preserves_extra_columns(spark, store):
    csv_content = "customer_id,mobile_number,pet,car\nC,555,cat,NA"
    xml_content = make_upload_pair("", "X")[1]
    after_rejection = merge_uploads(uploads(spark, {1: (csv_content, None)}), store)
    assert collect_sorted_rows(
        masters.rejected_uploads(after_rejection), "upload_id", "status"
    ) == [(1, "missing_orders")]
    assert after_rejection.read(CUSTOMERS).isEmpty()

    merged = merge_uploads(uploads(spark, {1: (csv_content, xml_content)}), store)
    assert masters.rejected_uploads(merged).isEmpty()
    assert collect_sorted_rows(merged.read(CUSTOMERS), "pet", "car") == [("cat", None)]
    assert set(merged.notes["row_counts"].values()) == {1}


def test_interrupted_merge_is_atomic_and_restart_reuses_completed_stages(
    spark, store, tmp_path
):
    before = merge_uploads(uploads(spark, {1: make_upload_pair("old", "X")}), store)
    pending_uploads = uploads(spark, {2: make_upload_pair("new", "Y")})
    with pytest.raises(RunStopped):
        merge_uploads(pending_uploads, Store(spark, store.root, stop_after=CUSTOMERS))
    assert store.current().name == before.name
    assert collect_sorted_rows(store.current().read(CUSTOMERS), "customer_name") == [
        ("Old",)
    ]

    written_dirs = set(tmp_path.glob("store/*/*customers-*/"))
    after = merge_uploads(pending_uploads, store)
    assert set(tmp_path.glob("store/*/*customers-*/")) == written_dirs
    assert collect_sorted_rows(after.read(CUSTOMERS), "customer_name") == [("New",)]
    assert collect_sorted_rows(after.read(LINES), "sku_id") == [("X",), ("Y",)]
    assert merge_uploads(pending_uploads, store).name == after.name


def test_restart_with_different_files_does_not_reuse_interrupted_run(spark, store):
    with pytest.raises(RunStopped):
        merge_uploads(
            uploads(spark, {1: make_upload_pair("draft", "X")}),
            Store(spark, store.root, stop_after=CUSTOMERS),
        )
    merged = merge_uploads(uploads(spark, {1: make_upload_pair("fixed", "X")}), store)
    assert collect_sorted_rows(merged.read(CUSTOMERS), "customer_name") == [("Fixed",)]


def test_master_rejects_mixed_feed_types(spark, store):
    merge_uploads(uploads(spark, {1: make_upload_pair("a", "X")}), store)
    with pytest.raises(InvalidParameter, match="no common order"):
        merge_daily_batches(store, raw_customers(spark, (1, "C", "b", "5", None)))


def test_corrected_upload_overrides_original_but_not_later_uploads(spark, store):
    original_upload = (
        customers_csv(("D", "d", "1"), ("E", "e", "2"), ("F", "wrong", "3")),
        make_upload_pair("", "X")[1],
    )
    later_upload = (customers_csv(("D", "later", "1")), original_upload[1])
    merge_uploads(uploads(spark, {1: original_upload, 2: later_upload}), store)
    corrected_upload = (
        customers_csv(("F", "right", "3"), ("D", "corrected", "1")),
        original_upload[1],
    )
    merged = merge_uploads(
        uploads(spark, {1: corrected_upload, 2: later_upload}), store
    )
    assert merged.notes["uploads"] == {"accepted": 1}
    assert collect_sorted_rows(
        merged.read(CUSTOMERS), "customer_id", "customer_name"
    ) == [("D", "Later"), ("E", "E"), ("F", "Right")]


def test_rollback_restores_masters_after_batch_without_sku_column(spark, store):
    def merge_batch(batch_day, name, skus, *dropped_columns):
        lines_df = make_raw_lines(
            spark, *((batch_day, "O", "5", NOON, sku, "1", "9") for sku in skus)
        ).drop(*dropped_columns)
        return merge_daily_batches(
            store,
            raw_customers(spark, (batch_day, "C", name, "5", None)),
            [RawLineBatches(lines_df)],
        )

    def collect_masters(snapshot):
        return collect_sorted_rows(
            snapshot.read(CUSTOMERS), "customer_name"
        ), collect_sorted_rows(snapshot.read(LINES), "sku_id", "batch_date")

    original_rows = collect_masters(merge_batch(1, "old", "XY"))
    faulty_snapshot = merge_batch(2, "faulty", "Z", "sku_id")
    restored_snapshot = withdraw_batch(store, day(2))
    assert (
        collect_masters(restored_snapshot)
        == original_rows
        != collect_masters(faulty_snapshot)
    )
    assert withdraw_batch(store, day(2)).name == restored_snapshot.name
    assert masters.get_rows_merged_between(faulty_snapshot, restored_snapshot) is None
    assert collect_masters(merge_batch(2, "right", "Y")) == (
        [("Right",)],
        [("X", day(1)), ("Y", day(2))],
    )
