"""Tests for CSV and XML ingestion. All malformed and malicious documents are synthetic."""

import random

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.frames import (
    customers_csv,
    day,
    files,
    write_landing_files,
    orders_xml,
)
from tillbook.errors import InvalidParameter
from tillbook.plans.ingest import (
    PROBLEM_FILES,
    RECORDS,
    ingest_customers,
    ingest_orders,
)
from tillbook.sources import landing
from tillbook.sources.landing import read_landing

ORDER_XML = "<order><order_id>A</order_id></order>"


def group_by_upload(df, *columns):
    grouped = {}
    for upload_id, *values in (
        df.orderBy("position").select("upload_id", *columns).collect()
    ):
        grouped.setdefault(upload_id, []).append(tuple(values))
    return grouped


def collect_in_file_order(parsed_df):
    return parsed_df.orderBy("upload_id", "position").collect()


def test_reingesting_upload_replaces_only_its_rows(spark, store):
    def ingest(documents):
        return ingest_orders(files(spark, documents), store)

    ingest(
        {
            1: orders_xml(("A",), ("B",)),
            2: orders_xml(("C",)),
            3: "<cut",
            4: orders_xml(*[("D",)] * 20),
        }
    )
    raw = ingest({1: orders_xml(("E",)), 2: "<cut", 3: orders_xml(("F",))})
    expected = {1: [("E",)], 3: [("F",)], 4: [("D",)] * 20}
    assert group_by_upload(raw.read(RECORDS), "order_id") == expected
    assert collect_sorted_rows(raw.read(PROBLEM_FILES), "upload_id") == [(2,)]


def test_reingesting_empty_customer_file_removes_its_rows(spark, store):
    ingest_customers(
        files(spark, {1: customers_csv(("A",)), 2: customers_csv(*[("B",)] * 3)}), store
    )
    raw = ingest_customers(files(spark, {1: customers_csv()}), store)
    assert group_by_upload(raw.read(RECORDS), "customer_id") == {2: [("B",)] * 3}


def test_every_landing_file_is_ingested_or_reported(
    spark, store, tmp_path, monkeypatch
):
    with pytest.raises(InvalidParameter, match="no landing folder"):
        read_landing(spark, str(tmp_path / "absent"))
    monkeypatch.setattr(landing, "MAX_FILE_BYTES", 500)
    landing_dir = write_landing_files(
        tmp_path / "in",
        {"orders.xml": orders_xml(("plain",)), "3.xml": orders_xml(("emptied",))},
    )
    ingest_orders(read_landing(spark, landing_dir).order_files, store)
    write_landing_files(
        tmp_path / "in",
        {
            "a_1.xml": "<r/>",
            "b_1.xml": "<r/>",
            "2.xml": orders_xml(*[("large",)] * 99),
            "3.xml": "",
        },
    )
    raw = ingest_orders(read_landing(spark, landing_dir).order_files, store)
    assert collect_sorted_rows(raw.read(RECORDS), "order_id") == [("plain",)]
    errors = [
        (upload_id, error[:13])
        for upload_id, error in collect_sorted_rows(
            raw.read(PROBLEM_FILES), "upload_id", "fault"
        )
    ]
    assert errors == [(1, "several files"), (2, "the file has "), (3, "no element fo")]
