"""Check the upload processing jobs against a row-by-row reference implementation."""

import re

import pytest

from tests.support import row_by_row
from tests.support.compare import assert_matches_records, assert_same_rows
from tillbook.audit.queries import quarantine_upload_records
from tillbook.plans import queries
from tillbook.schema import CUSTOMER_FIELDS, LINE_FIELDS
from tillbook.streaming.queries import stream_uploads_into_masters


def add_file_metadata(file, records, **extra_fields):
    return [
        record | file | extra_fields | {"position": position}
        for position, record in enumerate(records or [], 1)
    ]


def flatten_entity_tables(**tables):
    return [row | {"entity": entity} for entity, rows in tables.items() for row in rows]


def test_customer_file_ingestion_matches_reference(spark, any_data):
    expected = [
        row
        for file in row_by_row.table(any_data, "customer_files")
        for row in add_file_metadata(file, row_by_row.read_csv(file["content"])[1])
    ]
    assert_matches_records(queries.ingest_customer_files(spark, any_data), expected)


def test_order_file_ingestion_matches_reference(spark, any_data):
    expected = [
        row
        for file in row_by_row.table(any_data, "order_files")
        for row in add_file_metadata(file, row_by_row.read_xml(file["content"]))
    ]
    assert_matches_records(queries.ingest_order_files(spark, any_data), expected)


def test_tolerant_ingestion_recovers_files_with_malformed_comments(spark, any_data):
    expected = []
    for file in row_by_row.table(any_data, "order_files"):
        records = row_by_row.read_xml(
            re.sub("<!--.*?-->", "", file["content"], flags=re.DOTALL)
        )
        expected += add_file_metadata(
            file, records, repaired=row_by_row.read_xml(file["content"]) is None
        )
    assert any(row["repaired"] for row in expected)
    assert_matches_records(
        queries.ingest_order_files_tolerant(spark, any_data), expected
    )


def test_edge_case_uploads_cover_every_status(odd_data):
    assert len({upload["status"] for upload in row_by_row.verdicts(odd_data)}) == 6


def test_records_dropped_from_accepted_uploads_are_quarantined(spark, any_data):
    entities = {
        "customer": ("customers", CUSTOMER_FIELDS),
        "order_line": ("lines", LINE_FIELDS),
    }
    expected = [
        (entity, upload["upload_id"], position, record.get(fields[0]))
        for upload in row_by_row.verdicts(any_data)
        if upload["status"] == "accepted"
        for entity, (file_key, fields) in entities.items()
        for position, record in enumerate(upload[file_key], 1)
        if not row_by_row.clean([record], fields)
    ]
    quarantined = quarantine_upload_records(spark, any_data)
    assert expected
    assert_same_rows(
        quarantined.select("entity", "upload_id", "position", "record_id").collect(),
        expected,
    )


@pytest.mark.parametrize("job", [queries.run_cleaning, stream_uploads_into_masters])
def test_masters_match_sequential_merge_of_uploads(spark, any_data, job):
    customers, lines = row_by_row.build_expected_masters(any_data)
    assert_matches_records(
        job(spark, any_data),
        flatten_entity_tables(customer=customers, order_line=lines),
    )


def test_cleaning_with_hot_keys(spark, odd_data, as_if_large):
    customers, lines = row_by_row.build_expected_masters(odd_data)
    assert_matches_records(
        queries.run_cleaning(spark, odd_data),
        flatten_entity_tables(customer=customers, order_line=lines),
    )
