"""Streaming results are independent of micro-batch boundaries, ordering, restarts and redelivery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import row_by_row
from tests.support.compare import assert_matches_records, collect_sorted_rows
from tests.support.frames import customers_csv, orders_xml, make_raw_lines, uploads
from tillbook.plans.masters import read_masters, rejected_uploads
from tillbook.plans.queries import masters_store
from tillbook.schema import CUSTOMER_FIELDS, LINE_FIELDS
from tillbook.sources.snapshots import Store
from tillbook.sources.tables import DataFolder
from tillbook.streaming import live, tables
from tillbook.streaming.runner import RAW_LINE_SCHEMA, start_stream, read_inbox_stream


@pytest.fixture
def data(spark, odd_data):
    return DataFolder(spark, odd_data)


def make_out_of_order_increments(df, *key):
    """Hash-partition rows into three micro-batches and return them out of order, with one replayed."""
    return [
        df.filter(F.pmod(F.hash(*key), F.lit(3)) == bucket) for bucket in (2, 0, 1, 2)
    ]


def process_increments(store, job, increments):
    for increment in increments:
        store.update(lambda draft, increment=increment: job(draft, increment))
    return store.current()


def test_uploads_wait_for_both_files_and_take_precedence_by_id(data, tmp_path):
    increments = make_out_of_order_increments(
        tables.upload_stream(*data.uploads()), "kind", "upload_id"
    )
    snapshot = process_increments(
        masters_store(data, str(tmp_path)), tables.update_masters, increments
    )
    expected = row_by_row.build_expected_masters(data.root)
    for master, fields, records in zip(
        read_masters(snapshot), (CUSTOMER_FIELDS, LINE_FIELDS), expected
    ):
        assert_matches_records(master.select(*fields, "upload_id"), records)
    rejected = [
        upload
        for upload in row_by_row.verdicts(data.root)
        if upload["status"] != "accepted"
    ]
    assert_matches_records(
        rejected_uploads(snapshot).select("upload_id", "status"), rejected
    )


def test_redelivered_upload_is_merged_or_rejected_on_conflict(spark, store):
    def make_upload(upload_id, name):
        files = (
            customers_csv(("C", name, "5")),
            orders_xml(("O", "5", "2024-10-01", "S")),
        )
        return tables.upload_stream(*uploads(spark, {upload_id: files}))

    snapshot = process_increments(
        store,
        tables.update_masters,
        [
            make_upload(1, "wrong"),
            make_upload(1, "right")
            .union(make_upload(2, "x"))
            .union(make_upload(2, "y")),
        ],
    )
    assert collect_sorted_rows(read_masters(snapshot).customers, "customer_name") == [
        ("Right",)
    ]
    assert collect_sorted_rows(rejected_uploads(snapshot), "upload_id", "status") == [
        (2, "unreadable_file")
    ]


def test_inbox_preserves_declared_extra_columns(spark, store, tmp_path):
    lines = make_raw_lines(
        spark, (1, "O", "555", "2024-10-01", "S", "1", "9")
    ).withColumn("till.no", F.lit("3"))
    for _ in range(2):
        lines.write.parquet(str(tmp_path / "order_lines"), mode="append")
        live.start_clean_lines_stream(
            str(tmp_path), store, further=["till.no"]
        ).awaitTermination()
    assert collect_sorted_rows(
        store.current().read(tables.CLEAN_LINES), "`till.no`"
    ) == [("3",)]


class TestRecovery:
    @pytest.fixture
    def run(self, spark, tmp_path):
        """Return a function that runs a streaming job over an inbox seeded with one order line."""
        inbox = str(tmp_path / "inbox")
        make_raw_lines(
            spark, (1, "O", "555", "2024-10-01", "S", "1", "9")
        ).write.parquet(inbox)
        return lambda store, job: start_stream(
            read_inbox_stream(spark, inbox, RAW_LINE_SCHEMA), store, job
        ).awaitTermination()

    @staticmethod
    def copy_twice(draft, df):
        draft.append("first", df)
        draft.append("second", df)

    def test_restart_completes_interrupted_micro_batch(self, spark, store, run):
        with pytest.raises(
            StreamingQueryException, match="stopped after writing first"
        ):
            run(Store(spark, store.root, stop_after="first"), self.copy_twice)
        assert store.latest() is None
        run(store, self.copy_twice)
        assert [store.current().read(name).count() for name in ("first", "second")] == [
            1,
            1,
        ]

    def test_crash_after_publish_does_not_reapply_micro_batch(self, spark, store, run):
        class CrashingStore(Store):
            def update(self, change, basis=None):
                super().update(change, basis)
                raise OSError("made-up crash before Spark records its progress")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run(CrashingStore(spark, store.root), self.copy_twice)
        published = store.current()
        run(store, self.copy_twice)
        assert (store.current().name, published.count("first")) == (published.name, 1)
        assert "None" not in published.basis
