"""KPI tests on a small dataset with hand-computed expected values. All data is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from tests.support.frames import customers_csv, orders_xml, uploads
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators.matching import orders_by_mobile
from tillbook.plans.daily import PipelinePaths, run_daily_pipeline
from tillbook.plans.masters import read_masters

AS_OF = datetime(2024, 3, 31)
CUSTOMERS = customers_csv(
    ("X1", "  ann o'neil ", "+91 555-0001", " north"),
    ("X2", "BO LI", "0555 0002", "south-east"),
    ("X3", None, "5550003", None),
    ("X4", "di ray", "5550009", "west"),
    ("X5", "ed fox", "5550009", "east"),
    ("X6", "fay", None, "west"),
)
ORDERS = orders_xml(
    ("on the cutoff", "91 555 0001", "2024-03-01T00:00:00", "S1", "1", "100"),
    ("on the cutoff", "915550001", "2024-03-01T00:00:00", "S2", "2.0", "90"),
    ("just before it", "915550001", "2024-02-29T23:59:59", "S1", "1", "40"),
    ("bad numbers", "05550002", "2024-03-10T08:00:00", "S1", "two", "oops"),
    ("in the future", "5550003", "2024-04-15T08:00:00", "S1", "1", "70"),
    ("shared mobile", "5550009", "2024-03-20T08:00:00", "S1", "1", "70"),
    ("no customer", "5559999", "2024-03-21T08:00:00", "S1", "1", "500"),
    ("no such day", "5550003", "2024-02-30T08:00:00", "S1", "1", "10"),
)
MONTHS = [("2024-02", 1), ("2024-03", 4), ("2024-04", 1)]


def make_locations(folder: Path) -> PipelinePaths:
    return PipelinePaths(*(str(folder / name) for name in PipelinePaths._fields))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shop")


@pytest.fixture(scope="module")
def outcome(spark, folder):
    return run_daily_pipeline(
        spark, uploads(spark, {1: (CUSTOMERS, ORDERS)}), make_locations(folder), AS_OF
    )


def test_daily_pipeline_rerun_writes_no_new_files(spark, folder, outcome):
    paths_before = set(folder.rglob("*"))
    run_daily_pipeline(
        spark, uploads(spark, {1: (CUSTOMERS, ORDERS)}), make_locations(folder), AS_OF
    )
    assert set(folder.rglob("*")) == paths_before
