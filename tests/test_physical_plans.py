"""Tests for the physical plan properties that queries need to scale to large tables."""

import re
from datetime import date

import pytest

from tillbook.catalog import all_queries, discover_queries
from tillbook.plans.masters import adopt_masters

QUERIES = all_queries()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name", [*discover_queries("kpis"), "clean_customers", "clean_orders"]
)
def test_cleaning_and_kpis_avoid_python_udfs_and_forced_broadcasts(
    spark, odd_data, as_if_large, name
):
    assert not re.search(
        "Python|InArrow|Cartesian|Broadcast",
        get_physical_plan(QUERIES[name](spark, odd_data)),
    )


@pytest.mark.parametrize(
    "name", ["dedupe_keep_last", "top_customers_per_region", "daily_top_customers"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_data, name):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES[name](spark, odd_data)),
    )
