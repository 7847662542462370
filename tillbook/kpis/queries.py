"""KPI queries over a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tillbook.kpis.statements import TopCustomersRequest, query_top_customers
from tillbook.operators.matching import (
    orders_by_holder,
    orders_by_mobile,
    orders_by_owner,
)
from tillbook.periods import SEPTEMBER_CLOSE
from tillbook.sources.tables import DataFolder

OFFICE_REQUESTS = (
    TopCustomersRequest("Asia/Kolkata", 10),
    TopCustomersRequest("UTC", 25),
    TopCustomersRequest("America/Los_Angeles", 100),
)


def top_customers_by_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customers by spend for three offices, each with its own time zone and row limit."""
    return query_top_customers(
        DataFolder(spark, data_dir).warehouse(), OFFICE_REQUESTS, SEPTEMBER_CLOSE
    )


def order_level_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate master lines to order level, with a row for each customer matching the order's mobile number."""
    return orders_by_holder(DataFolder(spark, data_dir).masters())


def order_level_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate master lines to order level, matching each line to at most one customer."""
    return orders_by_owner(DataFolder(spark, data_dir).masters())
