"""Schemas, keys and table containers for customers and order lines."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

CUSTOMER_TYPES = {
    "customer_id": "string",
    "customer_name": "string",
    "mobile_number": "string",
    "region": "string",
}
# total_amount is the order-level total, repeated on every line of the order.
LINE_TYPES = {
    "order_id": "string",
    "mobile_number": "string",
    "order_date_time": "timestamp_ntz",
    "sku_id": "string",
    "sku_count": "int",
    "total_amount": MONEY,
}
ORDER_TYPES = {**LINE_TYPES, "customer_id": "string"}
FILE_TYPES = {"upload_id": "bigint", "upload_date": "date", "content": "string"}

# Fields in uploaded files that are parsed into dedicated columns. Any other field is stored in the
# EXTRA_FIELDS map column and promoted to a top-level column when merged into a master table.
CUSTOMER_FIELDS = (*CUSTOMER_TYPES, "loyalty_tier")
LINE_FIELDS = (*LINE_TYPES, "channel")
EXTRA_FIELDS = "extra_fields"

REQUIRED_CUSTOMER_FIELDS = ("customer_id", "mobile_number")
REQUIRED_LINE_FIELDS = ("order_id", "mobile_number", "order_date_time")

CUSTOMER_KEY = ("customer_id",)
ORDER_KEY = ("order_id",)
LINE_KEY = ("order_id", "sku_id")

# Maximum string length, in code points, for each warehouse column.
LENGTH_LIMITS = {
    "customer_id": 50,
    "customer_name": 255,
    "mobile_number": 20,
    "region": 100,
    "order_id": 50,
    "sku_id": 50,
}


class ArrivalColumns(NamedTuple):
    """Names of the columns that define arrival order: the batch, then the position within the batch."""

    batch: str
    position: str


DAILY_BATCHES = ArrivalColumns("batch_date", "seq")
UPLOADS = ArrivalColumns("upload_id", "position")


class Uploads(NamedTuple):
    """Uploaded files, one per row, with upload_id, upload_date and the full file content."""

    customer_files: DataFrame
    order_files: DataFrame


class RawRows(NamedTuple):
    """Parsed records before cleaning, with all values as strings."""

    customers: DataFrame
    lines: DataFrame


class Masters(NamedTuple):
    """The cumulative cleaned tables: one row per customer, and one per order and SKU."""

    customers: DataFrame
    lines: DataFrame


class Warehouse(NamedTuple):
    """The reporting tables: one row per customer, and one per order with its customer resolved."""

    customers: DataFrame
    orders: DataFrame


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names and types to a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in column_types.items()
    )
