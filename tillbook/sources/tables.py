"""Readers for a data folder, which contains the shop's eight tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import (
    CUSTOMER_TYPES,
    FILE_TYPES,
    ORDER_TYPES,
    Masters,
    RawRows,
    Uploads,
    Warehouse,
    to_ddl,
)

TABLE_NAMES = (
    "customer_files",
    "order_files",
    "raw_customers",
    "raw_order_lines",
    "master_customers",
    "master_order_lines",
    "warehouse_customers",
    "warehouse_orders",
)
# Upstream sources can add columns to the raw and master tables, so those schemas are inferred from the files.
_FIXED_TYPES = {
    "customer_files": FILE_TYPES,
    "order_files": FILE_TYPES,
    "warehouse_customers": CUSTOMER_TYPES,
    "warehouse_orders": ORDER_TYPES,
}


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables of a data folder, individually or in pairs by pipeline stage."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table, applying its fixed schema if it has one."""
        reader = (
            self.spark.read.schema(to_ddl(_FIXED_TYPES[table]))
            if table in _FIXED_TYPES
            else self.spark.read
        )
        return reader.parquet(self.path(table))

    def uploads(self) -> Uploads:
        """Read the uploaded files awaiting ingestion."""
        return Uploads(self.read("customer_files"), self.read("order_files"))

    def raw(self) -> RawRows:
        """Read the raw daily batches awaiting cleaning."""
        return RawRows(self.read("raw_customers"), self.read("raw_order_lines"))

    def masters(self) -> Masters:
        """Read the customer and order line master tables."""
        return Masters(self.read("master_customers"), self.read("master_order_lines"))

    def warehouse(self) -> Warehouse:
        """Read the customer and order warehouse tables."""
        return Warehouse(
            self.read("warehouse_customers"), self.read("warehouse_orders")
        )
