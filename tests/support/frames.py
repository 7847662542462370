"""Builders for small test DataFrames and input files."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.odd_tables import csv_text, xml_text
from tillbook.schema import CUSTOMER_TYPES, LINE_TYPES, ORDER_TYPES, Uploads, to_ddl
from tillbook.streaming.runner import FILE_SCHEMA, RAW_CUSTOMER_SCHEMA, RAW_LINE_SCHEMA


def day(day_of_month: int) -> date:
    return date(2024, 10, day_of_month)


def raw_customers(spark: SparkSession, *rows: tuple, first_seq: int = 0) -> DataFrame:
    """Build raw customers from (day, customer_id, name, mobile, region) rows in arrival order."""
    full_rows = [
        (seq, day(row[0]), *row[1:], None) for seq, row in enumerate(rows, first_seq)
    ]
    return spark.createDataFrame(full_rows, RAW_CUSTOMER_SCHEMA)


def make_raw_lines(spark: SparkSession, *rows: tuple, first_seq: int = 0) -> DataFrame:
    """Build raw order lines from (day, order_id, mobile, time, sku_id, count, amount) rows in arrival order."""
    full_rows = [
        (seq, day(row[0]), *row[1:], None) for seq, row in enumerate(rows, first_seq)
    ]
    return spark.createDataFrame(full_rows, RAW_LINE_SCHEMA)


def make_customers(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build customers from (customer_id, name, mobile, region) rows."""
    return spark.createDataFrame(rows, to_ddl(CUSTOMER_TYPES))


def line_master(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build an order line master from typed (order_id, mobile, time, sku_id, count, amount) rows in arrival order."""
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    return spark.createDataFrame(
        numbered_rows, to_ddl({"row_no": "bigint"} | LINE_TYPES)
    )


def make_orders(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build orders from typed (order_id, mobile, time, sku_id, count, amount, customer_id) rows."""
    return spark.createDataFrame(rows, to_ddl(ORDER_TYPES))


def customers_csv(*records: tuple) -> str:
    return csv_text(list(CUSTOMER_TYPES), records)


def orders_xml(*records: tuple) -> str:
    return xml_text(list(LINE_TYPES), records)


def files(spark: SparkSession, contents: dict[int, str | None]) -> DataFrame:
    rows = [
        (upload_id, day(1), content)
        for upload_id, content in contents.items()
        if content is not None
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def uploads(
    spark: SparkSession, file_pairs: dict[int, tuple[str | None, str | None]]
) -> Uploads:
    """Build Uploads from a (CSV, XML) content pair per upload ID; None represents a missing file."""
    return Uploads(
        *(
            files(spark, {upload_id: pair[i] for upload_id, pair in file_pairs.items()})
            for i in (0, 1)
        )
    )


def write_landing_files(landing_dir: Path, contents: dict[str, str | bytes]) -> str:
    """Write files to a landing directory and return its path."""
    for name, content in contents.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(landing_dir)
