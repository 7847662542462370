"""Upsert cleaned batches into a master table, keeping the latest record per key.

A master table stores each row's arrival order: its feed's batch column (null for initial rows) and
``row_no``. A merge therefore takes the maximum per key. Merges are idempotent and order-independent,
and any number of batches can be merged in one shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.operators.cleaning import clean_customers, clean_lines
from tillbook.operators.columns import union_all
from tillbook.operators.dedupe import keep_latest_by_key
from tillbook.operators.running import sort_within_groups
from tillbook.schema import (
    CUSTOMER_KEY,
    DAILY_BATCHES,
    LINE_KEY,
    ORDER_KEY,
    UPLOADS,
    ArrivalColumns,
)


def as_master_rows(
    cleaned_df: DataFrame, feed: ArrivalColumns = DAILY_BATCHES
) -> DataFrame:
    """Rename the feed's position column to ``row_no`` to match the master schema."""
    return cleaned_df.withColumnRenamed(feed.position, "row_no")


def get_arrival_columns(master_df: DataFrame) -> list[str]:
    """Return the columns that sort a master table by arrival order."""
    batch_cols = [
        feed.batch
        for feed in (DAILY_BATCHES, UPLOADS)
        if feed.batch in master_df.columns
    ]
    if len(batch_cols) > 1:
        raise InvalidParameter(
            "daily batches and uploads have no common order: merge only one kind"
        )
    return [*batch_cols, "row_no"]


def merge_customers(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name and keep the latest record for each customer."""
    df = union_all(tables)
    return keep_latest_by_key(df, CUSTOMER_KEY, get_arrival_columns(df))


def merge_lines(*tables: DataFrame, without_sku: int | str | None = None) -> DataFrame:
    """Union the tables by column name and keep the latest record for each order and SKU.

    Lines missing from a re-sent order are retained. A batch without a SKU column is merged on the order
    key alone, which leaves one line for every order received up to that point. Only the latest such
    batch affects the result; ``without_sku`` identifies it by upload ID or ISO date.
    """
    df = union_all(tables)
    arrival_cols = get_arrival_columns(df)
    if "sku_id" not in df.columns:
        df = df.withColumn("sku_id", F.lit(None).cast("string"))
    if without_sku is not None:
        is_later_batch = F.coalesce(
            F.col(arrival_cols[0]) > F.lit(without_sku), F.lit(False)
        )
        df = keep_latest_by_key(
            df.filter(~is_later_batch), ORDER_KEY, arrival_cols
        ).unionByName(df.filter(is_later_batch))
    return keep_latest_by_key(df, LINE_KEY, arrival_cols)


def upsert_customer_batches(master_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the customer master with the raw daily batches cleaned and upserted."""
    return merge_customers(master_df, as_master_rows(clean_customers(raw_df)))


def upsert_line_batches(master_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the order line master with the raw daily batches cleaned and upserted."""
    return merge_lines(master_df, as_master_rows(clean_lines(raw_df)))


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the most recently received line for each order."""
    return keep_latest_by_key(lines, ORDER_KEY, get_arrival_columns(lines))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, a 1-based row number within each order, sorted by arrival."""
    return (
        sort_within_groups(lines, ORDER_KEY, get_arrival_columns(lines))
        .numbered("line_no")
        .rows
    )
