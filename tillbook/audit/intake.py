"""Ingestion audits for daily batches: row counts, rejected rows, column profiles and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.dates import day_of, month_start
from tillbook.functions.numbers import weighted_count_if
from tillbook.functions.text import null_if_token
from tillbook.operators.cleaning import get_invalid_customers, get_invalid_lines
from tillbook.operators.columns import quoted_col, union_with_label, union_all
from tillbook.schema import ArrivalColumns, RawRows


def _count_clean_rows_and_new_keys(
    valid: DataFrame, master: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count valid_rows, clean_rows and new_keys per batch, treating the master as a batch with a null date."""
    records = valid.drop("seq")
    deduplicated = records.groupBy(*map(quoted_col, records.columns)).agg(
        F.count("*").alias("copies")
    )
    # Grouping sets compute the per-batch totals and each key's first batch in a single pass.
    is_batch = F.grouping("batch_date") == 0
    in_master = F.count("batch_date") < F.count("*")
    return (
        union_all(
            [deduplicated.select(*key, "batch_date", "copies"), master.select(*key)]
        )
        .groupingSets([["batch_date"], key], "batch_date", *key)
        .agg(
            F.min("batch_date").alias("first_batch"),
            F.when(is_batch, F.sum("copies")).alias("valid_rows"),
            F.when(is_batch, F.count("*")).alias("clean_rows"),
            (~is_batch & ~in_master).alias("is_new_key"),
        )
        .groupBy(F.col("first_batch").alias("batch_date"))
        .agg(
            F.sum("valid_rows").alias("valid_rows"),
            F.sum("clean_rows").alias("clean_rows"),
            F.count_if("is_new_key").alias("new_keys"),
        )
    )


def compute_batch_row_counts(
    raw: DataFrame, valid: DataFrame, master: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count each batch's rows at every stage, from raw input through cleaning to the master table.

    ``valid`` holds the rows of ``raw`` that pass validation, before deduplication.
    """
    is_master = F.col("batch_date").isNull()
    added_rows = F.when(is_master, F.col("clean_rows")).otherwise(F.col("new_keys"))
    # The unpartitioned window is safe because there is only one row per daily batch.
    return (
        raw.groupBy("batch_date")
        .agg(F.count("*").alias("raw_rows"))
        .join(_count_clean_rows_and_new_keys(valid, master, key), "batch_date", "full")
        .fillna(0)
        .select(
            "batch_date",
            "raw_rows",
            (F.col("raw_rows") - F.col("valid_rows")).alias("dropped_rows"),
            (F.col("valid_rows") - F.col("clean_rows")).alias("duplicate_rows"),
            "clean_rows",
            "new_keys",
            F.sum(added_rows).over(Window.orderBy("batch_date")).alias("master_rows"),
        )
        .filter(~is_master)
    )


def dropped_rows(raw: RawRows) -> DataFrame:
    """Return the full, unmodified rows that cleaning drops, labelled with ``entity`` and ``reason``."""
    return union_with_label(
        "entity",
        {
            "customer": get_invalid_customers(raw.customers),
            "order_line": get_invalid_lines(raw.lines),
        },
    )


def build_rejection_report(
    dropped: DataFrame, arrival_columns: ArrivalColumns
) -> DataFrame:
    """Return each dropped row's source position, rejection reason and keys so the sender can correct it."""
    record_id = F.coalesce("customer_id", "order_id").alias("record_id")
    return dropped.select(
        "entity",
        arrival_columns.position,
        arrival_columns.batch,
        "reason",
        record_id,
        "mobile_number",
        "order_date_time",
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute the row, missing and distinct counts and the maximum length per batch and string column."""
    string_columns = [
        quoted_col(field.name) for field in raw.schema if field.dataType == StringType()
    ]
    return (
        raw.unpivot("batch_date", string_columns, "column_name", "value")
        .groupBy(
            "batch_date", "column_name", null_if_token(F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("batch_date", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            weighted_count_if(F.col("value").isNull(), "copies").alias("missing_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def compute_arrival_delays(cleaned_lines: DataFrame) -> DataFrame:
    """Compute per-batch statistics on the delay in days between each line's order date and batch date.

    Lines are pre-aggregated by batch and order date, so the exact percentile is computed from a
    small histogram with at most one row per calendar day.
    """
    delay = F.col("delay")
    batch_window = Window.partitionBy("batch_date")
    reaches_p95 = 100 * F.sum("lines").over(batch_window.orderBy(delay)) >= 95 * F.sum(
        "lines"
    ).over(batch_window)
    reopened_month = F.when(
        month_start("day") < month_start("batch_date"), month_start("day")
    )
    return (
        cleaned_lines.groupBy("batch_date", day_of("order_date_time").alias("day"))
        .agg(F.count("*").alias("lines"))
        .withColumn("delay", F.datediff("batch_date", "day"))
        .withColumn("covers_95_percent", reaches_p95)
        .groupBy("batch_date")
        .agg(
            F.sum("lines").alias("line_count"),
            weighted_count_if(delay < 0, "lines").alias("future_lines"),
            weighted_count_if(delay == 0, "lines").alias("same_day_lines"),
            weighted_count_if(delay > 0, "lines").alias("late_lines"),
            F.min(F.when(F.col("covers_95_percent"), delay)).alias("p95_delay_days"),
            F.max(delay).alias("max_delay_days"),
            F.count_distinct(reopened_month).alias("months_reopened"),
        )
    )
