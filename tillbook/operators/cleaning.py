"""Cleaning rules for customers and order lines.

A row is rejected only when it lacks an id, a mobile number or, for order lines, a valid timestamp.
Any other invalid value is set to null and the row is kept. Ids are neither trimmed nor case-folded,
and columns that have no rule pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.parsing import (
    parse_amount,
    parse_count,
    parse_time,
    parse_time_with_formats,
)
from tillbook.functions.text import (
    NULL_TOKENS,
    as_text,
    normalize_mobile,
    null_if_token,
    normalize_name,
)
from tillbook.operators.columns import (
    quoted_col,
    require_columns,
    transform_existing_columns,
)
from tillbook.operators.dedupe import drop_exact_duplicates
from tillbook.schema import (
    CUSTOMER_TYPES,
    DAILY_BATCHES,
    EXTRA_FIELDS,
    LINE_TYPES,
    REQUIRED_CUSTOMER_FIELDS,
    REQUIRED_LINE_FIELDS,
    ArrivalColumns,
)

CUSTOMER_RULES = {
    "mobile_number": normalize_mobile,
    "customer_name": normalize_name,
    "region": normalize_name,
}
LINE_RULES = {
    "mobile_number": normalize_mobile,
    "order_date_time": parse_time,
    "sku_count": parse_count,
    "total_amount": parse_amount,
}


def replace_null_tokens(raw_df: DataFrame) -> DataFrame:
    """Replace null tokens with nulls. Known columns with non-string types are cast to string first."""
    replacements = {}
    for field in raw_df.schema:
        if field.name == EXTRA_FIELDS:
            non_null_entries = F.map_filter(
                EXTRA_FIELDS, lambda _, value: ~value.isin(*NULL_TOKENS)
            )
            replacements[field.name] = F.when(
                F.size(non_null_entries) > 0, non_null_entries
            )
        elif (
            field.dataType == StringType() or field.name in CUSTOMER_TYPES | LINE_TYPES
        ):
            replacements[field.name] = null_if_token(
                as_text(quoted_col(field.name), field.dataType)
            )
    return raw_df.withColumns(replacements)


def with_iso_times(raw_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert non-ISO order timestamps that match one of ``formats`` to ISO, so cleaning does not drop them."""

    def convert_to_iso(text: Column) -> Column:
        fallback_time = F.when(
            parse_time(text).isNull(), parse_time_with_formats(text, formats)
        )
        return F.coalesce(fallback_time.cast("string"), text)

    return (
        transform_existing_columns(raw_df, {"order_date_time": convert_to_iso})
        if formats
        else raw_df
    )


def drop_incomplete_rows(
    raw_df: DataFrame, required_cols: tuple[str, ...], entity: str
) -> DataFrame:
    """Replace null tokens with nulls, then drop rows with a null in any required column."""
    return replace_null_tokens(require_columns(raw_df, required_cols, entity)).dropna(
        subset=required_cols
    )


def get_valid_customers(raw_df: DataFrame) -> DataFrame:
    """Normalise the customer rows that have an id and a mobile number. Does not deduplicate."""
    return transform_existing_columns(
        drop_incomplete_rows(raw_df, REQUIRED_CUSTOMER_FIELDS, "customer"),
        CUSTOMER_RULES,
    )


def get_valid_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the order lines that have an id, a mobile number and a valid timestamp. Does not deduplicate."""
    parsed_df = transform_existing_columns(
        drop_incomplete_rows(raw_df, REQUIRED_LINE_FIELDS, "order"), LINE_RULES
    )
    return parsed_df.filter(F.col("order_date_time").isNotNull())


def clean_customers(
    raw_df: DataFrame, arrival_cols: ArrivalColumns = DAILY_BATCHES
) -> DataFrame:
    """Return valid customer rows, deduplicated per batch after normalisation, keeping the first occurrence."""
    return drop_exact_duplicates(get_valid_customers(raw_df), arrival_cols.position)


def clean_lines(
    raw_df: DataFrame, arrival_cols: ArrivalColumns = DAILY_BATCHES
) -> DataFrame:
    """Return valid order lines, deduplicated per batch after parsing, keeping the first occurrence."""
    return drop_exact_duplicates(get_valid_lines(raw_df), arrival_cols.position)


def _is_missing(name: str) -> Column:
    return null_if_token(F.col(name).cast("string")).isNull()


def _missing_key_reason(id_col: str) -> Column:
    return F.when(_is_missing(id_col), "missing_id").when(
        _is_missing("mobile_number"), "missing_mobile"
    )


def get_invalid_customers(raw_df: DataFrame) -> DataFrame:
    """Return the customer rows that cleaning rejects, unchanged, with the first ``reason`` that applies."""
    require_columns(raw_df, REQUIRED_CUSTOMER_FIELDS, "customer")
    return raw_df.withColumn("reason", _missing_key_reason("customer_id")).dropna(
        subset="reason"
    )


def get_invalid_lines(raw_df: DataFrame) -> DataFrame:
    """Return the order lines that cleaning rejects, unchanged, with the first ``reason`` that applies."""
    require_columns(raw_df, REQUIRED_LINE_FIELDS, "order")
    reason = (
        _missing_key_reason("order_id")
        .when(_is_missing("order_date_time"), "missing_time")
        .when(parse_time(F.col("order_date_time").cast("string")).isNull(), "bad_time")
    )
    return raw_df.withColumn("reason", reason).dropna(subset="reason")
