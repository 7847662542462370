"""Suggested fixes for recoverable errors in source data. This module does not modify any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_lines, get_invalid_lines, with_iso_times
from tillbook.operators.near_text import find_single_edit_pairs
from tillbook.operators.ranking import ranking_order, top_k_per_group
from tillbook.runtime import materialize

DAY_FIRST_FORMATS = ("dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm", "dd/MM/yyyy")
# A spelling is treated as a typo only if a similar one has at least this many times as many customers.
MIN_FREQUENCY_RATIO = 4


def find_recoverable_lines(raw: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Clean and return the lines dropped for an invalid timestamp that one of ``time_formats`` can parse."""
    bad_time_lines = (
        get_invalid_lines(raw).filter(F.col("reason") == "bad_time").drop("reason")
    )
    return clean_lines(with_iso_times(bad_time_lines, time_formats))


def find_misspelt_regions(
    customers: DataFrame, min_ratio: int = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Return regions one edit away from a much more frequent region, suggesting the most frequent match."""
    region_counts = materialize(
        customers.filter(F.col("region") != "")
        .groupBy("region")
        .agg(F.count("*").alias("customers"))
    )
    directed_pairs = [
        F.struct(
            F.col(region_col).alias("region"),
            F.col(suggestion_col).alias("suggested_region"),
        )
        for region_col, suggestion_col in (("text_a", "text_b"), ("text_b", "text_a"))
    ]
    suggestions = (
        find_single_edit_pairs(region_counts, "region")
        .select(F.inline(F.array(*directed_pairs)))
        .join(region_counts, "region")
        .join(
            region_counts.toDF("suggested_region", "suggested_customers"),
            "suggested_region",
        )
        .filter(F.col("suggested_customers") >= min_ratio * F.col("customers"))
    )
    top_suggestions = top_k_per_group(
        suggestions,
        ["region"],
        ranking_order("suggested_customers", "suggested_region"),
        1,
    )
    return top_suggestions.select(
        "region", "customers", "suggested_region", "suggested_customers"
    )
