"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.running import sort_within_groups
from tillbook.operators.skew import with_group_totals
from tillbook.runtime import materialize


def compute_histogram_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from one row per group and value, with its frequency in ``count_col``.

    Unlike Spark's built-in exact median, this does not collect a group's values in a single task's memory.
    """
    histogram = materialize(histogram)
    with_sizes = with_group_totals(histogram, keys, {"_size": F.sum(count_col)})
    cumulative = (
        sort_within_groups(with_sizes, keys, [value_col], keyed_like=histogram)
        .running_sum(_through=F.col(count_col))
        .rows
    )
    cum_count = F.col("_through")
    group_size = F.col("_size")
    median_rows = cumulative.filter(
        (2 * cum_count >= group_size)
        & (2 * (cum_count - F.col(count_col)) <= group_size)
    )
    return median_rows.groupBy(*keys).agg(
        F.avg(value_col).cast("double").alias("median")
    )
