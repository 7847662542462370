"""Top-k selection. Each task keeps only its local top k rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter


def validate_limit(limit: int) -> int:
    """Return ``limit``, or raise ``InvalidParameter`` if it is below 1."""
    if limit < 1:
        raise InvalidParameter(f"limit must be at least 1, got {limit}")
    return limit


def ranking_order(metric: str, key: str) -> list[Column]:
    """Return the sort order for all rankings: ``metric`` descending, nulls last, ties broken by ``key``."""
    return [F.desc_nulls_last(metric), F.asc_nulls_first(key)]


def top_k(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``. Ties do not extend the result."""
    return df.orderBy(*order_by).limit(validate_limit(limit))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the ``position`` column."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(
        F.col(position) <= validate_limit(limit)
    )
