"""Expressions over counts and monetary amounts. Amounts are summed as decimals, so totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY_SUM


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null amounts."""
    return zero_if_null(F.sum(amount)).cast(MONEY_SUM)


def weighted_count_if(condition: Column, weight: Column | str) -> Column:
    """Count source rows in pre-aggregated data by summing ``weight`` where ``condition`` is true."""
    return zero_if_null(F.sum(F.when(condition, _to_column(weight))))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division loses precision; return null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Divide integers exactly, discarding the remainder."""
    return F.call_function("div", _to_column(dividend), F.lit(divisor))
