"""Expressions that parse strings into timestamps and numbers.

Spark's casts accept more than the input format allows (a bare year as a timestamp, non-ASCII digits
as a number), so a regex validates each value and the cast only converts it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_AFTER_SECONDS_PATTERN = r"(?<![T ]\d\d:\d\d|-\d\d)(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN}(?:[T ]{_TIME_OF_DAY_PATTERN})?)(?:{_OFFSET_AFTER_SECONDS_PATTERN})? *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as wall-clock time, ignoring its offset; return null if invalid."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_time_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse wall-clock time with the first matching Spark datetime pattern; return null if none matches."""
    # The only lenient parser that takes a pattern returns an instant, so parse the text as UTC.
    utc_text = F.concat(F.trim(text), F.lit(" Z"))
    instant = F.coalesce(
        *(F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")) for pattern in formats)
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def parse_time_strict(text: Column) -> Column:
    """Parse a timestamp written by this library. Malformed input fails the job."""
    parse_error = F.raise_error(F.concat(F.lit("stored time does not parse: "), text))
    return F.when(text.isNotNull(), F.coalesce(parse_time(text), parse_error))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # The decimal cast fails or is very slow on extreme exponents such as 0e99 and 1e-999999999.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-9
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.when(is_near_zero, "0").otherwise(text)
    ).try_cast(decimal_type)


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero; return null on invalid input or overflow."""
    return _parse_decimal(text, MONEY)


def parse_count(text: Column) -> Column:
    """Parse a count such as ``2`` or ``2.0``; return null on invalid input or overflow."""
    return _parse_decimal(text, "decimal(10,0)").try_cast("int")
