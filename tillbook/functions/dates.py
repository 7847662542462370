"""Date expressions over wall-clock timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta
from datetime import time as time_of_day
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter

# The shop's time zone and the lookback window for "recent spend".
SHOP_TIMEZONE = "Asia/Kolkata"
TRAILING_DAYS = 30
# Reporting time on the day after the batch date.
REPORT_TIME = time_of_day(9, 30)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would shift the value by the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return F.to_date(time)


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, a cheaper grouping key than the month label."""
    return F.trunc(day_of(time), "month")


def month_label(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(day_of(time).cast("string"), "-", 2)


def month_number(time: Column | str) -> Column:
    """Return an absolute month index, for computing differences in calendar months."""
    return F.year(day_of(time)) * 12 + F.month(day_of(time))


def local_time(timestamp: datetime | None = None, tz: str = SHOP_TIMEZONE) -> datetime:
    """Convert ``timestamp`` (default: now) to naive local time in ``tz``. Naive input is returned unchanged."""
    try:
        zone = ZoneInfo(tz)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise InvalidParameter(f"unknown time zone: {tz!r}") from error
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(zone).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def trailing_cutoff(
    as_of: datetime | None = None, tz: str = SHOP_TIMEZONE, days: int = TRAILING_DAYS
) -> datetime:
    """Return the local time ``days`` before ``as_of``, without truncating to midnight."""
    return local_time(as_of, tz) - timedelta(days=days)


def placed_since(cutoff: datetime) -> Column:
    """Return whether an order was placed at or after ``cutoff``. Future-dated orders are included."""
    return F.col("order_date_time") >= timestamp_ntz_literal(cutoff)


def placed_before(cutoff: date | datetime) -> Column:
    """Return whether an order was placed strictly before ``cutoff``; a date means the start of that day."""
    return F.col("order_date_time") < timestamp_ntz_literal(cutoff)
