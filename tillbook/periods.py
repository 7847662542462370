"""Default reporting dates for queries over a data folder.

The dates are fixed so that query results are reproducible. The underlying jobs default to the
current time instead.
"""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from tillbook.functions.dates import SHOP_TIMEZONE

# As-of times for month-end reports, which run on the first morning of the following month.
SEPTEMBER_CLOSE = datetime(2024, 10, 1, 9, 30, tzinfo=ZoneInfo(SHOP_TIMEZONE))
NOVEMBER_CLOSE = datetime(2024, 12, 1, 9, 30, tzinfo=ZoneInfo(SHOP_TIMEZONE))

# Customers are scored on orders placed before this date.
SCORING_DATE = date(2024, 10, 1)

# Models train on orders before these dates; later orders are held out for evaluation.
LAST_MONTH_START = date(2024, 9, 1)
LAST_QUARTER_START = date(2024, 7, 1)

# The date of the daily batch to roll back.
FAULTY_BATCH_DATE = date(2024, 11, 15)
