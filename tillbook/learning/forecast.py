"""Top-down forecast of daily orders by region.

A small region's history is mostly noise, so total orders are forecast first, from the recent level,
year-over-year trend, day-of-week effect and last year's seasonality. The total is then allocated to
regions by their recent share of orders.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of
from tillbook.functions.numbers import weighted_count_if, zero_if_null, safe_divide
from tillbook.operators.matching import orders_with_region
from tillbook.runtime import materialize
from tillbook.schema import Warehouse

LEVEL_WINDOW_DAYS = 56
YEAR_DAYS = 364
SHARE_HALF_LIFE_DAYS = 90
# Last year's seasonal effect is ignored within this many standard errors, and shrunk beyond that.
SEASON_ERRORS = 2.0


def _forecast_total_orders(history: DataFrame, start: date) -> DataFrame:
    """Forecast total ``shop_orders`` per forecast_date, from rows of forecast_date, day and orders."""
    age = F.datediff(F.lit(start), "day")
    last_year = F.add_months("forecast_date", -12)
    stats = history.groupBy("forecast_date").agg(
        F.max(age).alias("known_days"),
        weighted_count_if(age <= LEVEL_WINDOW_DAYS, "orders").alias("recent"),
        weighted_count_if(
            (age - YEAR_DAYS).between(1, LEVEL_WINDOW_DAYS), "orders"
        ).alias("recent_last_year"),
        weighted_count_if(F.abs(F.datediff(last_year, "day")) <= 3, "orders").alias(
            "week_last_year"
        ),
        weighted_count_if(
            (age <= YEAR_DAYS) & (F.weekday("day") == F.weekday("forecast_date")),
            "orders",
        ).alias("weekday"),
        weighted_count_if(age <= YEAR_DAYS, "orders").alias("year"),
    )
    has_prior_year = F.col("known_days") >= YEAR_DAYS + LEVEL_WINDOW_DAYS
    level = F.col("recent") / F.least("known_days", F.lit(LEVEL_WINDOW_DAYS))
    slope = F.when(
        has_prior_year,
        (level - F.col("recent_last_year") / LEVEL_WINDOW_DAYS) / YEAR_DAYS,
    ).otherwise(0)

    def project_trend(day: Column | str) -> Column:
        return F.greatest(
            level
            + slope * (F.datediff(day, F.lit(start)) + (LEVEL_WINDOW_DAYS + 1) / 2),
            F.lit(0),
        )

    weekly_baseline = 7 * project_trend(last_year)
    residual = F.col("week_last_year") - weekly_baseline
    shrinkage_factor = F.greatest(
        1 - safe_divide(SEASON_ERRORS**2 * weekly_baseline, residual**2), F.lit(0)
    )
    seasonal_factor = 1 + zero_if_null(
        F.when(
            has_prior_year, shrinkage_factor * safe_divide(residual, weekly_baseline)
        )
    )
    weekday_factor = 7 * (F.col("weekday") + 1) / (F.col("year") + 7)
    return stats.select(
        "forecast_date",
        (project_trend("forecast_date") * seasonal_factor * weekday_factor).alias(
            "shop_orders"
        ),
    )


def forecast_regional_orders(
    warehouse: Warehouse, start: date, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier orders, alongside actuals and a naive baseline.

    The baseline repeats the same weekday of the week before ``start``.
    """
    daily_orders = materialize(
        orders_with_region(warehouse)
        .dropna(subset="order_date_time")
        .groupBy("region", day_of("order_date_time").alias("day"))
        .agg(F.count("*").alias("orders"))
    )
    age = F.datediff(F.lit(start), "day")
    # Cast to decimal so the sum does not depend on aggregation order.
    decayed_orders = (F.col("orders") * F.pow(0.5, age / SHARE_HALF_LIFE_DAYS)).cast(
        "decimal(24,6)"
    )
    weight = weighted_count_if(age > 0, decayed_orders)
    horizon = F.explode(
        F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    )
    with_forecast_dates = daily_orders.withColumn("forecast_date", horizon)
    same_day_last_week = age.between(1, 7) & (
        F.weekday("day") == F.weekday("forecast_date")
    )
    regions = (
        with_forecast_dates.groupBy("region", "forecast_date")
        .agg(
            weighted_count_if(F.col("day") == F.col("forecast_date"), "orders").alias(
                "actual_orders"
            ),
            weighted_count_if(same_day_last_week, "orders").alias("naive_orders"),
            weight.alias("weight"),
            F.bool_or(age > 0).alias("has_history"),
        )
        .filter("has_history")
    )
    share = zero_if_null(safe_divide("weight", daily_orders.agg(weight).scalar()))
    return (
        regions.join(
            _forecast_total_orders(with_forecast_dates.filter(age > 0), start),
            "forecast_date",
        )
        .withColumn("forecast_orders", share * F.col("shop_orders"))
        .select(
            "region",
            "forecast_date",
            "actual_orders",
            "naive_orders",
            "forecast_orders",
        )
    )
