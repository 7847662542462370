"""Infer unit prices from order totals, and estimate order totals from those prices.

Order lines have no price. Each pass allocates every order's total to its lines using the current
prices, then updates each SKU's price to the weighted median of its implied unit prices. Medians are
robust to discounts and mistyped totals, and lines with a larger share of their order get more weight.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import placed_before
from tillbook.operators.skew import lookup, with_group_totals
from tillbook.runtime import materialize
from tillbook.schema import ORDER_KEY

NUM_PASSES = 2
# Prices are bucketed on a log scale with this ratio. That bounds each SKU's histogram at a few tens of
# thousands of rows, regardless of sales volume.
PRICE_STEP = 1.002

_BASKET_COLUMNS = ("order_id", "sku_id", "sku_count", "total_amount")


class PriceList(NamedTuple):
    """The ``price`` of each known sku_id, and a default price for unseen SKUs."""

    skus: DataFrame
    default: float


def _units() -> Column:
    return F.when(F.col("sku_count").isNull(), 1).otherwise(
        F.greatest("sku_count", F.lit(0))
    )


def _add_line_prices(lines: DataFrame, prices: PriceList) -> DataFrame:
    """Add each line's ``price``, and ``is_guess`` to flag an imputed price or quantity."""
    return lookup(
        lines, prices.skus, "sku_id", "left", spread_by=_BASKET_COLUMNS
    ).withColumns(
        {
            "is_guess": F.col("price").isNull() | F.col("sku_count").isNull(),
            "price": F.coalesce("price", F.lit(prices.default)),
        }
    )


def _refine_prices(priced_lines: DataFrame, keyed_like: DataFrame) -> PriceList:
    line_value = F.col("price") * _units()
    order_aggs = {
        "known_total": F.max("total_amount"),
        "order_value": F.sum(line_value),
    }
    implied_price = F.col("price") * F.col("known_total") / F.col("order_value")
    weight = F.ceil(1000 * F.pow(line_value / F.col("order_value"), 4))
    sku_window = Window.partitionBy("sku_id")
    reaches_median = 2 * F.sum("weight").over(sku_window.orderBy("step")) >= F.sum(
        "weight"
    ).over(sku_window)
    sku_medians = materialize(
        with_group_totals(priced_lines, ORDER_KEY, order_aggs, keyed_like)
        .filter(
            (F.col("known_total") > 0)
            & (F.col("sku_count") > 0)
            & F.col("sku_id").isNotNull()
        )
        .groupBy("sku_id", F.rint(F.log(PRICE_STEP, implied_price)).alias("step"))
        .agg(F.sum(weight).alias("weight"))
        .withColumn("reaches_half", reaches_median)
        .filter("reaches_half")
        .groupBy("sku_id")
        .agg(F.min("step").alias("step"))
    )
    mean_step = sku_medians.agg(F.avg("step")).first()[0]
    return PriceList(
        sku_medians.select("sku_id", F.pow(PRICE_STEP, "step").alias("price")),
        0.0 if mean_step is None else PRICE_STEP**mean_step,
    )


def fit_prices(lines: DataFrame, passes: int = NUM_PASSES) -> PriceList:
    """Learn unit prices from the orders that have a positive total, starting from equal prices."""
    prices = _refine_prices(lines.withColumn("price", F.lit(1.0)), lines)
    for _ in range(passes - 1):
        prices = _refine_prices(_add_line_prices(lines, prices), lines)
    return prices


def price_orders(lines: DataFrame, prices: PriceList, *extra_aggs: Column) -> DataFrame:
    """Return each order's line_count, known_total and estimated_total, plus any ``extra_aggs``."""
    # Cast to decimal so the sum does not depend on aggregation order.
    line_value = (F.col("price") * _units()).try_cast("decimal(34,2)")
    return (
        _add_line_prices(lines, prices)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.max("total_amount").alias("known_total"),
            F.sum(line_value).cast("double").alias("estimated_total"),
            *extra_aggs,
        )
    )


def estimate_totals(lines: DataFrame, learn_before: date) -> DataFrame:
    """Fit prices on orders before ``learn_before`` that have a total, and estimate totals for the rest."""
    order_aggs = {
        "totals": F.count("total_amount"),
        "is_past": F.bool_and(placed_before(learn_before)),
    }
    is_training = ((F.col("totals") > 0) & F.col("is_past")).alias("teaches")
    flagged = materialize(
        with_group_totals(lines, ORDER_KEY, order_aggs).select(
            *_BASKET_COLUMNS, is_training
        )
    )
    return price_orders(
        flagged.filter(~F.col("teaches")), fit_prices(flagged.filter("teaches"))
    )
