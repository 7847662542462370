"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import connect_duckdb, collect_sorted_rows
from tests.support.row_by_row import table
from tillbook.analytics import estimates, queries
from tillbook.schema import MONEY, Warehouse


@pytest.fixture(autouse=True)
def several_bundles(monkeypatch):
    """Force two-level sketch merging even when there are only a few tasks."""
    monkeypatch.setattr(estimates, "TASKS_PER_BUNDLE", 2)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles_within_tolerance(quantiles, amounts_by_region):
    assert len(quantiles) == len(estimates.PERCENTILES) * len(amounts_by_region)
    for region, percentile, count, amount in quantiles:
        amounts = amounts_by_region[region]
        lower_rank = bisect_left(amounts, amount)
        upper_rank = bisect_right(amounts, amount)
        assert count == len(amounts) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 0.5) * count
            and 100 * upper_rank >= (percentile - 0.5) * count
        )


def test_distinct_counts_per_period(spark, any_data):
    lines_by_period = {}
    for line in table(any_data, "master_order_lines"):
        for period in (
            f"{line['order_date_time']:%Y-%m}",
            f"{line['order_date_time']:%Y}",
            "all",
        ):
            lines_by_period.setdefault(period, []).append(line)
    actual = queries.approx_monthly_counts(spark, any_data).collect()
    assert sorted(row.period for row in actual) == sorted(lines_by_period)
    for period, line_count, approx_orders, approx_mobiles in actual:
        lines = lines_by_period[period]
        assert line_count == len(lines)
        assert is_close(approx_orders, len({line["order_id"] for line in lines}))
        assert is_close(
            approx_mobiles, len({line["mobile_number"] for line in lines} - {None, ""})
        )


def test_monthly_sketch_size_is_bounded_at_high_cardinality(spark):
    lines_df = spark.range(400_000).selectExpr(
        "string(id) AS order_id",
        "string(id % 150000) AS mobile_number",
        "timestamp_ntz'2024-01-01' AS order_date_time",
    )
    sketches_df = estimates.monthly_sketches(lines_df)
    assert sketches_df.select(F.length("orders")).first()[0] < 33_000
    total = (
        estimates.estimate_counts_by_period(sketches_df)
        .filter("period = 'all'")
        .first()
    )
    assert is_close(total.approx_orders, 400_000) and is_close(
        total.approx_mobiles, 150_000
    )


def test_quantiles(spark, any_data):
    exact = connect_duckdb(any_data).sql(
        "SELECT region, list(total_amount ORDER BY total_amount) FROM warehouse_orders "
        "JOIN warehouse_customers USING (customer_id) WHERE total_amount IS NOT NULL GROUP BY region"
    )
    assert_quantiles_within_tolerance(
        queries.approx_order_value_quantiles(spark, any_data).collect(),
        dict(exact.fetchall()),
    )


def test_quantiles_of_many_amounts_exceeding_double_precision(spark):
    base_amount = Decimal("9000000000000000.01")
    count = 200_000
    amount_col = (base_amount + F.col("id")).cast(MONEY)
    orders_df = (
        spark.range(count)
        .select("id", F.lit("C"), amount_col)
        .toDF("order_id", "customer_id", "total_amount")
    )
    warehouse = Warehouse(
        spark.createDataFrame([("C", "North")], ["customer_id", "region"]), orders_df
    )
    amounts = [base_amount + offset for offset in range(count)]
    assert_quantiles_within_tolerance(
        collect_sorted_rows(estimates.estimate_order_value_quantiles(warehouse)),
        {"North": amounts},
    )


def assert_heavy_hitters_match(actual, values_by_column):
    for column, values in values_by_column.items():
        exact_counts, total = Counter(
            value for value in values if value is not None
        ), len(values)
        reported = {row.value: row for row in actual if row.column_name == column}
        assert {
            value for value, count in exact_counts.items() if count >= 0.002 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert (
                exact_counts[value] >= 0.001 * total
                and abs(row.approx_lines - exact_counts[value]) <= 0.001 * total
            )
            assert row.total_lines == total


def test_heavy_hitters(spark, any_data):
    lines = table(any_data, "master_order_lines")
    values_by_column = {
        column: [line[column] for line in lines]
        for column in ("mobile_number", "sku_id")
    }
    assert_heavy_hitters_match(
        queries.approx_heavy_keys(spark, any_data).collect(), values_by_column
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 5 = 0 THEN concat('heavy ', id % 500) WHEN id % 5 > 1 THEN string(id) END AS key"
    df = spark.range(200_000).selectExpr(key_expr)
    keys = [row.key for row in df.collect()]
    assert_heavy_hitters_match(
        estimates.find_heavy_hitters(df, ["key"]).collect(), {"key": keys}
    )
