"""Tests for audits and analytics against hand-computed results. All test data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.compare import collect_sorted_rows
from tests.support.frames import (
    make_customers,
    line_master,
    make_orders,
    make_raw_lines,
)
from tillbook.analytics.customers import find_lapsed_customers
from tillbook.audit import attribution, corrections, repairs
from tillbook.schema import Masters, Warehouse

NOON = datetime(2024, 6, 1, 12)


def test_recovers_lines_rejected_only_for_timestamp_format(spark):
    raw_df = make_raw_lines(
        spark,
        (1, "day first", "5", " 10/03/2024 02:30", "S", "1", "9"),
        (1, "day first", "5", "10/03/2024 02:30:00", "S", "1", "9"),
        (1, "no such day", "5", "30/02/2024", "S", "1", "9"),
        (1, "no mobile", "NA", "10/03/2024", "S", "1", "9"),
        (1, "valid already", "5", "2024-03-10", "S", "1", "9"),
    )
    recovered_df = repairs.find_recoverable_lines(raw_df, repairs.DAY_FIRST_FORMATS)
    assert collect_sorted_rows(recovered_df, "seq", "order_date_time") == [
        (0, datetime(2024, 3, 10, 2, 30))
    ]


def test_rare_region_maps_to_most_frequent_similar_spelling(spark):
    regions = (
        ["West"] * 9
        + ["East"] * 5
        + ["Wast", "Wes", "Wes", "Easts", "Easts", "Far", "", None]
    )
    customers_df = make_customers(
        spark, *((str(i), None, None, region) for i, region in enumerate(regions))
    )
    assert collect_sorted_rows(repairs.find_misspelt_regions(customers_df)) == [
        ("Wast", 1, "West", 9),
        ("Wes", 2, "West", 9),
    ]


def test_detects_and_classifies_stale_customer_links(spark):
    customers_df = make_customers(
        spark, ("A", None, "1", None), ("B", None, "1", None), ("C", None, "", None)
    )
    links = [
        ("same", "1", "B"),
        ("moved", "1", "A"),
        ("gained", "1", None),
        ("lost", "", "C"),
        ("none", "9", None),
    ]
    orders_df = make_orders(
        spark,
        *(
            (order_id, mobile, NOON, "S", 1, None, customer_id)
            for order_id, mobile, customer_id in links
        ),
    )
    stale_links_df = attribution.find_stale_customer_links(
        Warehouse(customers_df, orders_df)
    )
    assert collect_sorted_rows(stale_links_df, "order_id", "change") == [
        (change, change) for change in ("gained", "lost", "moved")
    ]


def test_restatement_separates_region_changes_from_amount_corrections(spark):
    def make_masters(region: str, amount: int) -> Masters:
        lines_df = line_master(
            spark, *(("O", "1", NOON, sku, 1, Decimal(amount)) for sku in "ST")
        )
        return Masters(make_customers(spark, ("A", None, "1", region)), lines_df)

    restatement_df = corrections.compute_regional_restatement(
        make_masters("East", 100), make_masters("West", 120)
    )
    assert collect_sorted_rows(restatement_df) == [
        ("East", 100, -100, 0, 0),
        ("West", 0, 100, 20, 120),
    ]


def test_lapse_threshold_depends_on_customer_order_frequency(spark):
    order_ages_by_customer = {
        "weekly": [22, 29, 36, 43, 43],
        "just in time": [21, 28, 35, 42],
        "monthly": [40, 70, 100, 130],
        "no regular": [300, 301, 302],
        "back only later": [-1, 50, 51, 52, 53],
    }
    orders = [
        (
            f"{customer_id} {i}",
            None,
            NOON - timedelta(days=age),
            "S",
            1,
            None,
            customer_id,
        )
        for customer_id, ages in order_ages_by_customer.items()
        for i, age in enumerate(ages)
    ]
    customers_df = make_customers(
        spark,
        *((customer_id, None, None, None) for customer_id in order_ages_by_customer),
    )
    lapsed_df = find_lapsed_customers(
        Warehouse(customers_df, make_orders(spark, *orders)), date(2024, 6, 1)
    )
    assert collect_sorted_rows(
        lapsed_df, "customer_id", "order_count", "days_silent", "usual_gap_days"
    ) == [
        ("back only later", 4, 50, 1),
        ("weekly", 5, 22, 7),
    ]
