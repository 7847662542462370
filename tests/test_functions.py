"""Tests for column functions, using Python's string, date and decimal handling as the reference."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import row_by_row
from tests.support.odd_tables import RAW_NUMBERS, RAW_TIMES
from tillbook.errors import InvalidParameter
from tillbook.functions import dates, parsing, text

# Each example runs a Spark job, so use a few examples with many values each.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def batches_of(strategy):
    return st.lists(strategy, min_size=60, max_size=60)


def apply_rule(spark, rule, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(rule(F.col("value"))).collect()]


@batch_settings
@given(batches_of(st.text("aBzÉéжЖǆ'-.3 \t\nमी中\U00010428\U00010400$\\", max_size=12)))
def test_title_case_matches_python(spark, values):
    assert apply_rule(spark, text.title_case, values) == [
        value.title() for value in values
    ]


@batch_settings
@given(
    batches_of(
        st.text(
            "a \t\n\r\x0b\x0c\x85\u00a0\u2003\u2028\u202f\u3000\u200b\ufeff", max_size=8
        )
    )
)
def test_strip_text_matches_python(spark, values):
    assert apply_rule(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]


@batch_settings
@given(
    batches_of(
        st.from_regex(
            r" ?[+-]?[0-9]{0,18}\.?[0-9]{0,5}([eE][+-]?[0-9]{1,2})?[ x]?",
            fullmatch=True,
        )
    )
)
def test_numbers_are_parsed_as_exact_decimals(spark, values):
    values = values + RAW_NUMBERS
    assert apply_rule(spark, parsing.parse_amount, values) == list(
        map(row_by_row.parse_amount, values)
    )
    assert apply_rule(spark, parsing.parse_count, values) == list(
        map(row_by_row.parse_count, values)
    )


def test_numeric_parsing_at_type_boundaries(spark):
    amounts = {
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "0e99": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "0." + "0" * 60 + "1e62": 10,
        "1." + "4" * 80: Decimal("1.44"),
        "5\n": None,
    }
    counts = {
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "-2147483648": -(2**31),
        "1.49": 1,
        "-0.5": -1,
    }
    assert apply_rule(spark, parsing.parse_amount, amounts) == list(amounts.values())
    assert apply_rule(spark, parsing.parse_count, counts) == list(counts.values())


DATE_PATTERN = r"[012][059][0-9]{2}-[01][0-9]-[0-3][0-9]"
TIME_OF_DAY_PATTERN = r"[0-2][0-9]:[0-6][0-9](:[0-6][0-9](\.[0-9]{0,9})?)?"
TIMESTAMP_PATTERN = rf" ?{DATE_PATTERN}([T ]{TIME_OF_DAY_PATTERN})?(Z|\+05:30)?"


@batch_settings
@given(batches_of(st.from_regex(TIMESTAMP_PATTERN, fullmatch=True)))
def test_parse_time_accepts_only_valid_timestamps(spark, values):
    values = (
        values
        + RAW_TIMES
        + ["2024-10-01\n", "2024-10-01T10:00:60", "1582-10-10", "2024-10-01t10:00"]
    )
    parsed = apply_rule(
        spark, lambda value: parsing.parse_time(value).cast("string"), values
    )
    assert [value and datetime.fromisoformat(value) for value in parsed] == list(
        map(row_by_row.parse_time, values)
    )


def test_parse_time_strict_raises_on_invalid_input(spark):
    timestamps = {None: None, "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    assert apply_rule(spark, parsing.parse_time_strict, timestamps) == list(
        timestamps.values()
    )
    with pytest.raises(SparkRuntimeException, match="does not parse: soon"):
        apply_rule(spark, parsing.parse_time_strict, ["soon"])


def test_normalize_mobile_keeps_all_decimal_digits(spark):
    mobiles = {
        "+91 (555) 01-2": "91555012",
        "007": "007",
        "५५ 5": "५५5",
        "none": "",
        "²½": "",
        None: None,
    }
    assert apply_rule(spark, text.normalize_mobile, mobiles) == list(mobiles.values())


def test_null_if_token_requires_exact_match(spark):
    assert apply_rule(spark, text.null_if_token, ["NA", "", " NA", "na", "NONE"]) == [
        None,
        None,
        " NA",
        "na",
        "NONE",
    ]


def test_month_label_uses_local_time(spark):
    timestamps = [datetime(2024, 3, 31, 23, 59, 59, 999999), datetime(2024, 4, 1), None]
    assert apply_rule(spark, dates.month_label, timestamps, "timestamp_ntz") == [
        "2024-03",
        "2024-04",
        None,
    ]


def test_trailing_cutoff_defaults_to_thirty_days_ago_in_shop_timezone():
    expected = (
        datetime.now(UTC).replace(tzinfo=None)
        + timedelta(hours=5, minutes=30)
        - timedelta(days=30)
    )
    assert abs(dates.trailing_cutoff() - expected) < timedelta(minutes=1)


@pytest.mark.parametrize("zone", ["Mars/Olympus", "", "../etc/passwd", "Asia"])
def test_trailing_cutoff_rejects_unknown_timezone(zone):
    with pytest.raises(InvalidParameter):
        dates.trailing_cutoff(tz=zone)
