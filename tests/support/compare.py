"""Helpers for comparing Spark results with expected results from SQL or plain Python."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import TABLE_NAMES


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [(is_not_null, str(value)) for is_not_null, value in non_floats], [
        value for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_records(df: DataFrame, records: Iterable[dict]) -> None:
    """Assert that the DataFrame matches the given dictionaries, treating missing keys as null."""
    assert_same_rows(
        df.collect(), ([record.get(name) for name in df.columns] for record in records)
    )


def assert_balanced_partitions(df: DataFrame) -> None:
    """Assert that every partition has less than twice the mean row count, assuming eight partitions."""
    partition_counts = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert (
        max(partition_counts.values()) < 2 * partition_counts.total() / 8
    ), partition_counts


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert (
            df.columns == expected.columns
        ), f"got {df.columns}, expected {expected.columns}"
        assert_same_rows(df.collect(), expected.fetchall(), ordered)
