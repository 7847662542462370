"""Tests that the corpus queries match their reference SQL and have scalable physical plans."""

import re

import duckdb
import pytest

from tests.support.compare import assert_same_rows
from tillbook.llm import queries
from tillbook.specs import load_spec


@pytest.fixture
def duck(corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "archived_pages", "repeated_spans", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, corpus_dir, duck, name):
    result_df = getattr(queries, name)(spark, corpus_dir)
    expected = duck.sql(load_spec(name))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_quality_counts_match_reference_sql_without_python_udfs_or_shuffle(
    spark, corpus_dir, duck
):
    result_df = queries.document_quality(spark, corpus_dir)
    expected = duck.sql(load_spec("document_counts"))
    assert_same_rows(result_df.select(expected.columns).collect(), expected.fetchall())
    plan = result_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("crc32") == 1
