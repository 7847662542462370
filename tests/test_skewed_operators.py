"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import row_by_row
from tests.support.compare import (
    assert_balanced_partitions,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tillbook.analytics.identity import similar_customers
from tillbook.analytics.queries import frequent_sku_sets
from tillbook.operators import membership
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import (
    find_frequent_pairs,
    frequent_sets,
    build_baskets,
)
from tillbook.operators.matching import with_matching_customers
from tillbook.operators.median import compute_histogram_median
from tillbook.operators.near_text import find_single_edit_pairs
from tillbook.operators.running import sort_within_groups, sort_globally
from tillbook.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    detect_hot_keys,
    lookup,
    with_group_totals,
)
from tillbook.sources.tables import DataFolder
from tillbook.specs import load_spec


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame in which a third of the keys are 0, a third are null, and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(900).select(
        "id", key.alias("key"), (F.col("id") * 7 % 31).alias("value")
    )


def test_hot_keys_include_null(skewed):
    assert collect_sorted_rows(
        skewed.filter(detect_hot_keys(skewed, ["key"])).select("key").distinct()
    ) == [(None,), (0,)]
    assert detect_hot_keys(skewed, ["id"]) is None


def test_default_hot_key_threshold_uses_row_fraction(spark, as_if_large):
    spark.conf.unset(HOT_KEY_ROWS_SETTING)
    key = (
        F.when(F.col("id") % 3 == 0, "a third")
        .when(F.col("id") % 60 == 1, "a sixtieth")
        .otherwise(F.hex("id"))
    )
    df = spark.range(3_000_000).select(key.alias("key"))
    assert collect_sorted_rows(df.filter(detect_hot_keys(df, ["key"])).distinct()) == [
        ("a third",)
    ]
    assert detect_hot_keys(df.limit(900), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (5, "e")], "key long, label string"
    )
    assert collect_sorted_rows(
        lookup(skewed, lookup_df, "key", how, spread_by="id")
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_balances_hot_keys_across_partitions(spark, skewed, unmerged_tasks):
    assert_balanced_partitions(
        lookup(skewed, spark.range(900).toDF("key"), "key", "left", spread_by="id")
    )


def test_semi_join_balances_hot_keys_across_partitions(skewed, unmerged_tasks):
    assert_balanced_partitions(membership.semi_join(skewed, skewed, "key"))


def test_customers_sharing_placeholder_mobile_are_balanced_across_partitions(
    spark, skewed, unmerged_tasks
):
    customers_df = skewed.selectExpr(
        "string(id) AS customer_id", "string(key) AS mobile_number"
    )
    orders_df = spark.range(900).selectExpr(
        "id AS order_id", "string(nullif(id, 5)) AS mobile_number"
    )
    matched_df = with_matching_customers(orders_df, customers_df)
    columns = ("order_id", "customer_id")
    assert collect_sorted_rows(matched_df, *columns) == collect_sorted_rows(
        orders_df.join(customers_df, "mobile_number", "left"), *columns
    )
    assert_balanced_partitions(matched_df)


def test_semi_and_anti_joins_match_builtin_joins(skewed):
    keys_df = skewed.filter("id < 400")
    for join_fn, how in (
        (membership.semi_join, "left_semi"),
        (membership.anti_join, "left_anti"),
    ):
        assert collect_sorted_rows(
            join_fn(skewed, keys_df, "key")
        ) == collect_sorted_rows(skewed.join(keys_df, "key", how), *skewed.columns)


def test_group_totals_match_window_aggregate(skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert collect_sorted_rows(
        with_group_totals(skewed, ["key"], {"total": F.sum("value")})
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_partitions(skewed, keys):
    order_by = [F.desc("value"), "id"]
    groups = (
        sort_within_groups(skewed, keys, order_by)
        if keys
        else sort_globally(skewed, order_by)
    )
    actual = (
        groups.numbered("n")
        .running_sum(total=F.col("value"))
        .max_before(last=F.col("n"))
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.nullif(F.row_number().over(window) - 1, F.lit(0)),
        F.max("id").over(window),
    )
    assert collect_sorted_rows(
        actual.running_max(peak=F.col("id")).rows
    ) == collect_sorted_rows(expected_df)


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(40) for _ in range(size)]
        for size in (1, 2, 3, 10, 101, 400)
    }
    rows = [
        (size, value, count)
        for size, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = compute_histogram_median(
        spark.createDataFrame(rows, ["key", "value", "copies"]),
        ["key"],
        "value",
        "copies",
    )
    assert dict(medians_df.collect()) == {
        size: statistics.median(values) for size, values in groups.items()
    }


def test_connected_components_on_path_star_and_cycle_graphs(spark, as_if_large):
    path_nodes = random.Random(2).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((1999, leaf) for leaf in range(1000, 1100)),
    ]
    edges += [(2001, 2002), (2002, 2003), (2003, 2001), (2001, 2002), (3000, 3000)]
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 1999], 1000
    )
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    )
    assert sorted(components_df.collect()) == sorted(
        (expected | {2002: 2001, 2003: 2001}).items()
    )


def test_finds_each_single_edit_pair_once(spark):
    texts = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in itertools.product("aé\U0001f600", repeat=size)
    ]

    def is_single_edit(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    actual = find_single_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], ["text"]), "text"
    ).collect()
    expected = [
        pair for pair in itertools.combinations(texts, 2) if is_single_edit(*pair)
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_same_name_customers_are_paired_across_blocks(spark, odd_data):
    pairs_df = similar_customers(
        DataFolder(spark, odd_data).read("master_customers"), block_size=1
    )
    assert_matches_sql(pairs_df, odd_data, load_spec("similar_customers"))


def expected_frequent_itemsets(items: set[tuple], min_support: int) -> dict[tuple, int]:
    """Return the support count of each frequent itemset of two or more SKUs, given (order ID, SKU) pairs."""
    orders_by_sku = {}
    for order_id, sku in items:
        orders_by_sku.setdefault(sku, set()).add(order_id)
    level, support_counts = {
        (sku,): orders for sku, orders in orders_by_sku.items()
    }, {}
    while level:
        candidates = (
            ((*skus, sku), level[skus] & orders_by_sku[sku])
            for skus in level
            for sku in orders_by_sku
            if sku > skus[-1]
        )
        level = {
            skus: orders for skus, orders in candidates if len(orders) >= min_support
        }
        support_counts |= {skus: len(orders) for skus, orders in level.items()}
    return support_counts


@pytest.mark.parametrize("least", [2, 4])
def test_chunking_baskets_preserves_support_counts(spark, as_if_large, least):
    rng = random.Random(3)
    skus = [f"S{i:02d}" for i in range(30)]
    sizes = [30, 9, 8, 8, 7, 6] + [rng.randint(1, 4) for _ in range(60)]
    items = [
        (f"O{order}", sku)
        for order, size in enumerate(sizes)
        for sku in rng.sample(skus, size)
    ]
    lines_df = spark.createDataFrame(
        [*items, *items[:40], ("no basket", None)], "order_id string, sku_id string"
    )
    baskets = build_baskets(lines_df, chunk_skus=3)
    expected = expected_frequent_itemsets(set(items), least)
    assert baskets.count == len(sizes)
    assert collect_sorted_rows(
        find_frequent_pairs(baskets, least), "sku_a", "sku_b", "pair_orders"
    ) == sorted((*pair, count) for pair, count in expected.items() if len(pair) == 2)
    actual = [
        (tuple(skus), count) for skus, count in frequent_sets(baskets, least).collect()
    ]
    assert sorted(actual) == sorted(expected.items())


def test_frequent_sku_sets_match_reference(spark, any_data):
    lines = row_by_row.table(any_data, "master_order_lines")
    items = {
        (line["order_id"], line["sku_id"])
        for line in lines
        if line["sku_id"] is not None
    }
    num_baskets = len({order_id for order_id, _ in items})
    expected = expected_frequent_itemsets(items, max(5, -(-num_baskets // 5000)))
    assert_same_rows(
        frequent_sku_sets(spark, any_data).collect(),
        [
            (list(skus), len(skus), count, count / num_baskets)
            for skus, count in expected.items()
        ],
    )
