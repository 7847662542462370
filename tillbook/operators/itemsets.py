"""Exact frequent itemset counts for SKUs bought together, for baskets of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.operators.columns import union_all
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.operators.skew import lookup, with_group_totals
from tillbook.runtime import materialize

# Split baskets into chunks of about this many SKUs so row and task sizes do not grow with basket size.
CHUNK_SKUS = 256
_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """The distinct SKUs of each non-empty order, as rows of order_id, chunk, chunks and skus."""

    chunks: DataFrame
    count: int


def build_baskets(lines: DataFrame, chunk_skus: int = CHUNK_SKUS) -> Baskets:
    """Group order lines into baskets."""
    items = lines.select("order_id", "sku_id").dropna()
    chunks = materialize(
        with_group_totals(items, ["order_id"], {"lines": F.count("*")})
        .withColumn("chunks", F.ceil(F.col("lines") / chunk_skus))
        .groupBy(
            "order_id", F.pmod(F.xxhash64("sku_id"), "chunks").alias("chunk"), "chunks"
        )
        .agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
    )
    is_single_chunk = F.col("chunks") == 1
    basket_count = F.count_if(is_single_chunk) + F.count_distinct(
        F.when(~is_single_chunk, F.col("order_id"))
    )
    return Baskets(chunks, chunks.agg(basket_count).first()[0])


def _slice_after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select("skus", F.posexplode("skus").alias("index", "sku_a"))
    return exploded.select(
        "sku_a", F.explode(_slice_after("skus", "index")).alias("sku_b")
    )


def _pairs_across_chunks(chunks: DataFrame, frequent_skus: DataFrame) -> DataFrame:
    """Pair each frequent SKU with the SKUs in later chunks of its basket, distributing the join across all tasks."""
    items = chunks.filter(F.col("chunk") < F.col("chunks") - 1).select(
        "*", F.explode("skus").alias("sku_id")
    )
    replicated = lookup(
        items,
        frequent_skus.select("sku_id"),
        "sku_id",
        "left_semi",
        spread_by="order_id",
    ).select(
        "order_id",
        "sku_id",
        F.explode(F.sequence(F.col("chunk") + 1, F.col("chunks") - 1)).alias("chunk"),
    )
    target_chunks = chunks.filter(F.col("chunk") > 0).hint("merge")
    return (
        replicated.repartition(
            get_shuffle_partitions(chunks.sparkSession), "order_id", "chunk"
        )
        .join(target_chunks, ["order_id", "chunk"])
        .select("sku_id", F.explode("skus").alias("other"))
        .select(
            F.least("sku_id", "other").alias("sku_a"),
            F.greatest("sku_id", "other").alias("sku_b"),
        )
    )


def _get_largest_basket_ids(baskets: Baskets, limit: int) -> list[str]:
    """Return the order IDs of up to ``limit`` multi-chunk baskets, largest first."""
    multi_chunk = (
        baskets.chunks.filter(F.col("chunks") > 1)
        .select("order_id", "chunks")
        .distinct()
    )
    return [
        row.order_id
        for row in multi_chunk.orderBy(F.desc("chunks"), "order_id").take(limit)
    ]


def _basket_bitmask(order_ids: Sequence[str]) -> Column:
    """Map each of the given baskets to a unique bit, and all others to 0."""
    bit = F.lit(0).cast("bigint")
    for bit_index, order_id in enumerate(order_ids):
        bit = F.when(F.col("order_id") == order_id, F.lit(1 << bit_index)).otherwise(
            bit
        )
    return bit


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return SKU pairs in at least ``min_baskets`` baskets: sku_a, sku_b, pair_orders, orders_a, orders_b.

    A frequent pair must also occur outside the ``min_baskets - 1`` largest baskets. Those baskets would
    dominate pair generation, so they are never exploded. Instead, each SKU has a bitmask recording which
    of them contain it, and pairs found elsewhere add their number of shared bits to their count.
    """
    largest_ids = _get_largest_basket_ids(baskets, _MASK_BITS + 1)
    masked_ids = largest_ids[: min(min_baskets - 1, _MASK_BITS)]
    bit = _basket_bitmask(masked_ids)
    frequent_skus = materialize(
        baskets.chunks.select(bit.alias("bit"), F.explode("skus").alias("sku_id"))
        .groupBy("sku_id")
        .agg(F.count("*").alias("orders"), zero_if_null(F.bit_or("bit")).alias("mask"))
        .filter(F.col("orders") >= min_baskets)
    )

    unmasked_chunks = baskets.chunks.filter(bit == 0)
    pair_occurrences = _pairs_within_chunks(unmasked_chunks)
    if len(largest_ids) > len(masked_ids):
        pair_occurrences = pair_occurrences.unionByName(
            _pairs_across_chunks(unmasked_chunks, frequent_skus)
        )
    pairs = (
        pair_occurrences.groupBy("sku_a", "sku_b")
        .agg(F.count("*").alias("pair_orders"))
        .filter(F.col("pair_orders") + len(masked_ids) >= min_baskets)
    )
    for side in "ab":
        pairs = pairs.join(
            frequent_skus.toDF(f"sku_{side}", f"orders_{side}", f"mask_{side}"),
            f"sku_{side}",
        )
    support_count = F.col("pair_orders") + F.bit_count(
        F.col("mask_a").bitwiseAND(F.col("mask_b"))
    )
    pair_counts = pairs.select(
        "sku_a", "sku_b", support_count.alias("pair_orders"), "orders_a", "orders_b"
    )
    return pair_counts.filter(F.col("pair_orders") >= min_baskets)


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by each SKU in its suffix (``rest``), keeping the subsequent SKUs as the new suffix."""
    return prefixes.select("*", F.posexplode("rest").alias("index", "sku")).select(
        F.array_append("prefix", F.col("sku")).alias("prefix"),
        _slice_after("rest", "index").alias("rest"),
        "baskets",
    )


def _prune_suffixes(prefixes: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep suffix SKUs that form a frequent itemset with the prefix, dropping rows with fewer than two."""
    extensions = frequent_itemsets.groupBy(
        F.slice("skus", 1, F.size("skus") - 1).alias("prefix")
    ).agg(F.collect_list(F.element_at("skus", -1)).alias("endings"))
    is_extendable = F.size("rest") > 1
    return (
        lookup(
            prefixes.filter(is_extendable),
            extensions.filter(F.size("endings") > 1),
            "prefix",
            spread_by="rest",
        )
        .select("prefix", F.array_intersect("rest", "endings").alias("rest"), "baskets")
        .filter(is_extendable)
        .groupBy("prefix", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _init_prefixes(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Start each basket of more than two SKUs with an empty prefix and a suffix of its SKUs in frequent pairs."""
    paired_skus = pairs.select(F.explode("skus").alias("sku_id")).distinct()
    eligible_chunks = baskets.chunks.filter(
        (F.size("skus") > 2) | (F.col("chunks") > 1)
    )
    items = eligible_chunks.select("order_id", F.explode("skus").alias("sku_id"))
    return (
        lookup(items, paired_skus, "sku_id", "left_semi", spread_by="order_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("sku_id")).alias("rest"))
        .select(
            F.array().cast("array<string>").alias("prefix"),
            "rest",
            F.lit(1).alias("baskets"),
        )
    )


def frequent_sets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return all itemsets of two or more SKUs in at least ``min_baskets`` baskets: sorted skus, order_count.

    Each row of the search state holds a ``prefix``, a suffix of candidate SKUs (``rest``), and the number
    of ``baskets`` sharing both. Prefixes grow one SKU at a time, using only extensions that were frequent
    at the previous size. Arrays contain only frequent SKUs, so their length is bounded by the number of
    lines divided by ``min_baskets``.
    """
    pairs = find_frequent_pairs(baskets, min_baskets).select(
        F.array("sku_a", "sku_b"), "pair_orders"
    )
    itemsets_by_size = [materialize(pairs.toDF("skus", "order_count"))]
    prefixes = _init_prefixes(baskets, itemsets_by_size[0])
    while not itemsets_by_size[-1].isEmpty():
        prefixes = materialize(
            _prune_suffixes(_extend_prefixes(prefixes), itemsets_by_size[-1])
        )
        counts = (
            _extend_prefixes(_extend_prefixes(prefixes))
            .groupBy("prefix")
            .sum("baskets")
            .toDF("skus", "order_count")
        )
        itemsets_by_size.append(
            materialize(counts.filter(F.col("order_count") >= min_baskets))
        )
    return union_all(itemsets_by_size)
