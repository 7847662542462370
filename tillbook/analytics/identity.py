"""Entity resolution for customer accounts that may belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import null_if_empty
from tillbook.operators.columns import union_all
from tillbook.operators.components import connected_components, with_component
from tillbook.operators.matching import has_mobile
from tillbook.operators.near_text import find_single_edit_pairs
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.operators.skew import with_group_totals
from tillbook.runtime import materialize

# Customers with the same name are paired in blocks of about this size, so no task generates all of a group's pairs.
NAME_BLOCK_SIZE = 1_000


def _build_name_blocks(customers: DataFrame, block_size: int) -> DataFrame:
    """Group customers by region and name, hashing each group into numbered blocks of ``people``."""
    blocking_key = ["region", "customer_name"]
    named_customers = customers.dropna(subset=blocking_key).filter(
        F.col("customer_name") != ""
    )
    block_id = F.pmod(
        F.xxhash64("customer_id"), F.ceil(F.col("namesakes") / block_size)
    )
    customer = F.struct(
        "customer_id", null_if_empty(F.col("mobile_number")).alias("mobile")
    )
    return (
        with_group_totals(named_customers, blocking_key, {"namesakes": F.count("*")})
        .groupBy(*blocking_key, "namesakes", block_id.alias("block"))
        .agg(F.collect_list(customer).alias("people"))
    )


def _find_matching_names(blocks: DataFrame) -> DataFrame:
    """Return (region, text_a, text_b) for names one edit apart, plus a self-pair for each duplicate name."""
    names = blocks.select("region", "customer_name", "namesakes").distinct()
    exact_matches = names.filter(F.col("namesakes") > 1).select(
        "region", "customer_name", "customer_name"
    )
    return find_single_edit_pairs(names, "customer_name", ["region"]).union(
        exact_matches
    )


def similar_customers(
    customers: DataFrame, block_size: int = NAME_BLOCK_SIZE
) -> DataFrame:
    """Find customer pairs in the same region whose names are within an edit distance of one code point.

    Matching runs on distinct names. Customers are joined only to matching name pairs, which avoids
    generating customer pairs that do not match.
    """
    blocks = materialize(_build_name_blocks(customers, block_size))
    pairs = _find_matching_names(blocks)
    for side in "ab":
        side_blocks = blocks.drop("namesakes").toDF(
            "region", f"text_{side}", f"block_{side}", side
        )
        pairs = pairs.join(side_blocks, ["region", f"text_{side}"])
    is_same_name = F.col("text_a") == F.col("text_b")
    id_a = F.col("a.customer_id")
    id_b = F.col("b.customer_id")
    return (
        pairs.repartition(
            get_shuffle_partitions(customers.sparkSession),
            "text_a",
            "block_a",
            "block_b",
        )
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .filter(~is_same_name | (id_a < id_b))
        .select(
            F.least(id_a, id_b).alias("customer_id_a"),
            F.greatest(id_a, id_b).alias("customer_id_b"),
            "region",
            (~is_same_name).cast("int").alias("distance"),
            F.coalesce(F.col("a.mobile") == F.col("b.mobile"), F.lit(False)).alias(
                "same_mobile"
            ),
        )
    )


def build_identity_clusters(*customer_tables: DataFrame) -> DataFrame:
    """Group the accounts that any chain of shared mobiles, in any of the tables, connects.

    Each holder of a mobile is linked to its first holder only, which connects the same accounts as
    linking them all to each other would.
    """
    all_records = union_all(
        table.select("customer_id", "mobile_number") for table in customer_tables
    )
    customer_mobiles = materialize(all_records.distinct())
    edges = with_group_totals(
        customer_mobiles.filter(has_mobile()),
        ["mobile_number"],
        {"first_holder": F.min("customer_id")},
    )
    components = connected_components(edges, "customer_id", "first_holder")

    # Accounts sharing a number are in one cluster, so assigning it to the lowest customer ID counts it exactly once.
    representatives = (
        customer_mobiles.filter(has_mobile())
        .groupBy("mobile_number")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    accounts = (
        union_all([customer_mobiles.select("customer_id"), representatives])
        .groupBy("customer_id")
        .agg(F.count("mobile_number").alias("mobiles"))
    )
    return with_group_totals(
        with_component(accounts, "customer_id", components, "cluster_id"),
        ["cluster_id"],
        {"cluster_customers": F.count("*"), "cluster_mobiles": F.sum("mobiles")},
        keyed_like=components.select(F.col("component").alias("cluster_id")),
    ).drop("mobiles")
