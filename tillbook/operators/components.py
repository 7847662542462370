"""Connected components, computed by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration shortens paths by
a constant factor and never adds edges, and no node's adjacency list is collected in a single task.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import lookup
from tillbook.runtime import materialize, materialize_steps


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edge = F.struct(F.col("node"), F.col("component").alias("neighbour"))
    reverse_edge = F.struct(
        F.col("component").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(forward_edge, reverse_edge)))


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum neighbour of the node in ``endpoint_col``, or null if no neighbour is smaller.

    The minima are materialized before the join, so Spark can split a high-degree node's edges across tasks.
    """
    min_neighbours = materialize(
        edges.groupBy(F.col("node").alias(endpoint_col)).agg(
            F.min("component").alias("least")
        )
    )
    return lookup(edges, min_neighbours, endpoint_col, "left", spread_by=edges.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "component").select(
        "node", F.coalesce("least", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(
        F.col("component")
    )
    return (
        _with_min_neighbour(edges, "node")
        .select(src_node.alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_lesser"),
        )
    )
    return node_stats.filter(F.col("has_lesser") & (F.col("degree") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by its minimum node, which has no row itself."""
    edges = materialize(
        input_edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("component"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_steps(
            input_edges.sparkSession, partial(_run_star_contraction, edges)
        )
    return edges


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id as ``output_col``. An isolated node is its own component."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias(output_col)
    )
    return df.join(labels, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
