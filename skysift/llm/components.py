"""Connected components of an edge list, using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
aggregation, which Spark combines map-side, and a join, whose skewed partitions Spark splits for
high-degree nodes. No task has to hold all of a node's neighbours or an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from skysift.llm.rows import allow_skew_join
from skysift.operators.execution import Store


def connected_components(pairs_df: DataFrame, materialize: Store) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. ``materialize`` persists the edges between iterations.
    """
    node_cols = pairs_df.columns
    edges = pairs_df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, points_down)"
    )
    nodes = endpoints.groupBy("id").agg(
        expr("any(points_down) AND count(*) > 1").alias("tangled")
    )
    return not nodes.filter("tangled").count()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return allow_skew_join(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest"), join_key
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges.join(_min_neighbours(edges, "node"), "node")
    new_edges = joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()
