"""Connected components of a graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and a chain of n nodes converges
in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.sources.scratch import materialize_and_release, materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, which is its smallest node.

    ``edges`` has two columns of node ids. Root nodes are excluded from the result.
    """
    endpoint_cols = edges.columns
    edges_df = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = materialize(edges_df.where(F.col("node") != F.col("root")).distinct())
    while not _is_forest_of_stars(edges_df):
        # Materialize this side so that the join can split a skewed partition when a root is a hot key.
        min_neighbours = materialize(
            edges_df.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
        )
        edges_df = materialize_and_release(
            edges_df, _small_star(_large_star(edges_df, min_neighbours))
        )
        release(min_neighbours)
    return edges_df


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("has_root")).union(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("has_root").alias("leaf")
    )
    return degrees.where(F.col("leaf") & (F.col("links") > 1)).isEmpty()
