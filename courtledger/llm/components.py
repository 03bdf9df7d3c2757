"""Distributed connected components, computed without collecting the graph to the driver.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
components in MapReduce and beyond" (SoCC 2014), and takes a polylogarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.rows import join_summary, disable_broadcast
from courtledger.session import checkpoint_as_table


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Nulls and self-loops are ignored. Adjacency lists are never
    materialized: minima use partial aggregation, and skewed joins can be split.
    """
    endpoint_cols = links.columns
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("lowest")
    edges = checkpoint_as_table(
        links.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter(node != root)
        .distinct()
    )
    while not _is_star_forest(edges):
        root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = join_summary(edges, root_minima, ["root"], "left")
        large_star = large_star.select(
            node, F.coalesce(min_neighbour, root).alias("root")
        ).distinct()
        edges = checkpoint_as_table(
            join_summary(large_star, _min_neighbours(large_star), ["node"])
            .select(F.when(root == min_neighbour, node).otherwise(root), min_neighbour)
            .toDF("node", "root")
            .distinct()
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return disable_broadcast(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_greater").alias("leaf"), F.count("*").alias("n")
    )
    return not degrees.filter((F.col("leaf") == 1) & (F.col("n") > 1)).count()
