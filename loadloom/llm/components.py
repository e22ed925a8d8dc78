"""Large-star/small-star connected components, based on Kiveris et al., "Connected components in MapReduce" (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected ``node, root`` edges.

    The result is materialized and has no rows for the component roots themselves. Adjacency lists are never
    collected: each step aggregates a minimum per node and joins it back, so nodes may have any degree.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = workspace.store(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = workspace.store(_small_star(_large_star(edges)))
        workspace.release(previous_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("degree") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(source.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )
