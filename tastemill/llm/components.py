"""Connected components of an edge list by alternating large-star/small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode

from tastemill.operators.joins import lookup_join
from tastemill.sources.storage import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in a two-column edge list.

    The root is the smallest id in the component. Each iteration redirects edges to smaller
    neighbours until the graph is a star forest, which takes logarithmically many iterations on
    chains. Neighbours are only ever aggregated to their minimum, so a giant component does not
    cause a skewed task.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = stage(edges.filter("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
        edges = lookup_join(edges, min_neighbours, "root").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        edges = stage(edges)
        joined = lookup_join(edges, _min_neighbours(edges), "node")
        edges = joined.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_higher", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_higher").alias("is_higher"), count("*").alias("n")
    )
    return degrees.filter("is_higher = 1 AND n > 1").isEmpty()
