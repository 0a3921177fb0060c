"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the length of the longest path. The algorithm never increases
the edge count and never collects a node's adjacency list.

Internally, each edge points from a ``node`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from askmill.operators.partitioning import salted_join
from askmill.sources.scratch import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, "parent", spread_by="node", how="left")
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(edges, _min_parents(edges), "node", spread_by="parent")
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("smallest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    nodes = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return nodes.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` component assignments for undirected ``(a, b)`` edges.

    The root is a component's smallest node and has no row of its own. Nodes may be of any
    orderable type.
    """
    edges = undirected_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    step, next_step = _large_star, _small_star
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = step(edges)
        step, next_step = next_step, step
