"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's adjacency list is never collected in one place,
and long chains converge in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from flowtide.operators.joins import lookup_join
from flowtide.runtime import (
    materialize,
    materialize_result,
    materialize_unless_broadcastable,
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edge list (``a``, ``b``) to its ``component``.

    A component is identified by its smallest node, which has no row of its own in the result.
    """

    def compute_components() -> DataFrame:
        oriented_edges = input_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        )
        edges = _deduplicate_edges(oriented_edges)
        while not _is_star_forest(edges):
            edges = _small_star(_large_star(edges))
        return edges.withColumnRenamed("parent", "component")

    return materialize_result(
        input_edges.sparkSession, compute_components, "components"
    )


def relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node in the ``component`` column with the component it belongs to."""
    mapping = components.selectExpr("node AS component", "component AS moved")
    joined = lookup_join(df, mapping, ["component"])
    return joined.withColumn("component", coalesce("moved", "component")).drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    joined = lookup_join(
        edges,
        _min_parent_per_node(edges).withColumnRenamed("node", "parent"),
        ["parent"],
    )
    return _deduplicate_edges(
        joined.selectExpr("node", "coalesce(smallest, parent) AS parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_parent_per_node(edges), ["node"])
    return _deduplicate_edges(
        joined.selectExpr(
            "if(parent = smallest, node, parent) AS node", "smallest AS parent"
        )
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return materialize_unless_broadcastable(
        edges.groupBy("node").agg(F.min("parent").alias("smallest")), "parents"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node > parent").distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    node_counts = endpoints.groupBy("node").agg(
        (F.sum("up") + F.max("down")).alias("n")
    )
    return edges.isEmpty() or node_counts.filter("n > 1").isEmpty()
