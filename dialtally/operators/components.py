"""Connected components of a graph stored as a DataFrame of edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Long chains shrink geometrically, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.scaling import salted_join
from dialtally.session import materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (a, b), map each ``node`` to its ``root``, the smallest node in its component.

    The roots themselves have no output row.
    """
    edges = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("node").agg(F.expr("min(root) AS lowest")).toDF("root", "lowest")
    )
    joined = salted_join(edges, min_neighbours, ["root"], "left", spread_by=["node"])
    return joined.selectExpr("node", "ifnull(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS lowest"))
    joined = salted_join(edges, min_neighbours, ["node"], spread_by=["root"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_upper)"
    )
    vertex_flags = endpoints.groupBy("vertex").agg(
        F.expr("any(is_upper) AND count(*) > 1 AS tangled")
    )
    return vertex_flags.where("tangled").isEmpty()
