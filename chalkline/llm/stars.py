"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges are stored as (high, low). Both steps need only each node's minimum neighbour, which is
aggregated and joined back, so the adjacency list of a high-degree node is never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import join_aggregate
from chalkline.workspace import IterationStateStore


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) rows, where `root` is the minimum node in the component.

    The first two columns are the edge endpoints. Roots have no row of their own. Self-loops,
    duplicate edges and edges with a null endpoint are ignored.
    """
    endpoints = edges.columns[:2]
    ordered = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    state_store = IterationStateStore()
    edges = state_store.store(ordered.filter("low < high").distinct())
    while not _is_star_forest(edges):
        edges = state_store.store(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0
