"""Find connected components in graphs of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each new random ordering removes a constant fraction of the nodes, so the number
of passes is logarithmic in the graph size. A node's neighbours are never collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import join_aggregate
from chalkline.workspace import IterationStateStore, materialize_to_table

# Reusing a seed for a few passes lets a hub with a low-hash representative absorb its neighbours.
_PASSES_PER_SEED = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the `component` and component `size` of each `node` in the columns `a` and `b`.

    A component is identified by its smallest node. A node may have only a self-loop.
    """
    both_directions = F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))"))
    edge_store = IterationStateStore()
    edges = edge_store.store(input_edges.select(both_directions).distinct())
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize_to_table(
                _assign_representatives(edges, seed=len(mappings) // _PASSES_PER_SEED)
            )
        )
        edges = edge_store.store(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _compress_paths(mapping, labels)
    labels = materialize_to_table(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(labels, components, "leader").select(
        "node", "component", "size"
    )


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour (or itself), then compress paths by one hop."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(F.col("a").alias("node"), min_hash_node.alias("leader"))
    mapping = candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )
    return _compress_paths(mapping, mapping)


def _compress_paths(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Replace each `leader` with its own representative in `next_mapping`, if it has one."""
    next_mapping = next_mapping.selectExpr("node AS leader", "leader AS next_leader")
    joined = join_aggregate(mapping, next_mapping, "leader", "left")
    return joined.selectExpr("node", "coalesce(next_leader, leader) AS leader")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        endpoint_mapping = mapping.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        edges = edges.join(endpoint_mapping, endpoint)
    return (
        edges.selectExpr("leader_a AS a", "leader_b AS b").filter("a != b").distinct()
    )
