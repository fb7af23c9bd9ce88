"""Flatten a solution's theme tree and resolve the position of each criterion.

Top-level nodes are *domains*. A *placement* is an occurrence of a criterion, either as a node of
type 'criteria', whose parent is the enclosing node, or in the criteria list of a leaf node, which
is then the parent. Each tree is flattened within its row, so no shuffle is needed at any depth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays, built_once
from chalkline.functions.json_values import parse_object_array
from chalkline.operators.shape import alias_columns

_ROOT = """named_struct(
    'path', cast(array() AS array<int>),
    'names', cast(array() AS array<string>),
    'ids', cast(array() AS array<string>),
    'members', map('children', themes))"""


def placements(solutions: DataFrame) -> DataFrame:
    """Return one row per placement, numbered by `placement_no` in document order.

    `path`, `names` and `ids` describe the nodes from the domain down to the parent.
    """
    return _explode_placements(solutions, _placement_list())


def last_placements(solutions: DataFrame) -> DataFrame:
    """Return the last placement for each solution and criterion."""
    deduplicated = arrays.bind(
        _placement_list(), lambda items: arrays.deduplicate_by_key(items, "criteria_id")
    )
    return _explode_placements(solutions, deduplicated).drop("placement_no")


def nodes_with_criteria(solutions: DataFrame) -> DataFrame:
    """Return `node_path`, `node_name` and `criteria_ids` for each subtree containing criteria."""
    ancestors = placements(solutions).selectExpr(
        "*", "posexplode(names) AS (above, node_name)"
    )
    node_path = F.array_join(F.slice("path", 1, F.col("above") + 1), ".").alias(
        "node_path"
    )
    return ancestors.groupBy("solution_id", node_path, "node_name").agg(
        F.collect_set("criteria_id").alias("criteria_ids")
    )


def _explode_placements(solutions: DataFrame, placement_array: Column) -> DataFrame:
    return solutions.select("solution_id", F.posexplode(placement_array)).selectExpr(
        "solution_id",
        "pos + 1 AS placement_no",
        "col.*",
        "get(col.ids, 0) AS domain_external_id",
        "get(col.names, 0) AS domain_name",
        "try_element_at(col.names, -1) AS ancestor_name",
        "size(col.path) AS parent_depth",
    )


@built_once
def _placement_list() -> Column:
    placements_by_node = F.transform(
        _flatten_nodes(),
        lambda node: F.struct(
            *alias_columns(path=node["path"], placed=_node_placements(node))
        ),
    )
    # Sorting by path gives document order (a pre-order traversal).
    sorted_placements = arrays.flatten_null_safe(
        F.sort_array(placements_by_node)["placed"]
    )
    return F.filter(
        sorted_placements, lambda placement: placement["criteria_id"].isNotNull()
    )


def _flatten_nodes() -> Column:
    """Return all nodes of `themes` breadth-first. The number of JSON arrays bounds the depth."""

    def append_next_level(levels: Column, _step: Column) -> Column:
        current_level = arrays.last(levels)
        extended_levels = F.array_append(
            levels, arrays.flat_map(current_level, _children)
        )
        return F.when(F.size(current_level) > 0, extended_levels).otherwise(levels)

    steps = F.sequence(F.lit(0), F.regexp_count("themes", F.lit(r"\[")))
    return F.flatten(
        F.aggregate(steps, F.array(F.array(F.expr(_ROOT))), append_next_level)
    )


def _children(parent: Column) -> Column:
    def build_child(members: Column, index: Column) -> Column:
        return F.struct(
            F.array_append(parent["path"], index + 1).alias("path"),
            F.array_append(parent["names"], members["name"]).alias("names"),
            F.array_append(parent["ids"], members["externalId"]).alias("ids"),
            members.alias("members"),
        )

    return F.transform(parse_object_array(parent["members"]["children"]), build_child)


def _node_placements(node: Column) -> Column:
    def build_placement(criteria_id: Column, parent_depth: Column) -> Column:
        ancestors = {
            field: F.slice(node[field], 1, parent_depth)
            for field in ("path", "names", "ids")
        }
        return F.struct(criteria_id.alias("criteria_id"), *alias_columns(ancestors))

    members = node["members"]
    depth = F.size(node["path"])
    self_placement = F.array(
        build_placement(members["externalId"], F.greatest(depth - 1, F.lit(1)))
    )
    listed_placements = F.transform(
        parse_object_array(members["criteria"]),
        lambda item: build_placement(item["criteriaId"], depth),
    )
    return arrays.flatten_null_safe(
        F.array(
            F.when(members["type"] == "criteria", self_placement),
            F.when(~F.map_contains_key(members, "children"), listed_placements),
        )
    )
