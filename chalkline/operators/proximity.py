"""Exact fixed-radius neighbour counts and edges, without enumerating all neighbour pairs.

Identical coordinates are merged into weighted *sites*, which are bucketed into cubic grid *cells*.
Cell pairs are compared by the bounding boxes of their sites. Pairs entirely within the radius are
counted by weight, and pairs entirely outside it are pruned. The remaining pairs are compared site
by site if both cells are small, and otherwise subdivided into cells of half the width.

All sites in a cube half as wide as the radius are neighbours, so the one with the lowest id, their
*anchor*, represents them in every edge. A dense cluster therefore has no more edges than points.

Distances are 3D Euclidean (chord) distances. Up to a kilometre, they differ from great-circle
distances by about a thousandth of a millimetre.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import join_aggregate
from chalkline.operators.shape import alias_columns, union_by_name
from chalkline.workspace import materialize_to_table

AXES = ("x", "y", "z")
SMALL_CELL_SITES = 32

# Coordinates that match after rounding to 0.1 mm form one site, which bounds the subdivision depth.
_SITE_DECIMALS = 4


def find_neighbours(
    points: DataFrame, radius_m: float, small_cell_sites: int = SMALL_CELL_SITES
) -> tuple[DataFrame, DataFrame]:
    """Return `(counts, edges)` for points with an `id` and `x`, `y`, `z` coordinates in metres.

    `counts` holds the `neighbours` count of each `id` with at least one neighbour. `edges` holds
    pairs `a`, `b` with the same connected components as the full neighbour graph.
    """
    points = points.withColumns({axis: F.round(axis, _SITE_DECIMALS) for axis in AXES})
    sites = materialize_to_table(_aggregate_sites(points, radius_m))
    matches = materialize_to_table(
        _find_site_neighbours(sites, radius_m, small_cell_sites)
    )
    # Every site matches itself, so subtract one to exclude the point from its own count.
    site_counts = matches.groupBy("site").agg((F.sum("weight") - 1).alias("neighbours"))
    matched_sites = sites.join(site_counts.filter("neighbours > 0"), "site")
    members = materialize_to_table(
        points.join(matched_sites, list(AXES)).select("id", "anchor", "neighbours")
    )
    edges = members.selectExpr("id AS a", "anchor AS b").union(
        matches.select("anchor", "partner")
    )
    return members.drop("anchor"), edges.filter("a != b")


def _aggregate_sites(points: DataFrame, radius_m: float) -> DataFrame:
    gridded_points = points.withColumn("cube", _grid_cell(radius_m / 2))
    sites = gridded_points.groupBy("cube", *AXES).agg(
        *alias_columns(site=F.min("id"), weight=F.count("*"))
    )
    anchors = gridded_points.groupBy("cube").agg(F.min("id").alias("anchor"))
    return join_aggregate(sites, anchors, "cube").drop("cube")


def _find_site_neighbours(
    sites: DataFrame, radius_m: float, small_cell_sites: int
) -> DataFrame:
    """Return matches: the `weight` in range of a `site`, and an edge from `anchor` to `partner`."""
    matches = []
    width, unresolved = radius_m, None
    while unresolved is None or not unresolved.isEmpty():
        gridded_sites = sites.withColumn("cell", _grid_cell(width))
        cells = _aggregate_cells(gridded_sites)
        candidates = (
            _adjacent_cell_pairs(cells)
            if unresolved is None
            else _subdivide_cell_pairs(unresolved, cells)
        )
        pairs = materialize_to_table(
            _classify_cell_pairs(candidates, radius_m, small_cell_sites)
        )
        matches += [
            _cell_level_matches(gridded_sites, pairs.filter("all_in_reach")),
            _site_level_matches(
                gridded_sites, pairs.filter("NOT all_in_reach AND both_small"), radius_m
            ),
        ]
        width = width / 2
        unresolved = pairs.filter("NOT all_in_reach AND NOT both_small")
    return union_by_name(*matches)


def _cell(index_fn: Callable[[str], Column]) -> Column:
    return F.struct(*alias_columns({axis: index_fn(axis) for axis in AXES}))


def _grid_cell(width: float) -> Column:
    return _cell(lambda axis: F.floor(F.col(axis) / width))


def _squared_norm(component_fn: Callable[[str], Column]) -> Column:
    return reduce(operator.add, (component_fn(axis) ** 2 for axis in AXES))


def _aggregate_cells(gridded_sites: DataFrame) -> DataFrame:
    return gridded_sites.groupBy("cell").agg(
        *alias_columns(
            sites=F.count("*"), weight=F.sum("weight"), anchor=F.min("anchor")
        ),
        *alias_columns({f"low_{axis}": F.min(axis) for axis in AXES}),
        *alias_columns({f"high_{axis}": F.max(axis) for axis in AXES}),
    )


def _adjacent_cell_pairs(cells: DataFrame) -> DataFrame:
    """Pair each cell (`own`) with itself and up to 26 adjacent cells (`other`)."""
    offsets = cells.select(F.struct("*").alias("own"))
    for axis in AXES:
        offsets = offsets.withColumn(f"step_{axis}", F.expr("explode(array(-1, 0, 1))"))
    adjacent_cell = _cell(
        lambda axis: F.col(f"own.cell.{axis}") + F.col(f"step_{axis}")
    )
    other_cells = cells.select("cell", F.struct("*").alias("other"))
    return offsets.select("own", adjacent_cell.alias("cell")).join(other_cells, "cell")


def _subdivide_cell_pairs(unresolved: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand each unresolved pair into all pairs of its child cells, up to eight per side."""
    parent_cell = _cell(lambda axis: F.shiftright(f"cell.{axis}", 1))
    for side in ("own", "other"):
        child_cells = cells.select(
            parent_cell.alias(f"{side}_cell"), F.struct("*").alias(side)
        )
        unresolved = unresolved.join(child_cells, f"{side}_cell")
    return unresolved


def _classify_cell_pairs(
    candidates: DataFrame, radius_m: float, small_cell_sites: int
) -> DataFrame:
    def make_axis_distance(start: str, end: str) -> Callable[[str], Column]:
        return lambda axis: F.greatest(
            F.col(f"own.{end}_{axis}") - F.col(f"other.{start}_{axis}"),
            F.col(f"other.{end}_{axis}") - F.col(f"own.{start}_{axis}"),
            F.lit(0.0),
        )

    min_distance_sq = _squared_norm(make_axis_distance("high", "low"))
    max_distance_sq = _squared_norm(make_axis_distance("low", "high"))
    return candidates.filter(min_distance_sq <= radius_m**2).select(
        *alias_columns(
            own_cell="own.cell",
            other_cell="other.cell",
            own_anchor="own.anchor",
            other_anchor="other.anchor",
            other_weight="other.weight",
            all_in_reach=max_distance_sq <= radius_m**2,
            both_small=F.greatest("own.sites", "other.sites") <= small_cell_sites,
        )
    )


def _cell_level_matches(gridded_sites: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return matches for cell pairs that are entirely within the radius.

    Each anchor links to the lowest anchor in its cell, and the lowest anchors link to each other.
    """
    cell_totals = pairs.groupBy(F.col("own_cell").alias("cell")).agg(
        F.sum("other_weight").alias("weight"), F.min("own_anchor").alias("partner")
    )
    site_matches = join_aggregate(
        gridded_sites.select("site", "anchor", "cell"), cell_totals, "cell"
    ).drop("cell")
    cell_edges = pairs.selectExpr("own_anchor AS anchor", "other_anchor AS partner")
    return union_by_name(site_matches, cell_edges)


def _site_level_matches(
    gridded_sites: DataFrame, pairs: DataFrame, radius_m: float
) -> DataFrame:
    # Each cell pair can expand to about a thousand comparisons, so repartition even small inputs.
    num_partitions = pairs.sparkSession.sparkContext.defaultParallelism
    pairs = pairs.repartition(num_partitions, F.xxhash64("own_cell"))
    for side in ("own", "other"):
        cell_sites = gridded_sites.select(
            F.col("cell").alias(f"{side}_cell"), F.struct("*").alias(side)
        )
        pairs = pairs.join(cell_sites, f"{side}_cell")
    distance_sq = _squared_norm(
        lambda axis: F.col(f"own.{axis}") - F.col(f"other.{axis}")
    )
    group_keys = alias_columns(
        site="own.site", anchor="own.anchor", partner="other.anchor"
    )
    return (
        pairs.filter(distance_sq <= radius_m**2)
        .groupBy(*group_keys)
        .agg(F.sum("other.weight").alias("weight"))
    )
