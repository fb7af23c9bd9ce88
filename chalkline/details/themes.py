"""Queries that flatten solution theme trees and roll up scores by theme."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.functions.documents import is_finished
from chalkline.functions.numbers import is_finite
from chalkline.operators.shape import alias_columns
from chalkline.operators.themes import nodes_with_criteria, placements
from chalkline.sources.tables import Tables


def theme_tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each criterion's domain, parent and depth in each solution's theme tree."""
    return placements(Tables(spark, data_dir).read("solutions")).select(
        "solution_id",
        "placement_no",
        "criteria_id",
        "domain_external_id",
        "domain_name",
        "ancestor_name",
        "parent_depth",
    )


def theme_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each finished observation's criterion scores to every ancestor theme node.

    Scores are summed over arrays within each submission's row, which avoids a groupBy.
    """
    tables = Tables(spark, data_dir)
    finished = tables.observations(criteria=["criteria_id", "score_achieved"]).filter(
        is_finished()
    )
    scored_criteria = F.filter(
        arrays.deduplicate_by_key("criteria", "criteria_id"),
        lambda result: is_finite(result["score_achieved"]),
    )
    submission_nodes = finished.select(
        "submission_id", "solution_id", scored_criteria.alias("scored")
    ).join(nodes_with_criteria(tables.read("solutions")), "solution_id")
    node_criteria = F.filter(
        "scored", lambda result: F.array_contains("criteria_ids", result["criteria_id"])
    )
    totals = alias_columns(
        criteria_count=arrays.length("covered"),
        total_score=arrays.total(
            "covered", lambda result: result["score_achieved"], "double"
        ),
    )
    return (
        submission_nodes.filter(F.arrays_overlap("criteria_ids", "scored.criteria_id"))
        .withColumn("covered", node_criteria)
        .select("submission_id", "node_path", "node_name", *totals)
    )
