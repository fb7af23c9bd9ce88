"""Enrich answers with the rubric results of their submission.

Results are nested in the submission's `criteria` and `themes` arrays, so they are looked up
within the row and need no join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.operators.shape import alias_columns

DOMAIN_COLUMNS = (
    "domain_name",
    "domain_external_id",
    "ancestor_name",
    "domain_level",
    "domain_score",
)
SUGGESTION_FIELDS = {
    "imp_project_id": "project_template_id",
    "imp_project_title": "title",
    "imp_project_goal": "goal",
    "imp_project_external_id": "external_id",
}
RESULT_COLUMNS = (
    "child_name",
    "level",
    "criteria_score",
    "level_label",
    *SUGGESTION_FIELDS,
)


def with_criterion_result(leaves: DataFrame) -> DataFrame:
    """Replace `criteria` with the level, score and last suggestion for each leaf's criterion."""
    result = F.col("result")
    achieved_level = F.col("reached")
    label = F.when(achieved_level.isNotNull(), achieved_level["label"]).when(
        result.isNotNull(), ""
    )
    temp_columns = {
        "reached": arrays.find_last_by_field(
            result["rubric_levels"], "level", result["score"]
        ),
        "suggestion": arrays.last(result["improvement_projects"]),
    }
    enriched = (
        leaves.withColumn(
            "result",
            arrays.find_last_by_field("criteria", "criteria_id", F.col("criteria_id")),
        )
        .withColumns(temp_columns)
        .select(
            "*",
            *alias_columns(
                child_name="result.name",
                level="result.score",
                criteria_score="result.score_achieved",
                level_label=label,
            ),
            *alias_columns(
                {
                    name: f"suggestion.{field}"
                    for name, field in SUGGESTION_FIELDS.items()
                }
            ),
        )
    )
    return enriched.drop("criteria", "result", *temp_columns)


def with_domain(leaves: DataFrame, placements: DataFrame) -> DataFrame:
    """Replace `themes` with the domain of each leaf's criterion, including its level and score."""
    criterion_domains = placements.select(
        "solution_id",
        "criteria_id",
        "domain_name",
        "domain_external_id",
        "ancestor_name",
        F.lit(True).alias("is_placed"),
    )
    result = arrays.find_last_by_field(
        "themes", "external_id", F.col("domain_external_id")
    )
    return (
        leaves.join(criterion_domains, ["solution_id", "criteria_id"], "left")
        .withColumn("result", result)
        .selectExpr(
            "*",
            "result.points_based_level AS domain_level",
            "result.score_achieved AS domain_score",
        )
        .drop("themes", "result")
    )


def domain_scores(submissions: DataFrame) -> DataFrame:
    """Return one row per submission and `domain_external_id`, keeping the last listed `score`."""
    exploded = submissions.withColumn(
        "theme", F.explode(arrays.deduplicate_by_key("themes", "external_id"))
    )
    return exploded.selectExpr(
        "*", "theme.external_id AS domain_external_id", "theme.score_achieved AS score"
    ).drop("themes", "theme")
