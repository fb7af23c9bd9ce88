"""Enrich leaves with form metadata: solution, question, criterion and position.

Each definition table is reshaped to one row per id before it is joined, so the joins never drop
or duplicate a leaf. With `prefix='parent_'` a lookup applies to the leaf's matrix parent instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays, built_once, json_values
from chalkline.functions.documents import POINTS_SCORING
from chalkline.operators.shape import alias_columns

PARENT = "parent_"
PARENT_FIELDS = {
    "parent_question_id": "qid",
    "parent_question_texts": "payload.question",
    "parent_criteria_id": "criteria_id",
}

# Maps each report column to its source score column. Dashboards expect an answer's achieved
# score under the name `min_score`.
POINTS_COLUMNS = {
    "total_score": "points_based_max_score",
    "score_achieved": "points_based_score_achieved",
    "total_percentage": "points_based_percentage_score",
    "max_score": "max_score",
    "min_score": "score_achieved",
    "percentage_score": "percentage_score",
    "points_based_score_in_parent": "points_based_score_in_parent",
}
SUBMISSION_POINTS = (
    "points_based_max_score",
    "points_based_score_achieved",
    "points_based_percentage_score",
)


def with_solution(df: DataFrame, solutions: DataFrame) -> DataFrame:
    solution_lookup = solutions.selectExpr(
        "solution_id",
        "true AS solution_known",
        "name AS solution_name",
        "description AS solution_description",
        "scoring_system",
    )
    return df.join(solution_lookup, "solution_id", "left")


def with_form_layout(df: DataFrame, solutions: DataFrame) -> DataFrame:
    return df.join(form_layouts(solutions), "solution_id", "left")


def form_layouts(solutions: DataFrame) -> DataFrame:
    """Return `section_codes` and `question_order` (by evidence method and section) per solution."""
    return solutions.select("solution_id", *_layout_columns())


def listed_questions(solutions: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each known `question_id` a solution lists, with `place` as its form-order sort key."""
    exploded = (
        form_layouts(solutions)
        .selectExpr(
            "*", "posexplode(map_values(question_order)) AS (method_no, by_section)"
        )
        .selectExpr("*", "explode(by_section) AS (code, tokens)")
        .selectExpr("*", "posexplode(tokens) AS (question_no, token)")
        .withColumn("section_no", arrays.position("section_codes", F.col("code")))
    )
    is_untitled = F.isnull("section_no").alias("is_untitled")
    sort_key = F.struct(
        "method_no", is_untitled, "section_no", "code", "question_no"
    ).alias("place")
    tokens = questions.select(
        "question_id", json_values.string_token("external_id").alias("token")
    )
    return exploded.join(tokens, "token").select("solution_id", "question_id", sort_key)


def with_question(
    leaves: DataFrame, questions: DataFrame, prefix: str = ""
) -> DataFrame:
    question_lookup = questions.selectExpr(
        f"question_id AS {prefix}question_id",
        f"true AS {prefix}question_known",
        f"external_id AS {prefix}question_external_id",
        f"get(question, 0) AS {prefix}question_text",
        f"(array_size(options) > 0) IS TRUE AS {prefix}question_has_options",
    )
    return leaves.join(question_lookup, f"{prefix}question_id", "left")


def with_criterion(
    leaves: DataFrame, criteria: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add the criterion's metadata and the last of its sections that lists the question."""
    criteria_lookup = criteria.withColumn(
        "section_by_question", _section_by_question()
    ).selectExpr(
        f"criteria_id AS {prefix}criteria_id",
        f"external_id AS {prefix}criteria_external_id",
        f"name AS {prefix}criteria_name",
        f"description AS {prefix}criteria_description",
        "section_by_question",
    )
    enriched = leaves.join(criteria_lookup, f"{prefix}criteria_id", "left").selectExpr(
        "*",
        f"section_by_question[{prefix}question_id] AS {prefix}section",
        f"map_contains_key(section_by_question, {prefix}question_id) AS {prefix}has_section",
    )
    return enriched.drop("section_by_question")


def question_sequence(prefix: str = "") -> Column:
    """Return the question's 1-based position in its section for the leaf's evidence method."""
    question_tokens = F.expr(f"question_order[evidence_method][{prefix}section]")
    return arrays.position(
        question_tokens, json_values.string_token(f"{prefix}question_external_id")
    )


def points_columns() -> list[Column]:
    """Return the stored score columns, set to null unless the solution is scored by points."""
    is_points_based = F.col("scoring_system") == POINTS_SCORING
    return alias_columns(
        {
            name: F.when(is_points_based, F.col(source))
            for name, source in POINTS_COLUMNS.items()
        }
    )


def may_have_points() -> Column:
    """Check that the solution exists and its scoring system is points-based or null."""
    is_points_based = F.nvl("scoring_system", F.lit(POINTS_SCORING)) == POINTS_SCORING
    return F.isnotnull("solution_known") & is_points_based


@built_once
def _layout_columns() -> list[Column]:
    def parse_sections(_method: Column, sections_json: Column) -> Column:
        sections = json_values.parse_object(sections_json)
        return F.transform_values(
            sections, lambda _code, ids: json_values.element_tokens(ids)
        )

    methods = json_values.parse_object("question_sequence_by_ecm")
    return alias_columns(
        section_codes=F.map_keys(json_values.parse_object("sections")),
        question_order=F.transform_values(methods, parse_sections),
    )


@built_once
def _section_by_question() -> Column:
    def to_map_entries(section: Column) -> Column:
        return F.transform(
            section["question_ids"],
            lambda question_id: F.struct(
                *alias_columns(question_id=question_id, code=section["code"])
            ),
        )

    return arrays.bind(
        arrays.flat_map(arrays.flatten_null_safe("evidences.sections"), to_map_entries),
        lambda entries: F.map_from_entries(
            arrays.deduplicate_by_key(entries, "question_id")
        ),
    )
