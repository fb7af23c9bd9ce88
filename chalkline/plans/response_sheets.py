"""Survey response export: one sheet per solution, one row per submission, one column per question."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import json_values
from chalkline.functions.documents import is_finished
from chalkline.functions.text import blank_if_null, null_if_blank
from chalkline.functions.times import format_iso_micros
from chalkline.operators.answers import leaf_fields, leaves, map_leaves
from chalkline.operators.forms import listed_questions, with_question, with_solution
from chalkline.operators.shape import alias_columns
from chalkline.operators.users import with_profile
from chalkline.sinks.published import Export, output_path
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table

LEADING_COLUMNS = ("submission_id", "completed_date", "user_id", "state", "district")
NO_SOLUTION = "no-solution"
ROWS_PER_FILE = 200_000

_LABEL_SEPARATOR = "; "
_REPEAT_SEPARATOR = " | "


def survey_response_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Publish one CSV sheet per survey solution and return the rows.

    There is one row per finished submission, with `questions` and `cells` as parallel arrays.
    A cell holds the labels shown to the user, falling back to the value; matrix instances share
    a cell. Each sheet is written to the partition directory `solution_id=<id>` and split into files
    of about `rows_per_file` rows, each with a header, so that a spreadsheet can open them.
    Submissions without a known solution share one sheet.
    """
    tables = Tables(spark, data_dir)

    def read_finished(*fields: str) -> DataFrame:
        surveys = tables.surveys(answers=leaf_fields(*fields)).filter(is_finished())
        sheet_id = F.when(F.col("solution_known"), null_if_blank("solution_id"))
        enriched = with_solution(surveys, tables.read("solutions"))
        return enriched.withColumn(
            "solution_id", F.coalesce(sheet_id, F.lit(NO_SOLUTION))
        )

    layouts = _sheet_layouts(
        read_finished("qid"), tables.read("solutions"), tables.read("questions")
    )
    rows = _sheet_rows(
        read_finished("qid", "value", "payload.labels"), materialize_to_table(layouts)
    )
    rows = with_profile(
        rows,
        tables.read("user_profiles"),
        "user_id",
        "left",
        state="state",
        district="district",
    )
    rows = materialize_to_table(
        rows.select("solution_id", *LEADING_COLUMNS, "questions", "cells", "sheet_rows")
    )
    export = Export(spark, output_path(spark, output_dir, "survey_response_sheets"))
    export.replace(_csv_lines(rows, rows_per_file), "text", ["solution_id", "file_no"])
    return rows.drop("sheet_rows")


def _sheet_layouts(
    submissions: DataFrame, solutions: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return each solution's row count and its question columns in form order.

    Answered questions that the form doesn't list come last. Answers to unknown questions share
    a final column, so the column count is bounded by the size of the question bank.
    """
    listed = listed_questions(solutions, questions)
    answered = leaves(submissions).select("solution_id", "question_id")
    candidates = with_question(
        listed.unionByName(answered, allowMissingColumns=True), questions
    )
    heading = F.coalesce("question_external_id", "question_id").alias("heading")
    columns = (
        candidates.filter("question_known")
        .groupBy("solution_id", "question_id", heading)
        .agg(F.min("place").alias("place"))
    )
    sort_key = F.struct(
        F.isnull("place").alias("unlisted"), "place", "heading", "question_id"
    )
    sorted_columns = columns.groupBy("solution_id").agg(
        F.sort_array(F.collect_list(sort_key)).alias("all")
    )
    row_counts = submissions.groupBy("solution_id").agg(
        F.count("*").alias("sheet_rows")
    )
    return row_counts.join(sorted_columns, "solution_id", "left").selectExpr(
        "solution_id",
        "sheet_rows",
        "coalesce(all.question_id, array()) AS question_ids",
        "array_append(coalesce(all.heading, array()), 'unknown_questions') AS questions",
    )


def _sheet_rows(submissions: DataFrame, layouts: DataFrame) -> DataFrame:
    def build_response(leaf: Column, _position: Column) -> Column:
        labels = null_if_blank(
            F.array_join(leaf["payload"]["labels"], _LABEL_SEPARATOR)
        )
        display_text = F.coalesce(
            labels, json_values.to_plain_text(leaf["value"]), F.lit("")
        )
        return F.struct(
            *alias_columns(question_id=blank_if_null(leaf["qid"]), shown=display_text)
        )

    def format_cell(responses: Column) -> Column:
        return blank_if_null(F.array_join(responses["shown"], _REPEAT_SEPARATOR))

    def build_question_cell(question_id: Column) -> Column:
        return format_cell(
            F.filter("replies", lambda response: response["question_id"] == question_id)
        )

    unmatched = F.filter(
        "replies",
        lambda response: ~F.array_contains("question_ids", response["question_id"]),
    )
    submission_responses = submissions.select(
        "solution_id",
        "submission_id",
        *alias_columns(
            completed_date=format_iso_micros("completed_date"),
            user_id="created_by",
            replies=map_leaves(build_response),
        ),
    )
    cells = F.array_append(
        F.transform("question_ids", build_question_cell), format_cell(unmatched)
    )
    return submission_responses.join(layouts, "solution_id").withColumn("cells", cells)


def _csv_lines(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Build CSV lines to be written as plain text, since each sheet has different columns."""

    def format_line(fields: Column) -> Column:
        quoted = F.transform(fields, _escape_csv_field)
        return F.array_join(quoted, ",").alias("line")

    file_no = (
        F.pmod(F.xxhash64("submission_id"), F.ceil(F.col("sheet_rows") / rows_per_file))
        + 1
    )
    with_file_no = rows.withColumn("file_no", file_no)
    body = with_file_no.select(
        "solution_id",
        "file_no",
        "submission_id",
        format_line(F.concat(F.array(*LEADING_COLUMNS), "cells")),
    )
    headers = with_file_no.select("solution_id", "file_no", "questions").distinct()
    headers = headers.select(
        "solution_id",
        "file_no",
        format_line(F.concat(F.lit(list(LEADING_COLUMNS)), "questions")),
    )
    lines = body.unionByName(headers, allowMissingColumns=True).repartition(
        "solution_id", "file_no"
    )
    # Headers have a null submission_id, so they sort first in each file.
    return lines.sortWithinPartitions("solution_id", "file_no", "submission_id").drop(
        "submission_id"
    )


def _escape_csv_field(text: Column) -> Column:
    """Quote a field, prefixing formula-like values with an apostrophe to prevent CSV injection."""
    sanitized = F.regexp_replace(
        blank_if_null(text), r"\A(?=[=+@\t\r]|-(?![0-9.]+\z))", "'"
    )
    return F.concat(
        F.lit('"'), F.replace(sanitized, F.lit('"'), F.lit('""')), F.lit('"')
    )
