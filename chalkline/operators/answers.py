"""Flatten a submission's nested answers.

An *entry* is an element of `answers`. A matrix entry repeats a group of questions: it holds
*instances*, each a list of *members*. A *leaf* is one answered question, that is, an entry of a
simple type or a member of a matrix.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays

# Response types that hold an answer directly, with no nested questions.
SIMPLE_TYPES = ("text", "radio", "multiselect", "slider", "number", "date")
NUMERIC_TYPES = ("number", "slider")
MATRIX = "matrix"

# Positions are 1-based. `instance_no` and `member_no` are 0 outside a matrix.
POSITION = ("answer_no", "instance_no", "member_no")
LEAF_KEY = ("submission_id", *POSITION)


def leaf_fields(*fields: str) -> list[str]:
    """Return the nested paths in `answers` needed to read leaves with these fields."""
    entry_fields = list(dict.fromkeys(("response_type", *fields)))
    return entry_fields + [f"instances.{field}" for field in entry_fields]


def entries(submissions: DataFrame) -> DataFrame:
    """Explode `answers` into `entry` and `answer_no`, keeping the submission's other columns."""
    exploded = submissions.selectExpr("*", "posexplode(answers) AS (answer_no, entry)")
    return exploded.drop("answers").withColumn("answer_no", F.col("answer_no") + 1)


def leaves(
    submissions: DataFrame, parent_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per leaf with its position, its fields and the submission's other columns.

    `qid` is renamed to `question_id`. `parent_fields` maps additional column names to fields of the
    enclosing matrix entry; they are null for a leaf outside a matrix.
    """
    passthrough_cols = [name for name in submissions.columns if name != "answers"]
    entry_type = submissions.schema["answers"].dataType.elementType
    fields = entry_type["instances"].dataType.elementType.elementType.names
    instances_expr = f"if(entry.response_type = '{MATRIX}', entry.instances, NULL)"
    exploded = (
        entries(submissions)
        .selectExpr(
            "*", f"posexplode_outer({instances_expr}) AS (instance_index, instance)"
        )
        .selectExpr("*", "posexplode_outer(instance) AS (member_index, member)")
        .withColumn("in_matrix", F.col("member_index").isNotNull())
        .filter(F.col("in_matrix") | F.col("entry.response_type").isin(*SIMPLE_TYPES))
    )
    return exploded.selectExpr(
        *passthrough_cols,
        "answer_no",
        "coalesce(instance_index + 1, 0) AS instance_no",
        "coalesce(member_index + 1, 0) AS member_no",
        *(
            f"if(in_matrix, member.{field}, entry.{field}) AS {field}"
            for field in fields
        ),
        *(
            f"if(in_matrix, entry.{path}, NULL) AS {name}"
            for name, path in (parent_fields or {}).items()
        ),
    ).withColumnRenamed("qid", "question_id")


def map_leaves(func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(leaf, position)` to each leaf of `answers`, returning an array column.

    This lets jobs evaluate a whole submission without exploding and regrouping its leaves.
    """

    def map_entry(entry: Column, answer_index: Column) -> Column:
        def map_instance(members: Column, instance_index: Column) -> Column:
            def map_member(member: Column, member_index: Column) -> Column:
                return func(
                    member,
                    F.array(answer_index + 1, instance_index + 1, member_index + 1),
                )

            return F.transform(members, map_member)

        response_type = entry["response_type"]
        simple_result = F.array(
            func(entry, F.array(answer_index + 1, F.lit(0), F.lit(0)))
        )
        matrix_result = arrays.flat_map(entry["instances"], map_instance)
        return F.when(response_type.isin(*SIMPLE_TYPES), simple_result).when(
            response_type == MATRIX, matrix_result
        )

    return arrays.flat_map("answers", map_entry)
