"""Match answer values to a question's options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays, json_values
from chalkline.operators.shape import alias_columns


def question_options(questions: DataFrame) -> DataFrame:
    """Return one row per question and option, with `token` as the join key for answer values."""
    options = questions.selectExpr(
        "question_id", "posexplode(options) AS (index, option)"
    )
    return options.select(
        "question_id",
        *alias_columns(
            option_no=F.col("index") + 1,
            option_value="option.value",
            option_label="option.label",
            token=json_values.scalar_token("option.value"),
        ),
    )


def selected_tokens(value_col: str) -> Column:
    """Return an array of tokens: one per JSON array element, or one for a string or integer."""
    return F.coalesce(
        json_values.element_tokens(value_col),
        F.array(json_values.scalar_token(value_col)),
    )


def with_skip_rows(leaves: DataFrame) -> DataFrame:
    """Add `is_skip`. A skipped question, whose value is '', gets a second row where it is true."""
    skip_flags = F.when(json_values.is_empty_string("value"), F.lit([False, True]))
    return leaves.withColumn("is_skip", F.explode(skip_flags.otherwise(F.lit([False]))))


def explode_responses(leaves: DataFrame, questions: DataFrame) -> DataFrame:
    """Explode leaves into one row per response, adding `answer_json` and `response_label`.

    `leaves` must come from `with_skip_rows` and include `question_id`, `question_has_options`,
    `value` and `labels`.

    A free-form answer yields one response if the device showed a label for it. A scalar yields one
    response per matching option, with the device's label. An array yields one response per element
    and matching option, with that option's label. A skip yields a response without a label.
    """
    has_options = F.col("question_has_options")
    is_skip = F.col("is_skip")
    has_labels = arrays.length("labels") > 0
    tokens = F.when(has_options & ~is_skip, selected_tokens("value"))
    selections = leaves.withColumn("token", F.explode_outer(tokens))
    joined = selections.join(
        question_options(questions), ["question_id", "token"], "left"
    )

    is_matched = F.isnotnull("option_no")
    is_array_match = is_matched & json_values.is_json_array("value")
    label = (
        F.when(~has_labels, "")
        .when(is_array_match, F.col("option_label"))
        .when(~is_skip, arrays.first("labels"))
    )
    answer_json = F.when(is_array_match, F.col("option_value")).otherwise(
        F.col("value")
    )
    responses = joined.filter(is_matched | is_skip | (has_labels & ~has_options))
    labelled = responses.withColumns(
        {"answer_json": answer_json, "response_label": label}
    )
    return labelled.drop(
        "is_skip", "token", "option_no", "option_value", "option_label"
    )
