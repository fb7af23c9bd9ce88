"""Form quality metrics for form designers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, json_values
from chalkline.functions.documents import is_finished
from chalkline.functions.numbers import finite_or_null, is_finite
from chalkline.functions.text import is_non_empty
from chalkline.operators.answers import MATRIX, entries, leaf_fields, map_leaves
from chalkline.operators.forms import listed_questions
from chalkline.operators.ordered import latest_per_key
from chalkline.operators.scores import VISIT_ORDER
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table

# Standard deviations below this are rounding error, so the scores are treated as constant.
_MIN_SPREAD = 1e-6


def observer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater agreement on the same entity for each single-choice question.

    An observer's latest answer about an entity is one rating, and only entities with multiple
    ratings are included. `alpha` is Krippendorff's alpha: 1 for perfect agreement and 0 for chance.
    Rating pairs are counted from per-choice frequencies, without materializing the pairs.
    """
    observations = Tables(spark, data_dir).observations(
        answers=["qid", "response_type", "value"]
    )
    answers = entries(
        filter_not_null(observations, "completed_date", "entity_id", "created_by")
    )
    is_choice = (F.col("entry.response_type") == "radio") & is_non_empty("entry.qid")
    choices = answers.filter(
        is_choice & ~json_values.is_empty_string("entry.value")
    ).select(
        "entity_id",
        "created_by",
        *VISIT_ORDER,
        "answer_no",
        *alias_columns(
            question_id="entry.qid", choice=json_values.scalar_token("entry.value")
        ),
    )
    group_keys = ["question_id", "entity_id"]
    ratings = latest_per_key(
        filter_not_null(choices, "choice"),
        [*group_keys, "created_by"],
        [*VISIT_ORDER, "answer_no"],
    )
    choice_counts = materialize_to_table(ratings.groupBy(*group_keys, "choice").count())
    multi_rated = (
        choice_counts.groupBy(group_keys)
        .agg(*_agreement_columns("count"))
        .filter("size > 1")
    )

    observed = multi_rated.groupBy("question_id").agg(
        F.count("*").alias("entities"),
        F.expr("sum(alike * size) / sum(size) AS agreement"),
    )
    pooled = choice_counts.join(multi_rated, group_keys, "left_semi").groupBy(
        "question_id", "choice"
    )
    expected = (
        pooled.agg(F.sum("count").alias("uses"))
        .groupBy("question_id")
        .agg(*_agreement_columns("uses"))
    )
    return observed.join(expected, "question_id").selectExpr(
        "question_id",
        "entities",
        "size AS ratings",
        "agreement",
        "try_divide(agreement - alike, 1 - alike) AS alpha",
    )


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item ease and discrimination per solution and scored question.

    `ease` is the mean fraction of the maximum score. `discrimination` is the correlation of the
    question's score with the rest of the form's score; near 0, the question adds only noise.
    """
    observations = Tables(spark, data_dir).observations(
        answers=["qid", "score_achieved", "max_score"]
    )
    total = arrays.total("answers.score_achieved", finite_or_null, "double")
    finished = filter_not_null(
        observations, "completed_date", "solution_id"
    ).withColumn("total", total)
    score = F.col("entry.score_achieved")
    max_score = F.col("entry.max_score")
    is_scored = (
        is_non_empty("entry.qid")
        & is_finite(score)
        & is_finite(max_score)
        & (max_score > 0)
    )

    rest_score = F.col("total") - score
    item_stddev = F.stddev_pop(score)
    rest_stddev = F.stddev_pop(rest_score)
    has_variance = F.least(item_stddev, rest_stddev) > _MIN_SPREAD
    scored = entries(finished).filter(is_scored)
    return scored.groupBy("solution_id", F.col("entry.qid").alias("question_id")).agg(
        *alias_columns(
            answers=F.count("*"),
            ease=F.avg(score / max_score),
            discrimination=F.when(
                has_variance, F.covar_pop(score, rest_score) / item_stddev / rest_stddev
            ),
        )
    )


def form_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the form's listed questions each finished submission answers.

    Unlike skip rates, this accounts for questions that the device never sent. A matrix counts as
    answered if it has at least one member.
    """

    def get_answered_qid(leaf: Column, _position: Column) -> Column:
        return F.when(~json_values.is_blank(leaf["value"]), leaf["qid"])

    def is_answered_matrix(entry: Column) -> Column:
        members = arrays.flatten_null_safe(entry["instances"])
        return (entry["response_type"] == MATRIX) & (F.array_size(members) > 0)

    tables = Tables(spark, data_dir)
    listed = listed_questions(tables.read("solutions"), tables.read("questions"))
    # Materialize so Spark knows the forms' size and can broadcast them without shuffling answers.
    forms = materialize_to_table(
        listed.groupBy("solution_id").agg(F.collect_set("question_id").alias("asked"))
    )
    answered_qids = F.array(
        map_leaves(get_answered_qid), F.filter("answers", is_answered_matrix)["qid"]
    )
    finished = tables.all_submissions(answers=leaf_fields("qid", "value")).filter(
        is_finished()
    )
    joined = finished.withColumn("given", arrays.flatten_null_safe(answered_qids)).join(
        forms, "solution_id"
    )
    count_columns = alias_columns(
        questions=arrays.length("asked"),
        answered=arrays.length(F.array_intersect("asked", "given")),
    )
    counts = joined.select("source", "submission_id", "solution_id", *count_columns)
    return counts.withColumn("completeness", F.col("answered") / F.col("questions"))


def _agreement_columns(count_col: str) -> list[Column]:
    """Return aggregates for the number of ratings and the probability that two of them agree."""
    count, total = F.col(count_col), F.sum(count_col)
    return alias_columns(
        size=total,
        alike=F.try_divide(F.sum(count * (count - 1.0)), total * (total - 1.0)),
    )
