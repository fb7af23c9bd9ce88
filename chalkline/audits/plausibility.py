"""Outlier detection for submissions and answers, relative to their form or question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, json_values, times
from chalkline.functions.documents import is_finished
from chalkline.functions.text import is_non_empty
from chalkline.operators.answers import LEAF_KEY, NUMERIC_TYPES, leaf_fields, leaves
from chalkline.operators.joins import join_aggregate
from chalkline.operators.ordered import value_statistics
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table


def rushed_submissions(
    spark: SparkSession, data_dir: str, share: float = 0.25
) -> DataFrame:
    """Return finished observations whose time per answer is below `share` times the median.

    The median is exact and computed per solution, with times in whole seconds.
    """
    observations = filter_not_null(
        Tables(spark, data_dir).observations(answers=["qid"]), "solution_id"
    )
    answer_count = arrays.length("answers")
    eligible = observations.filter(
        (F.col("completed_date") >= F.col("created_at")) & (answer_count > 0)
    )
    seconds_per_answer = F.floor(
        times.micros_between("created_at", "completed_date")
        / (answer_count * times.SECOND)
    )
    timings = eligible.select(
        "submission_id",
        "solution_id",
        *alias_columns(
            user_id="created_by", answers=answer_count, value=seconds_per_answer
        )
    )
    with_median = _with_quantiles(timings, "solution_id", usual=0.5)
    return with_median.filter(F.col("value") < F.col("usual") * share).selectExpr(
        "submission_id",
        "solution_id",
        "user_id",
        "answers",
        "value AS seconds_per_answer",
        "usual AS usual_seconds_per_answer",
    )


def numeric_answer_outliers(
    spark: SparkSession, data_dir: str, reach: float = 3.0
) -> DataFrame:
    """Flag likely data entry errors in finished submissions' numeric answers using Tukey's fences.

    A value is an outlier if it is more than `reach` times its question's interquartile range
    below the lower quartile or above the upper quartile.
    """
    submissions = Tables(spark, data_dir).all_submissions(
        answers=leaf_fields("qid", "value")
    )
    answers = leaves(submissions.filter(is_finished()))
    numeric_answers = answers.filter(
        F.col("response_type").isin(*NUMERIC_TYPES) & is_non_empty("question_id")
    )
    key_columns = ("source", *LEAF_KEY, "question_id")
    parsed_answers = materialize_to_table(
        numeric_answers.select(
            *key_columns, json_values.parse_number("value").alias("value")
        )
    )

    with_quartiles = _with_quantiles(
        parsed_answers, "question_id", lower_quartile=0.25, upper_quartile=0.75
    )
    lower = F.col("lower_quartile")
    upper = F.col("upper_quartile")
    margin = (upper - lower) * reach
    outliers = with_quartiles.filter(
        ~F.col("value").between(lower - margin, upper + margin)
    )
    return outliers.select(*key_columns, "value", lower, upper)


def _with_quantiles(df: DataFrame, group_key: str, **quantiles: float) -> DataFrame:
    """Add the exact quantiles of `value` within each row's group."""
    statistics = value_statistics(
        df.groupBy(group_key, "value").count(), [group_key], quantiles
    )
    return join_aggregate(df, statistics.select(group_key, *quantiles), group_key)
