"""Consistency checks for stored score totals and for message timestamps against arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, times
from chalkline.functions.documents import POINTS_SCORING, is_finished
from chalkline.functions.numbers import finite_or_null
from chalkline.operators.ordered import RunningAggregate, with_running_aggregates
from chalkline.operators.shape import alias_columns
from chalkline.sources.tables import Tables


def points_total_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Return finished, points-scored submissions with missing or mismatched stored totals."""

    def sum_answer_field(field: str) -> Column:
        return arrays.total(
            "answers", lambda answer: finite_or_null(answer[field]), "double"
        )

    tables = Tables(spark, data_dir)
    points_solutions = tables.read("solutions").filter(
        F.col("scoring_system") == POINTS_SCORING
    )
    submissions = tables.all_submissions(
        answers=["score_achieved", "max_score"]
    ).filter(is_finished())
    totals = {
        "stored_score": F.col("points_based_score_achieved"),
        "stored_max": F.col("points_based_max_score"),
        "summed_score": sum_answer_field("score_achieved"),
        "summed_max": sum_answer_field("max_score"),
    }
    score_diff, max_diff = (
        F.abs(finite_or_null(f"stored_{metric}") - F.col(f"summed_{metric}"))
        for metric in ("score", "max")
    )
    finding = F.when(score_diff.isNull() | max_diff.isNull(), "missing_total").when(
        F.greatest(score_diff, max_diff) > tolerance, "mismatch"
    )
    return (
        submissions.join(points_solutions, "solution_id", "left_semi")
        .withColumns(totals)
        .select("source", "submission_id", finding.alias("finding"), *totals)
        .filter(F.isnotnull("finding"))
    )


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message lateness per topic and day, relative to the maximum event time seen so far.

    This indicates the watermark delay a stream would need to capture late-arriving messages.
    """
    message_log = Tables(spark, data_dir).read("submission_messages")
    messages = message_log.select("topic", "message_id", "sent_at").distinct()
    with_running_max = with_running_aggregates(
        messages, ["topic"], ["message_id"], RunningAggregate(F.max, "sent_at")
    )
    lateness = F.greatest(times.micros_between("sent_at", "sent_at_before"), F.lit(0))
    return with_running_max.groupBy("topic", times.utc_day("sent_at").alias("day")).agg(
        *alias_columns(
            messages=F.count("*"),
            late_1_hour=F.count_if(lateness > times.HOUR),
            late_1_day=F.count_if(lateness > times.DAY),
            max_late_seconds=F.floor(F.max(lateness) / times.SECOND),
        )
    )
