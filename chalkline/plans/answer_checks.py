"""Validate answers for reporting and assign rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.documents import is_finished
from chalkline.operators.answers import LEAF_KEY, leaf_fields, leaves
from chalkline.operators.forms import with_criterion, with_question, with_solution
from chalkline.operators.users import with_profile
from chalkline.plans.lookups import Lookups
from chalkline.sources.tables import OBSERVATION, SURVEY

NO_PROFILE = "no_profile"

_MISSING_FIELDS = {
    "missing_remarks": "remarks IS NULL",
    "missing_file_name": "file_name IS NULL",
    "missing_labels": "payload.labels IS NULL",
}

# The first matching condition sets the rejection reason. `NO_PROFILE` takes precedence over all.
REASONS = {
    OBSERVATION: {
        "unknown_solution": "solution_known IS NULL",
        "unknown_question": "question_known IS NULL",
        "no_section": "has_section IS NOT TRUE",
        **_MISSING_FIELDS,
    },
    SURVEY: {"unknown_question": "question_known IS NULL", **_MISSING_FIELDS},
}

CHECKED_FIELDS = leaf_fields(
    "qid", "criteria_id", "remarks", "file_name.name", "payload.labels"
)
REJECT_COLUMNS = """
    submission_id string, answer_no int, instance_no int, member_no int, question_id string,
    reason string"""


def filter_reportable(submissions: DataFrame, topic: str) -> DataFrame:
    """Keep reportable submissions: finished observations, or all saved surveys."""
    return submissions.filter(is_finished()) if topic == OBSERVATION else submissions


def validate_answers(answers: DataFrame, lookups: Lookups) -> DataFrame:
    """Join leaves to their solution, question and criterion, and set `reason` on invalid ones."""
    answers = with_solution(answers, lookups.solutions)
    answers = with_question(answers, lookups.questions)
    answers = with_criterion(answers, lookups.criteria)
    cases = (
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REASONS[lookups.topic].items()
    )
    return answers.withColumn("reason", F.expr(f"CASE {' '.join(cases)} END"))


def rejected_answers(submissions: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the key, `question_id` and `reason` of rejected leaves in reportable submissions."""
    reportable = filter_reportable(submissions, lookups.topic)
    answers = leaves(
        reportable.select("submission_id", "created_by", "solution_id", "answers")
    )
    validated = with_profile(
        validate_answers(answers, lookups), lookups.profiles, "created_by", "left"
    )
    reason = F.when(F.isnull("has_profile"), NO_PROFILE).otherwise(F.col("reason"))
    return validated.select(*LEAF_KEY, "question_id", reason.alias("reason")).dropna(
        subset="reason"
    )
