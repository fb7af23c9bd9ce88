"""Evidence records: the files attached to each answer of a submission."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays, files
from chalkline.functions.documents import app_name
from chalkline.functions.text import blank_if_null, is_non_empty
from chalkline.functions.times import format_iso_micros
from chalkline.operators.answers import entries
from chalkline.operators.forms import with_question
from chalkline.operators.shape import alias_columns
from chalkline.plans.answer_checks import filter_reportable
from chalkline.settings import SiteSettings
from chalkline.sources.tables import OBSERVATION, SURVEY

# The only nested fields of `answers` that need to be read.
EVIDENCE_FIELDS = ("qid", "response_type", "remarks", "file_name", "instance_file_name")

_TOPIC_COLUMNS = {
    OBSERVATION: (
        "observation_id",
        "entity_id",
        "entity_external_id",
        "entity_information.name AS entity_name",
        "entity_type_id",
        "entity_type",
    ),
    SURVEY: ("survey_id",),
}


def evidence_records(
    submissions: DataFrame, questions: DataFrame, topic: str, site: SiteSettings
) -> DataFrame:
    """Return one record per submission and answer entry with attachments.

    A matrix counts as one entry. Observations must be completed, and their entries must have a
    question ID.
    """
    reportable_df = filter_reportable(submissions, topic).select(
        "submission_id",
        "created_by",
        "solution_id",
        "solution_external_id",
        *map(F.expr, _TOPIC_COLUMNS[topic]),
        *alias_columns(
            app_name=app_name(site),
            completed_date=format_iso_micros("completed_date"),
            total_evidences=files.count_nested_files("answers"),
        ),
        "answers",
    )
    entries_df = entries(reportable_df).withColumn(
        "attached", files.get_entry_files(F.col("entry"))
    )
    records = entries_df.filter(F.array_size("attached") > 0).select(
        "*",
        *alias_columns(
            question_id="entry.qid",
            question_response_type="entry.response_type",
            remarks=blank_if_null("entry.remarks"),
            evidence_count=arrays.length("attached"),
            file_name=F.array_join("attached.name", ","),
            file_source_path=F.array_join("attached.source_path", ","),
        ),
    )
    if topic == OBSERVATION:
        records = records.filter(is_non_empty("question_id"))
    enriched_df = with_question(records, questions).withColumnRenamed(
        "question_text", "question_name"
    )
    return enriched_df.drop(
        "entry", "attached", "question_known", "question_has_options"
    )
