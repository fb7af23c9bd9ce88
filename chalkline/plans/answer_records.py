"""Build denormalized records, one per answer and selected option, as a table or JSON messages.

A record has two parts. The *context* is shared by all answers in a submission and is built from
the submission's small columns. The *response* comes from exploding the answers. Answers are
shuffled only while still nested, and never by a key that many submissions share. They compress so
well that Spark may underestimate their size, so join hints prevent them from being broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays, files, json_values
from chalkline.operators import forms, rubric
from chalkline.operators.answers import LEAF_KEY, MATRIX, leaves
from chalkline.operators.choices import explode_responses, with_skip_rows
from chalkline.operators.joins import join_wide
from chalkline.operators.places import with_entity_point, with_geotag
from chalkline.operators.shape import alias_columns
from chalkline.plans.answer_checks import validate_answers, filter_reportable
from chalkline.plans.consumer_blanks import FLAGS
from chalkline.plans.lookups import Lookups
from chalkline.plans.message_format import MessageFormat
from chalkline.plans.submission_context import answer_context
from chalkline.settings import SiteSettings
from chalkline.sources.tables import OBSERVATION, SURVEY

# Assigns documents their output `message_ids`, distributes them across partitions, and joins each
# submission's details to them without shuffling the documents again.
DeliveryFn = Callable[[DataFrame, DataFrame], DataFrame]

# Default JSON label for a number answer that had no label on the device.
_UNLABELLED_NUMBER = {OBSERVATION: "0", SURVEY: '""'}

_OBSERVATION_COLUMNS = (
    "criteria_description",
    "parent_section",
    "solution_id",
    "criteria",
    "themes",
    "entity_point",
    "gps_location",
)


def answer_records(
    submissions: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    """Build answer records for observations or surveys, depending on `lookups.topic`."""
    # The responses inherit this partitioning, so neither join shuffles them.
    documents = _prepare_submissions(submissions, lookups, site).repartition(
        "submission_id"
    )
    responses = _build_responses(
        _with_entity_coordinates(documents, submissions, lookups), lookups, site
    )
    context = answer_context(submissions, lookups, site)
    return join_wide(responses.drop(*FLAGS), context.drop(*FLAGS), "submission_id")


def message_details(
    submissions: DataFrame,
    lookups: Lookups,
    site: SiteSettings,
    message_format: MessageFormat,
) -> DataFrame:
    """Return the user, entity and name data for messages, one row per submission and context."""
    context = message_format.encode_context(answer_context(submissions, lookups, site))
    return _with_entity_coordinates(context, submissions, lookups)


def answer_messages(
    submissions: DataFrame,
    delivery_fn: DeliveryFn,
    lookups: Lookups,
    site: SiteSettings,
    message_format: MessageFormat,
    details: DataFrame | None = None,
) -> DataFrame:
    """Build answer records as JSON messages, encoding each context once for all its responses.

    If `details` holds precomputed `message_details`, only the form definitions are looked up.
    """
    if details is None:
        details = message_details(submissions, lookups, site, message_format)
    documents = delivery_fn(_prepare_submissions(submissions, lookups, site), details)
    responses = _build_responses(
        documents, lookups, site, ["message_ids", "context_json"]
    )
    return message_format.messages(responses)


def _prepare_submissions(
    submissions: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    """Filter to reportable submissions and select the columns needed to build responses."""
    reportable = filter_reportable(submissions, lookups.topic)
    common_columns = [
        "submission_id",
        "solution_id",
        *forms.SUBMISSION_POINTS,
        "answers",
    ]
    if lookups.topic == SURVEY:
        return reportable.select(
            *common_columns, files.direct_total("answers").alias("total_evidences")
        )
    count_files = (
        files.legacy_total if site.legacy_evidence_total else files.direct_total
    )
    total = count_files("answers").alias("total_evidences")
    return reportable.select(*common_columns, total, "criteria", "themes")


def _with_entity_coordinates(
    df: DataFrame, submissions: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add each observation's `entity_point` without shuffling `df` by entity."""
    if lookups.topic == SURVEY:
        return df
    observations = filter_reportable(submissions, OBSERVATION).select(
        "submission_id", "entity_id"
    )
    entity_points = with_entity_point(observations, lookups.entities).drop("entity_id")
    return df.join(entity_points.hint("shuffle_hash"), "submission_id")


def _build_responses(
    documents: DataFrame,
    lookups: Lookups,
    site: SiteSettings,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    # Spark codegen emits one method from each explode to the next, and the JVM only JIT-compiles
    # methods under 8,000 bytes. The lookups are therefore split between the explodes.
    if lookups.topic == OBSERVATION:
        enriched = _enrich_leaves(
            documents, lookups, site, [*passthrough_columns, *_OBSERVATION_COLUMNS]
        )
        answers = _with_rubric_and_geotag(with_skip_rows(enriched), lookups, site)
    else:
        answers = with_skip_rows(
            _enrich_leaves(documents, lookups, site, passthrough_columns)
        )

    number_label = F.when(
        arrays.length("labels") > 0, json_values.encode_string("response_label")
    ).otherwise(_UNLABELLED_NUMBER[lookups.topic])
    display_columns = {
        "question_answer": json_values.to_plain_text("answer_json"),
        "number_label_json": F.when(
            F.col("question_response_type") == "number", number_label
        ),
    }
    responses = explode_responses(answers, lookups.questions)
    return responses.withColumns(display_columns).drop(
        "value", "labels", "question_has_options"
    )


def _enrich_leaves(
    documents: DataFrame,
    lookups: Lookups,
    site: SiteSettings,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    answers = leaves(
        documents.join(lookups.layouts, "solution_id", "left"), forms.PARENT_FIELDS
    )
    answers = validate_answers(answers, lookups).filter("reason IS NULL")
    answers = forms.with_question(answers, lookups.questions, forms.PARENT)
    answers = forms.with_criterion(answers, lookups.criteria, forms.PARENT)
    if lookups.topic == SURVEY:
        # A survey is assumed to have one section: the first listed in its solution.
        first_section = arrays.first("section_codes")
        answers = answers.withColumns(
            {"section": first_section, "parent_section": first_section}
        )
    return answers.select(*_leaf_columns(site), *passthrough_columns)


def _with_rubric_and_geotag(
    answers: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    scored = rubric.with_criterion_result(
        rubric.with_domain(answers, lookups.placements)
    )
    placement_columns = {
        "child_type": F.when(F.col("is_placed"), "criteria"),
        "child_external_id": F.when(F.col("is_placed"), F.col("criteria_id")),
    }
    geotagged = with_geotag(scored.withColumns(placement_columns), site.geotag_radius_m)
    return geotagged.drop("solution_id", "is_placed", "entity_point", "gps_location")


def _leaf_columns(site: SiteSettings) -> list[Column | str]:
    file_count = arrays.length("file_name")
    return [
        *LEAF_KEY,
        "question_id",
        "question_external_id",
        "question_has_options",
        "value",
        "payload.labels",
        "evidence_method",
        "section",
        "criteria_id",
        "criteria_external_id",
        "criteria_name",
        "remarks",
        "total_evidences",
        "parent_criteria_id",
        "parent_criteria_external_id",
        "parent_criteria_name",
        *alias_columns(
            parent_id="parent_question_id",
            parent_external_id="parent_question_external_id",
            parent_question=arrays.first("parent_question_texts"),
            parent_sequence=forms.question_sequence(forms.PARENT),
            parent_response_type=F.when(F.col("member_no") > 0, MATRIX),
            question_sequence=forms.question_sequence(),
            question_name=arrays.first("payload.question"),
            question_response_type="response_type",
            evidences=F.when(
                file_count > 0, files.links(site.evidence_base_url, "file_name")
            ),
            evidence_count=F.when(file_count > 0, file_count),
            may_have_points=forms.may_have_points(),
        ),
        *forms.points_columns(),
    ]
