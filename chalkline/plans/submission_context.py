"""Submission-level columns shared by all answer records of a submission.

The context is built from the submission's small metadata columns only, so the joins to users,
entities and names, each on a different key, never shuffle the answers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.documents import app_name, is_finished, solution_type
from chalkline.functions.text import blank_if_null, is_true
from chalkline.functions.times import format_iso_micros
from chalkline.operators.forms import with_solution
from chalkline.operators.places import with_entity
from chalkline.operators.shape import alias_columns
from chalkline.operators.users import role_places, with_profile
from chalkline.plans.lookups import Lookups
from chalkline.settings import SiteSettings
from chalkline.sources.tables import OBSERVATION


def answer_context(
    submissions: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    """Build the observation or survey context, depending on `lookups.topic`."""
    build = (
        observation_context_by_role if lookups.topic == OBSERVATION else survey_context
    )
    return build(submissions, lookups, site)


def observation_context(
    submissions: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    """Return one row per finished observation with a known solution and a creator profile."""
    programs = lookups.programs.selectExpr(
        "program_id", "name AS program_name", "description AS program_description"
    )
    context = submissions.filter(is_finished()).select(
        *_shared_columns(site),
        "observation_id",
        "submission_number",
        "criteria_level_report",
        "entity_id",
        "entity_external_id",
        "entity_type",
        "entity_type_id",
        "entity_information.school_types",
        "entity_information.administration_types",
        *alias_columns(
            entity_name="entity_information.name",
            submission_title="title",
            solution_type=solution_type(),
        ),
    )
    context = with_solution(context, lookups.solutions).filter("solution_known")
    context = with_profile(
        context, lookups.profiles, "created_by", channel="root_org_id"
    )
    return (
        _with_program(_with_record_name(context, lookups), programs, "program_id")
        .withColumns(
            {
                name: blank_if_null(name)
                for name in ("program_id", "program_external_id")
            }
        )
        .drop("solution_known", "has_profile")
    )


def observation_context_by_role(
    submissions: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    """Return `observation_context` with the entity's locations, one row per role of the creator."""
    context = with_entity(
        observation_context(submissions, lookups, site), lookups.entities
    )
    roles = role_places(lookups.profiles, lookups.postings, lookups.entities, site)
    creator_roles = roles.withColumnRenamed("user_id", "created_by")
    return context.join(creator_roles, ["created_by", "app_name"], "left")


def survey_context(
    submissions: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    """Return one row per survey submission whose creator has a profile.

    Programs are joined on external id. If several share one, the newest (highest id) is used.
    """
    programs = lookups.programs.groupBy(
        F.col("external_id").alias("program_external_id")
    ).agg(F.max_by("name", "program_id").alias("program_name"))
    context = with_profile(
        submissions.select(*_shared_columns(site), "survey_id"),
        lookups.profiles,
        "created_by",
        channel="root_org_id",
        organisation_name="org_name",
    )
    solutions = lookups.solutions.selectExpr("solution_id", "name AS solution_name")
    context = _with_record_name(context, lookups).join(solutions, "solution_id", "left")
    return _with_program(context, programs, "program_external_id").drop("has_profile")


def _shared_columns(site: SiteSettings) -> list[Column | str]:
    return [
        "submission_id",
        "created_by",
        "solution_id",
        "solution_external_id",
        "program_id",
        "program_external_id",
        *alias_columns(
            {
                name: format_iso_micros(name)
                for name in ("created_at", "updated_at", "completed_date")
            }
        ),
        *alias_columns(
            is_a_private_program=is_true("is_a_private_program"),
            app_name=app_name(site),
            parent_channel=F.lit(site.parent_channel),
        ),
    ]


def _with_program(df: DataFrame, programs: DataFrame, join_key: str) -> DataFrame:
    joined = df.join(
        programs.withColumn("program_is_unknown", F.lit(False)), join_key, "left"
    )
    return joined.withColumn(
        "program_is_unknown", F.nvl("program_is_unknown", F.isnotnull(join_key))
    )


def _with_record_name(df: DataFrame, lookups: Lookups) -> DataFrame:
    topic = lookups.topic
    names = lookups.record_names.selectExpr(
        f"record_id AS {topic}_id", f"name AS {topic}_name"
    )
    return df.join(names, f"{topic}_id", "left")
