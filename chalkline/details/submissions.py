"""Submission-level and user-level detail queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, files
from chalkline.functions.documents import is_finished
from chalkline.operators.places import PLACE_COLUMNS, with_entity
from chalkline.operators.shape import alias_columns
from chalkline.operators.users import role_places
from chalkline.plans.lookups import Lookups
from chalkline.plans.submission_context import observation_context
from chalkline.settings import SiteSettings
from chalkline.sources.tables import OBSERVATION, Tables


def observation_submission_context(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Return the names, defaults and dates shared by all answer records of an observation."""
    tables = Tables(spark, data_dir)
    context = observation_context(
        tables.observations(), Lookups(tables, OBSERVATION), site
    )
    return context.select(
        "submission_id",
        "observation_name",
        "program_id",
        "program_external_id",
        "program_name",
        "program_description",
        "solution_name",
        "solution_description",
        "scoring_system",
        "solution_type",
        "is_a_private_program",
        "channel",
        "app_name",
        "school_types",
        "administration_types",
        "submission_number",
        "submission_title",
        "created_at",
        "updated_at",
        "completed_date",
    )


def submission_entity_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed entity's state, district, block, cluster, school and any other places."""
    tables = Tables(spark, data_dir)
    enriched = with_entity(tables.observations(), tables.read("entities"))
    return enriched.select("submission_id", *PLACE_COLUMNS, "other_places")


def user_role_places(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Return user roles and places from postings (survey app) or profiles (integrated app)."""
    lookups = Lookups(Tables(spark, data_dir), OBSERVATION)
    return role_places(lookups.profiles, lookups.postings, lookups.entities, site)


def submission_evidence_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each submission's files by the direct, nested and legacy rules used in stored records."""
    fields = ["file_name.name", "instance_file_name.name"]
    return (
        Tables(spark, data_dir)
        .all_submissions(answers=fields)
        .select(
            "source",
            "submission_id",
            *alias_columns(
                direct_total=files.direct_total("answers"),
                nested_total=files.count_nested_files("answers"),
                legacy_total=files.legacy_total("answers"),
            ),
        )
    )


def improvement_project_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all projects the rubric suggested for each criterion; answer records keep only one."""
    fields = ["criteria_id", "score", "improvement_projects"]
    finished = (
        Tables(spark, data_dir).observations(criteria=fields).filter(is_finished())
    )
    results = finished.select(
        "submission_id",
        "entity_id",
        F.inline(arrays.deduplicate_by_key("criteria", "criteria_id")),
    )
    return results.filter(F.array_size("improvement_projects") > 0).selectExpr(
        "submission_id",
        "criteria_id",
        "entity_id",
        "score AS level",
        "improvement_projects.project_template_id AS project_ids",
        "improvement_projects.title AS titles",
        "improvement_projects.goal AS goals",
        "improvement_projects.external_id AS external_ids",
    )
