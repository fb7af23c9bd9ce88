"""The daily status of every observation submission, with its creator's roles and places."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.functions.documents import (
    app_name,
    methods_marked_not_applicable,
    solution_type,
)
from chalkline.functions.text import flag_to_string
from chalkline.functions.times import format_iso_seconds
from chalkline.operators.shape import conform_to_schema, alias_columns, union_by_name
from chalkline.operators.telemetry import PLACE_KEYS, member_columns, telemetry_objects
from chalkline.operators.users import PROFILE_PLACES, profile_columns
from chalkline.plans.daily_job import NEW_FIELDS, DailyJob
from chalkline.plans.lookups import Lookups
from chalkline.settings import Settings, SiteSettings
from chalkline.sources.tables import OBSERVATION, Tables
from chalkline.workspace import one_off_settings, run_folder

COLUMNS = """
    submission_id string, status string, entity_id string, entity_external_id string,
    entity_type string, entity_name string, user_id string, solution_id string,
    solution_external_id string, solution_name string, program_id string,
    program_external_id string, program_name string, completed_date string, app_name string,
    private_program string, solution_type string, ecm_marked_na string, channel string,
    parent_channel string, role_title string, organisation_name string, state_name string,
    district_name string, block_name string, cluster_name string, school_name string,
    school_id string, school_external_id string"""


def status_rows(
    submissions: DataFrame, lookups: Lookups, site: SiteSettings
) -> DataFrame:
    """Return one row per submission and distinct role and place of its creator.

    A submission must match an observation solution, a program and a user profile, and come from the
    survey or integrated app. Roles are deduplicated before the join, so submissions are scanned
    once and the result needs no further deduplication.
    """
    solutions = lookups.solutions.filter(F.col("solution_kind") == OBSERVATION)
    status_df = submissions.select(
        "submission_id",
        "status",
        "entity_id",
        "entity_external_id",
        "entity_type",
        "solution_id",
        "solution_external_id",
        "program_id",
        "program_external_id",
        *alias_columns(
            entity_name="entity_information.name",
            user_id="created_by",
            completed_date=format_iso_seconds("updated_at"),
            app_name=app_name(site),
            private_program=flag_to_string("is_a_private_program"),
            solution_type=solution_type(),
            ecm_marked_na=methods_marked_not_applicable(),
            parent_channel=F.lit(site.parent_channel),
        ),
    )
    return (
        status_df.filter(F.col("app_name").isin(site.survey_app, site.integrated_app))
        .join(
            solutions.selectExpr("solution_id", "name AS solution_name"), "solution_id"
        )
        .join(
            lookups.programs.selectExpr("program_id", "name AS program_name"),
            "program_id",
        )
        .join(_creators_by_app(lookups, site), ["user_id", "app_name"])
    )


def _creators_by_app(lookups: Lookups, site: SiteSettings) -> DataFrame:
    """Look up user roles and places in the search index (survey app) or profile (integrated app)."""

    def select_app_users(app: str, **fields: str) -> DataFrame:
        user_columns = profile_columns({"channel": "root_org_id", **fields})
        return lookups.profiles.select(
            "user_id", F.lit(app).alias("app_name"), *user_columns
        )

    place_keys = {**PLACE_KEYS, **{key: key for key in site.extra_place_keys}}
    place_columns = member_columns(place_keys) + (
        [_unmapped_fields(place_keys)] if site.discover_place_keys else []
    )
    entity_places = telemetry_objects(lookups.entities).select(
        "entity_id", *place_columns
    )
    user_places = (
        lookups.postings.join(entity_places, "entity_id").drop("entity_id").distinct()
    )
    return union_by_name(
        select_app_users(site.survey_app).join(user_places, "user_id", "left"),
        select_app_users(
            site.integrated_app,
            role_title="user_sub_type",
            organisation_name="org_name",
            **PROFILE_PLACES,
        ),
    )


def _unmapped_fields(place_keys: Mapping[str, str]) -> Column:
    """Return non-null members not mapped to a column, sorted so equal objects compare equal."""
    known_keys = {
        name.lower()
        for name in (*StructType.fromDDL(COLUMNS).names, *place_keys.values())
    }
    unmapped = F.map_filter(
        "members", lambda key, value: value.isNotNull() & ~F.lower(key).isin(known_keys)
    )
    return F.nullif(F.sort_array(F.map_entries(unmapped)), F.array()).alias(NEW_FIELDS)


def _build_status_dataset(
    submissions: DataFrame, tables: Tables, site: SiteSettings
) -> DataFrame:
    schema = ", ".join([COLUMNS, *(f"`{key}` string" for key in site.extra_place_keys)])
    if site.discover_place_keys:
        schema += f", {NEW_FIELDS} array<struct<key string, value string>>"
    return conform_to_schema(
        status_rows(submissions, Lookups(tables, OBSERVATION), site), schema
    )


STATUS_JOB = DailyJob(
    dataset="observation_status",
    source="observation_submissions",
    build=_build_status_dataset,
    document="submission_id",
    user="user_id",
    updated="completed_date",
    export_keys={
        "entity_external_id": "entity_externalId",
        "solution_external_id": "solution_externalId",
        "program_external_id": "program_externalId",
        "completed_date": "completedDate",
        "school_external_id": "school_externalId",
    },
)


def observation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily status job once and return the stored dataset."""
    return STATUS_JOB.run(spark, one_off_settings(spark, data_dir))


def status_place_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status with every telemetry key as a field, and list each record's new fields."""
    settings = Settings(
        data_dir, run_folder(spark), site=SiteSettings(discover_place_keys=True)
    )
    export_keys = STATUS_JOB.export_names(STATUS_JOB.run(spark, settings))
    lines = spark.read.text(STATUS_JOB.export(spark, settings).folder())
    records = lines.select(F.from_json("value", "map<string,string>").alias("members"))
    new_fields = F.map_entries(
        F.map_filter("members", lambda key, _value: ~key.isin(*export_keys.values()))
    )
    formatted_fields = F.sort_array(
        F.transform(new_fields, lambda field: F.concat_ws("=", field.key, field.value))
    )
    column_names = (
        "submission_id",
        "status",
        "user_id",
        "app_name",
        "role_title",
        *PLACE_KEYS,
    )
    base_columns = member_columns({name: export_keys[name] for name in column_names})
    return records.select(*base_columns, formatted_fields.alias(NEW_FIELDS))
