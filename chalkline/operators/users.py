"""User attributes, roles and places, derived from cached profiles and role assignments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.places import with_places
from chalkline.operators.shape import alias_columns, union_by_name
from chalkline.settings import SiteSettings

# Maps each place column of the daily datasets to its source profile field.
PROFILE_PLACES = {
    "state_name": "state",
    "district_name": "district",
    "block_name": "block",
    "cluster_name": "cluster",
    "school_name": "school_name",
    "school_id": "school",
    "school_external_id": "school_udise_code",
}

# Maps each place column of a role to its sources: (profile field, entity place field).
ROLE_PLACE_SOURCES = {
    "user_state_name": ("state", "state.meta_information.name"),
    "user_district_name": ("district", "district.meta_information.name"),
    "user_block_name": ("block", "block.meta_information.name"),
    "user_cluster_name": ("cluster", "cluster.meta_information.name"),
    "user_school_name": ("school_name", "school.meta_information.name"),
    "user_school_id": ("school", "school.meta_information.id"),
    "user_school_udise_code": (
        "school_udise_code",
        "school.meta_information.external_id",
    ),
}
ROLE_COLUMNS = (
    "role_title",
    "role_entity_id",
    *ROLE_PLACE_SOURCES,
    "organisation_name",
)


def profile_columns(fields: Mapping[str, str]) -> list[Column]:
    """Alias profile fields to their report column names, replacing null with ''."""
    return [
        F.expr(f"coalesce(`{field}`, '') AS `{name}`") for name, field in fields.items()
    ]


def with_profile(
    df: DataFrame, profiles: DataFrame, user: str, how: str = "inner", **fields: str
) -> DataFrame:
    """Add `has_profile` and profile fields given as `column='field'`. `user` is the join key."""
    profile_lookup = profiles.select(
        F.col("user_id").alias(user),
        F.lit(True).alias("has_profile"),
        *profile_columns(fields),
    )
    return df.join(profile_lookup, user, how)


def role_assignments(user_roles: DataFrame, role_names: DataFrame) -> DataFrame:
    """Return one row per search hit, role and entity. A role without entities keeps one row."""
    assignments = user_roles.selectExpr("user_id", "explode(roles) AS role").selectExpr(
        "user_id",
        "role.role_id",
        "role.code AS role_code",
        "explode_outer(role.entities) AS entity_id",
    )
    titles = role_names.selectExpr(
        "record_id AS role_id", "name AS role_title", "true AS role_known"
    )
    return assignments.join(titles, "role_id", "left")


def postings(user_roles: DataFrame, role_names: DataFrame) -> DataFrame:
    """Return distinct `user_id`, `role_title` and `entity_id` for known roles with an entity."""
    assignments = role_assignments(user_roles, role_names)
    valid_assignments = assignments.filter("role_known AND entity_id IS NOT NULL")
    return valid_assignments.select("user_id", "role_title", "entity_id").distinct()


def role_places(
    profiles: DataFrame,
    user_postings: DataFrame,
    entities: DataFrame,
    site: SiteSettings,
) -> DataFrame:
    """Return the `ROLE_COLUMNS` of each `user_id` and `app_name`, for users with a profile.

    Roles and places come from postings for the survey app, and from the profile alone for the
    integrated app.
    """
    profile_fields = {name: sources[0] for name, sources in ROLE_PLACE_SOURCES.items()}
    entity_fields = {name: sources[1] for name, sources in ROLE_PLACE_SOURCES.items()}
    entity_places = with_places(entities).select(
        "entity_id", *alias_columns(entity_fields)
    )
    survey_app_roles = (
        with_profile(user_postings, profiles, "user_id", organisation_name="org_name")
        .join(entity_places, "entity_id", "left")
        .withColumns(
            {"app_name": F.lit(site.survey_app), "role_entity_id": F.col("entity_id")}
        )
    )
    integrated_app_roles = profiles.select(
        "user_id",
        F.lit(site.integrated_app).alias("app_name"),
        *profile_columns(
            {"role_title": "user_sub_type", "organisation_name": "org_name"}
        ),
        *profile_columns(profile_fields),
    )
    return union_by_name(survey_app_roles, integrated_app_roles).select(
        "user_id", "app_name", *ROLE_COLUMNS
    )
