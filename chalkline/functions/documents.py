"""Shared business rules (finished, live, completed, etc.) as expressions on document columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName, as_column
from chalkline.functions.text import is_true
from chalkline.settings import SiteSettings

# Values stored by the source apps.
COMPLETED = "completed"
POINTS_SCORING = "pointsBasedScoring"

# Labels that dashboards filter on.
WITH_RUBRIC = "observation_with_rubric"
WITHOUT_RUBRIC = "observation_with_out_rubric"
FROM_LIBRARY = "project imported from library"
USER_CREATED = "user created project"


def is_finished() -> Column:
    """Check whether a submission has a completion time, regardless of its status."""
    return F.col("completed_date").isNotNull()


def is_live() -> Column:
    return ~is_true("is_deleted")


def is_completed(status: ColumnOrName = "status") -> Column:
    return as_column(status).eqNullSafe(COMPLETED)


def app_name(site: SiteSettings) -> Column:
    """Return the submitting app's name, defaulting to the survey app, which sometimes omits it."""
    return F.coalesce(F.lower("app_information.app_name"), F.lit(site.survey_app))


def solution_type() -> Column:
    has_rubric = F.col("is_rubric_driven") & F.col("criteria_level_report")
    return F.when(has_rubric, WITH_RUBRIC).otherwise(WITHOUT_RUBRIC)


def project_created_type() -> Column:
    return F.when(F.col("project_template_id").isNotNull(), FROM_LIBRARY).otherwise(
        USER_CREATED
    )


def methods_marked_not_applicable() -> Column:
    """Concatenate the names of methods marked not applicable, each followed by ';'.

    Returns null if the array or any of those names is null.
    """
    marked_methods = F.filter(
        "evidences_status", lambda method: method["not_applicable"]
    )
    return F.aggregate(
        marked_methods,
        F.lit(""),
        lambda acc, method: F.concat(acc, method["name"], F.lit(";")),
    )
