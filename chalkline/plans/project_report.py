"""Daily project report: flattened improvement projects enriched with the owner's location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.functions.documents import is_completed, project_created_type
from chalkline.functions.files import build_url
from chalkline.functions.text import flag_to_string, null_if_blank
from chalkline.functions.times import format_iso_seconds
from chalkline.operators.shape import conform_to_schema, alias_columns
from chalkline.operators.users import PROFILE_PLACES, with_profile
from chalkline.plans.daily_job import DailyJob
from chalkline.settings import SiteSettings
from chalkline.sources.tables import Tables
from chalkline.workspace import one_off_settings, compute_task_count

COLUMNS = """
    project_id string, project_created_type string, project_title string,
    project_title_editable string, program_id string, program_external_id string,
    program_name string, project_duration string, project_last_sync timestamp,
    project_updated_date string, project_deleted_flag string, area_of_improvement string,
    status_of_project string, created_by string, project_description string, project_goal string,
    parent_channel string, project_created_date timestamp, task_id string, tasks string,
    task_assigned_to string, task_start_date string, task_end_date string, tasks_date timestamp,
    tasks_status string, task_evidence string, task_evidence_status boolean, sub_task_id string,
    sub_task string, sub_task_status string, sub_task_date timestamp, sub_task_start_date string,
    sub_task_end_date string, private_program string, task_deleted_flag string,
    sub_task_deleted_flag string, project_terms_and_condition string, task_remarks string,
    project_completed_date timestamp, school_name string, school_id string,
    school_external_id string, district_name string, block_name string, cluster_name string,
    state_name string, channel string, designation string, organisation_name string"""

MIN_FLAT_BYTES_PER_TASK = 4 * 1024 * 1024
MAX_FLAT_BYTES_PER_TASK = 64 * 1024 * 1024

# Estimated in-memory size of a flattened row, excluding the project description.
_FLAT_ROW_BYTES = 1024

_ORDER = ["updated_at", "project_id"]
_OWNER_FIELDS = {
    **PROFILE_PLACES,
    "channel": "root_org_id",
    "organisation_name": "org_name",
}


def project_rows(
    projects: DataFrame, profiles: DataFrame, site: SiteSettings
) -> DataFrame:
    """Flatten projects into distinct rows per project, category, task, attachment and sub-task.

    Only projects whose owner has a profile are included. An empty array yields null columns rather
    than dropping the project. Projects are range-partitioned by update time before being exploded,
    so the much larger flattened rows can be deduplicated and written by day without another
    shuffle. The partition count is therefore based on the flattened size.
    """
    with_owner = with_profile(
        projects, profiles, "user_id", job="user_sub_type", **_OWNER_FIELDS
    )
    # Pack project-level columns into a struct so they are copied as a unit, not field by field.
    packed = with_owner.select(
        *_ORDER,
        F.struct(*_project_columns(site)).alias("project"),
        F.array_distinct("categories.name").alias("areas"),
        "tasks",
    )
    exploded = (
        packed.repartitionByRange(_partition_count(projects), *_ORDER)
        .dropDuplicates(_ORDER)
        .withColumn("task", F.explode_outer("tasks"))
        .withColumn(
            "path", F.explode_outer(F.array_distinct("task.attachments.source_path"))
        )
        .withColumn("child", F.explode_outer("task.children"))
    )
    deduplicated = exploded.select(
        *_ORDER, "project", "areas", *_task_columns(site)
    ).distinct()
    area = F.explode_outer("areas").alias("area_of_improvement")
    return deduplicated.select("*", "project.*", area).drop(
        "updated_at", "project", "areas"
    )


def _partition_count(projects: DataFrame) -> int:
    def row_count(items: Column | str) -> Column:
        return F.greatest(arrays.length(items), F.lit(1))

    rows_per_task = F.zip_with(
        "tasks.attachments", "tasks.children", lambda a, b: row_count(a) * row_count(b)
    )
    rows_per_area = F.greatest(
        arrays.total(rows_per_task, lambda count: count), F.lit(1)
    )
    row_bytes = F.nvl(F.octet_length("description"), F.lit(0)) + _FLAT_ROW_BYTES
    (flat_bytes,) = projects.agg(
        F.sum(row_count("categories") * rows_per_area * row_bytes)
    ).first()
    return compute_task_count(
        projects.sparkSession,
        flat_bytes or 0,
        MIN_FLAT_BYTES_PER_TASK,
        MAX_FLAT_BYTES_PER_TASK,
    )


def _project_columns(site: SiteSettings) -> list[Column | str]:
    return [
        "program_id",
        "program_external_id",
        *_OWNER_FIELDS,
        *alias_columns(
            project_created_type=project_created_type(),
            project_title=F.coalesce("solution_information.name", "title"),
            project_title_editable="title",
            project_description="description",
            project_goal="meta_information.goal",
            project_duration="meta_information.duration",
            status_of_project="status",
            program_name="program_information.name",
            project_created_date="created_at",
            project_updated_date=format_iso_seconds("updated_at"),
            project_completed_date=F.when(is_completed(), F.col("updated_at")),
            project_last_sync="synced_at",
            project_deleted_flag=flag_to_string("is_deleted"),
            private_program=flag_to_string("is_a_private_program"),
            project_terms_and_condition=flag_to_string("has_accepted_t_and_c"),
            created_by="user_id",
            designation=null_if_blank("job"),
            parent_channel=F.lit(site.parent_channel),
        ),
    ]


def _task_columns(site: SiteSettings) -> list[Column]:
    return alias_columns(
        task_id="task.task_id",
        tasks="task.name",
        task_assigned_to="task.assignee",
        task_start_date="task.start_date",
        task_end_date="task.end_date",
        tasks_date="task.synced_at",
        tasks_status="task.status",
        task_remarks="task.remarks",
        task_deleted_flag=flag_to_string("task.is_deleted"),
        task_evidence=build_url(site.evidence_base_url, "path"),
        task_evidence_status=F.isnotnull("path"),
        sub_task_id="child.sub_task_id",
        sub_task="child.name",
        sub_task_status="child.status",
        sub_task_date="child.synced_at",
        sub_task_start_date="child.start_date",
        sub_task_end_date="child.end_date",
        sub_task_deleted_flag=flag_to_string("child.is_deleted"),
    )


def _build_project_dataset(
    projects: DataFrame, tables: Tables, site: SiteSettings
) -> DataFrame:
    return conform_to_schema(
        project_rows(projects, tables.read("user_profiles"), site), COLUMNS
    )


PROJECT_JOB = DailyJob(
    dataset="projects",
    source="projects",
    build=_build_project_dataset,
    document="project_id",
    user="created_by",
    updated="project_updated_date",
    export_keys={
        "program_external_id": "program_externalId",
        "created_by": "createdBy",
        "school_external_id": "school_externalId",
    },
    in_day_order=True,
)


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily project job once and return the stored dataset."""
    return PROJECT_JOB.run(spark, one_off_settings(spark, data_dir))
