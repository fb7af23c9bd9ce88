"""Improvement project progress reports. Deleted projects and tasks are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName, arrays, files, times
from chalkline.functions.documents import is_completed, is_live, project_created_type
from chalkline.functions.text import (
    blank_if_null,
    folded,
    is_non_empty,
    is_true,
    try_parse,
)
from chalkline.operators.ordered import top_n_per_group, value_statistics
from chalkline.operators.shape import (
    filter_not_null,
    alias_columns,
    deduplicate_projects,
)
from chalkline.operators.users import with_profile
from chalkline.sources.tables import Tables

# Maps each report column to the project status it counts.
STATUS_COLUMNS = {
    "started": "started",
    "in_progress": "inProgress",
    "completed": "completed",
}


def project_task_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks, sub-tasks and files per project, without the flat report's duplicates."""
    status_fields = ("status", "is_deleted")
    fields = [
        "task_id",
        "attachments",
        *status_fields,
        *(f"children.{name}" for name in ("sub_task_id", *status_fields)),
    ]
    projects = _read_live_projects(Tables(spark, data_dir), tasks=fields)
    sub_tasks = arrays.flat_map(
        "counted", lambda task: _latest_live_items(task["children"], "sub_task_id")
    )
    projects_with_tasks = projects.withColumn(
        "counted", _latest_live_items("tasks", "task_id")
    ).withColumn("children", sub_tasks)
    summaries = deduplicate_projects(
        projects_with_tasks,
        "status",
        *alias_columns(
            tasks=arrays.length("counted"),
            tasks_completed=_count_completed("counted"),
            sub_tasks=arrays.length("children"),
            sub_tasks_completed=_count_completed("children"),
            evidence_files=arrays.length(
                F.array_distinct(
                    F.array_compact(files.get_task_attachment_paths("counted"))
                )
            ),
        ),
    )
    return summaries.withColumn("progress", F.try_divide("tasks_completed", "tasks"))


def project_status_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute project status counts and the completion rate per program and owner's district."""
    tables = Tables(spark, data_dir)
    projects = deduplicate_projects(
        _read_live_projects(tables, tasks=["attachments"]),
        "user_id",
        *alias_columns(
            program_id=blank_if_null("program_id"),
            status=blank_if_null("status"),
            from_library=F.isnotnull("project_template_id"),
            with_evidence=F.exists(
                files.get_task_attachment_paths("tasks"), F.isnotnull
            ),
        ),
    )
    status = F.col("status")
    status_aggs = {
        "projects": F.count("*"),
        **{name: F.count_if(status == value) for name, value in STATUS_COLUMNS.items()},
        "other_status": F.count_if(~status.isin(*STATUS_COLUMNS.values())),
    }
    flag_aggs = {name: F.count_if(name) for name in ("from_library", "with_evidence")}
    per_owner = projects.groupBy("program_id", "user_id").agg(
        *alias_columns(status_aggs | flag_aggs)
    )
    per_district = _with_district(per_owner, tables).groupBy(
        "program_id", "state", "district"
    )
    totals = per_district.agg(
        *alias_columns(
            {name: F.sum(name) for name in status_aggs}, owners=F.count("*")
        ),
        *alias_columns({name: F.sum(name) for name in flag_aggs}),
    )
    return totals.withColumn("completion_rate", F.col("completed") / F.col("projects"))


def top_improvement_areas(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top `limit` improvement areas in each district by project count."""
    tables = Tables(spark, data_dir)
    areas = F.array_distinct(F.transform("categories.name", folded))
    projects = deduplicate_projects(
        _read_live_projects(tables), "user_id", "status", areas.alias("areas")
    )
    project_areas = projects.withColumn("area", F.explode("areas")).filter(
        is_non_empty("area")
    )
    count_aggs = {"projects": F.count("*"), "completed": F.count_if(is_completed())}
    per_owner = _with_district(
        project_areas.groupBy("user_id", "area").agg(*alias_columns(count_aggs)), tables
    )
    district_keys = ["state", "district"]
    sum_aggs = alias_columns({name: F.sum(name) for name in count_aggs})
    area_counts = per_owner.groupBy(*district_keys, "area").agg(*sum_aggs)
    ranked = top_n_per_group(
        area_counts, district_keys, [F.desc("projects"), "area"], limit, "area_rank"
    )
    return ranked.select(*district_keys, "area_rank", "area", "projects", "completed")


def overdue_project_tasks(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 1)
) -> DataFrame:
    """Return open tasks that were due before `as_of` and belong to open projects.

    Only end dates starting with yyyy-MM-dd are parsed; day and month are ambiguous otherwise.
    """
    fields = ["task_id", "name", "assignee", "status", "end_date", "is_deleted"]
    projects = _read_live_projects(Tables(spark, data_dir), tasks=fields).filter(
        ~is_completed()
    )
    tasks = projects.select(
        "project_id", "user_id", F.inline(_latest_live_items("tasks", "task_id"))
    )
    due_date = try_parse(
        F.regexp_extract("end_date", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), "date"
    )
    as_of_date = F.lit(as_of.isoformat()).cast("date")
    overdue = tasks.filter(~is_completed() & (due_date < as_of_date)).select(
        "project_id",
        "task_id",
        "user_id",
        F.col("name").alias("task_name"),
        "assignee",
        *alias_columns(
            due_date=due_date, days_overdue=F.datediff(as_of_date, due_date)
        ),
    )
    return overdue.distinct()


def project_completion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 days to completion per program and creation type."""
    completed = _read_live_projects(Tables(spark, data_dir)).filter(is_completed())
    group_keys = {
        "program_id": blank_if_null("program_id"),
        "project_created_type": project_created_type(),
    }
    days = times.micros_between("created_at", "updated_at") / times.DAY
    durations = deduplicate_projects(
        completed.filter("updated_at >= created_at"),
        *alias_columns(group_keys, value=days),
    )
    counts = durations.groupBy(*group_keys, "value").count()
    statistics = value_statistics(
        counts, list(group_keys), {"median_days": 0.5, "p90_days": 0.9}
    )
    return statistics.selectExpr(
        *group_keys,
        "values AS projects",
        "mean AS mean_days",
        "median_days",
        "p90_days",
    )


def suggested_project_uptake(
    spark: SparkSession, data_dir: str, within_days: int = 90
) -> DataFrame:
    """Count the users who started each library project within `within_days` of a suggestion.

    Timestamps are bucketed into periods of `within_days`. A project matches if it was created at
    or after the first suggestion in its period, or within `within_days` of the last one in the
    previous period. Each project thus joins to one aggregate row, even with repeated suggestions.
    """
    tables = Tables(spark, data_dir)
    window_micros = within_days * times.DAY
    join_keys = ["user_id", "project_template_id"]

    observations = tables.observations(
        criteria=["improvement_projects.project_template_id"]
    )
    template_ids = arrays.flatten_null_safe("criteria.improvement_projects")[
        "project_template_id"
    ]
    suggestions = filter_not_null(observations, "created_by", "completed_date").select(
        *alias_columns(user_id="created_by", at=F.unix_micros("completed_date")),
        F.explode(F.array_distinct(F.array_compact(template_ids))).alias(
            "project_template_id"
        ),
    )
    event_time = F.col("at")
    null_time = F.lit(None).cast("long")
    period = event_time - F.pmod(event_time, F.lit(window_micros))
    window_bounds = F.array(
        F.struct(*alias_columns(period=period, opens=event_time, closes=null_time)),
        F.struct(
            *alias_columns(
                period=period + window_micros,
                opens=null_time,
                closes=event_time + window_micros,
            )
        ),
    )
    windows = (
        suggestions.select(*join_keys, F.inline(window_bounds))
        .groupBy(*join_keys, "period")
        .agg(*alias_columns(opens=F.min("opens"), closes=F.max("closes")))
    )

    projects = _read_live_projects(tables).withColumn("at", F.unix_micros("created_at"))
    project_starts = projects.groupBy(
        *join_keys, period.alias("period"), is_completed().alias("completed")
    ).agg(*alias_columns(earliest=F.min(event_time), latest=F.max(event_time)))
    in_window = F.expr("latest >= opens OR earliest <= closes")
    per_user = (
        windows.join(project_starts, [*join_keys, "period"], "left")
        .groupBy(join_keys)
        .agg(
            *alias_columns(
                started=F.bool_or(in_window),
                completed=F.bool_or(in_window & F.col("completed")),
            )
        )
    )
    return per_user.groupBy("project_template_id").agg(
        *alias_columns(
            users_advised=F.count("*"),
            users_started=F.count_if("started"),
            users_completed=F.count_if("completed"),
            uptake_rate=F.count_if("started") / F.count("*"),
        )
    )


def _read_live_projects(tables: Tables, **nested_fields: list[str]) -> DataFrame:
    return tables.read("projects", **nested_fields).filter(is_live())


def _with_district(projects: DataFrame, tables: Tables) -> DataFrame:
    profiles = tables.read("user_profiles")
    return with_profile(
        projects, profiles, "user_id", state="state", district="district"
    )


def _latest_live_items(items: ColumnOrName, key: str) -> Column:
    """Return the latest version of each task or sub-task, unless that version is deleted."""
    return F.filter(
        arrays.deduplicate_by_key(items, key), lambda item: ~is_true(item["is_deleted"])
    )


def _count_completed(items: str) -> Column:
    return arrays.length(F.filter(items, lambda item: is_completed(item["status"])))
