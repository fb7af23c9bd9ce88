"""Program participation reports: location rollups, progress and retention."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.documents import is_finished, is_live
from chalkline.functions.text import blank_if_null, null_if_blank
from chalkline.functions.times import start_of_day, utc_day, utc_month
from chalkline.operators.activities import PROJECT, activities
from chalkline.operators.joins import join_aggregate
from chalkline.operators.shape import (
    filter_not_null,
    alias_columns,
    deduplicate_projects,
    union_by_name,
)
from chalkline.operators.users import with_profile
from chalkline.sinks.published import publish_table
from chalkline.sources.tables import TOPICS, Tables

# 2^14 registers: a HyperLogLog (HLL) sketch of at most 16 KB, with a standard error below 1%.
SKETCH_BITS = 14

_PLACE_LEVELS = ("state", "district", "block")


def observation_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by solution and status at block, district, state and overall level.

    Locations come from the creator's profile.
    """
    tables = Tables(spark, data_dir)
    group_keys = ["solution_id", "status"]
    submissions = tables.observations().withColumns(
        {name: blank_if_null(name) for name in group_keys}
    )
    per_user = submissions.groupBy(*group_keys, "created_by").count()
    user_entities = submissions.select(
        *group_keys, "created_by", "entity_id"
    ).distinct()
    with_locations = _with_profile_places(
        union_by_name(per_user, user_entities), tables, "created_by"
    )
    # Each user has one location, so counting per-user rows gives distinct users at every level.
    return _rollup_by_place(
        with_locations,
        group_keys,
        submissions=F.sum("count"),
        users=F.count("count"),
        entities=F.count_distinct("entity_id"),
    )


def project_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live projects by program and status at block, district, state and overall level.

    Locations and schools come from the owner's profile.
    """
    tables = Tables(spark, data_dir)
    group_keys = ["program_id", "status"]
    key_columns = alias_columns({name: blank_if_null(name) for name in group_keys})
    projects = deduplicate_projects(
        tables.read("projects").filter(is_live()), "user_id", *key_columns
    )
    with_locations = _with_profile_places(
        projects.groupBy(*group_keys, "user_id").count(), tables, "user_id"
    )
    return _rollup_by_place(
        with_locations,
        group_keys,
        projects=F.sum("count"),
        users=F.count("*"),
        schools=F.count_distinct(null_if_blank("school")),
    )


def stalled_submissions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 1),
    idle_days: int = 30,
) -> DataFrame:
    """Return unfinished observations idle for over `idle_days`, whose creators need a reminder.

    A draft is excluded if its creator has since finished the same form for the same entity.
    """
    observations = filter_not_null(Tables(spark, data_dir).observations(), "created_by")
    join_keys = ["created_by", "solution_id", "entity_id"]
    is_idle = F.col("updated_at") < start_of_day(as_of - timedelta(days=idle_days))
    drafts = observations.filter(~is_finished() & is_idle)
    latest_completions = (
        observations.filter(is_finished())
        .groupBy(join_keys)
        .agg(F.max("completed_date").alias("done_at"))
    )
    open_drafts = join_aggregate(drafts, latest_completions, join_keys, "left").filter(
        "done_at IS NULL OR done_at < updated_at"
    )
    as_of_date = F.lit(as_of.isoformat()).cast("date")
    return open_drafts.select(
        "submission_id",
        F.col("created_by").alias("user_id"),
        "solution_id",
        "entity_id",
        "status",
        F.datediff(as_of_date, utc_day("updated_at")).alias("idle_days"),
    )


def program_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations, surveys, live projects and distinct users per program."""
    tables = Tables(spark, data_dir)
    counts = {
        f"{kind}_count": F.count_if(F.col("activity_type") == kind)
        for kind in (*TOPICS, PROJECT)
    }
    per_user = (
        _read_activities(tables)
        .filter("is_live")
        .groupBy("program_id", "user_id")
        .agg(*alias_columns(counts, last_activity=F.max("updated_at")))
    )
    totals = {
        **{name: F.sum(name) for name in counts},
        "user_count": F.count("user_id"),
        "users_in_all_kinds": F.count_if(
            F.isnotnull("user_id") & (F.least(*counts) > 0)
        ),
    }
    per_program = per_user.groupBy("program_id").agg(
        *alias_columns(totals, last_activity=F.max("last_activity"))
    )
    programs = tables.read("programs").selectExpr("program_id", "name AS program_name")
    return programs.join(per_program, "program_id", "left").fillna(0, list(totals))


def program_daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished observations per program and day, with running totals and entities reached.

    The windows run over one row per day, regardless of how many submissions a program has.
    """
    finished = filter_not_null(
        Tables(spark, data_dir).observations(), "program_id", "completed_date"
    )
    visits = finished.select(
        "program_id", "entity_id", utc_day("completed_date").alias("day")
    )
    group_keys = ["program_id", "day"]
    per_day = visits.groupBy(group_keys).agg(F.count("*").alias("finished"))
    first_visits = (
        filter_not_null(visits, "entity_id")
        .groupBy("program_id", "entity_id")
        .agg(F.min("day").alias("day"))
    )
    date_ranges = per_day.groupBy("program_id").agg(
        *alias_columns(first=F.min("day"), last=F.max("day"))
    )
    date_spine = date_ranges.selectExpr(
        "program_id", "explode(sequence(unix_date(first), unix_date(last)))"
    )
    combined = union_by_name(
        per_day,
        first_visits,
        date_spine.selectExpr("program_id", "date_from_unix_date(col) AS day"),
    )
    daily = combined.groupBy(group_keys).agg(
        *alias_columns(
            finished=F.coalesce(F.sum("finished"), F.lit(0)),
            reached=F.count("entity_id"),
        )
    )
    running_window = Window.partitionBy("program_id").orderBy("day")
    return daily.select(
        *group_keys,
        "finished",
        *alias_columns(
            finished_7_days=F.sum("finished").over(running_window.rowsBetween(-6, 0)),
            finished_to_date=F.sum("finished").over(running_window),
            entities_to_date=F.sum("reached").over(running_window),
        ),
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first active month."""
    activity_df = _read_activities_with_month(Tables(spark, data_dir))
    user_months = activity_df.groupBy("user_id").agg(
        F.collect_set("month").alias("months")
    )
    active = user_months.selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    months_later = (_month_number("month") - _month_number("cohort_month")).alias(
        "months_later"
    )
    counts = active.groupBy("cohort_month", months_later).agg(
        F.count("*").alias("active_users")
    )
    # Every user is active in their cohort month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_users") / cohort_size}
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities and approximate distinct users per program and month, with subtotals.

    Subtotal rows have null keys and merge the program-month sketches to avoid rescanning activities.
    """
    activity_df = _read_activities_with_month(Tables(spark, data_dir))
    monthly_sketches = activity_df.groupBy(
        blank_if_null("program_id").alias("program_id"), "month"
    ).agg(*alias_columns(activities=F.count("*"), sketch=_hll_sketch("user_id")))
    return monthly_sketches.cube("program_id", "month").agg(
        *alias_columns(activities=F.sum("activities"), users=_merged_estimate("sketch"))
    )


def rolling_entities_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count observations and approximate distinct entities over a rolling 30-day window.

    Publishes one small HLL sketch per solution and day, and computes the result from those alone.
    """
    sketches = daily_entity_sketches(Tables(spark, data_dir).observations())
    return rolling_entities(
        publish_table(sketches, output_dir, "daily_entity_sketches")
    )


def daily_entity_sketches(observations: DataFrame) -> DataFrame:
    finished = filter_not_null(
        observations, "solution_id", "entity_id", "completed_date"
    )
    return finished.groupBy("solution_id", utc_day("completed_date").alias("day")).agg(
        *alias_columns(submissions=F.count("*"), sketch=_hll_sketch("entity_id"))
    )


def rolling_entities(sketches: DataFrame, days: int = 30) -> DataFrame:
    window = (
        Window.partitionBy("solution_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    totals = {
        f"submissions_{days}_days": F.sum("submissions").over(window),
        f"entities_{days}_days": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(window)
        ),
    }
    return sketches.select("solution_id", "day", *alias_columns(totals))


def _with_profile_places(df: DataFrame, tables: Tables, user_col: str) -> DataFrame:
    fields = {name: name for name in (*_PLACE_LEVELS, "school")}
    return with_profile(df, tables.read("user_profiles"), user_col, **fields)


def _rollup_by_place(df: DataFrame, group_keys: list[str], **aggs: Column) -> DataFrame:
    """Aggregate by `group_keys` at each location `level`. Finer location columns are null."""
    grouping_sets = [
        [*group_keys, *_PLACE_LEVELS[:depth]] for depth in range(len(_PLACE_LEVELS) + 1)
    ]
    rolled_up = df.groupingSets(grouping_sets, *group_keys, *_PLACE_LEVELS).agg(
        *alias_columns(aggs)
    )
    level_candidates = (
        F.when(F.isnotnull(level), level) for level in reversed(_PLACE_LEVELS)
    )
    level = F.coalesce(*level_candidates, F.lit("all")).alias("level")
    return rolled_up.select(*group_keys, level, *_PLACE_LEVELS, *aggs)


def _read_activities(tables: Tables) -> DataFrame:
    return activities(tables.all_submissions(), tables.read("projects"))


def _read_activities_with_month(tables: Tables) -> DataFrame:
    valid_activities = filter_not_null(
        _read_activities(tables), "user_id", "created_at"
    )
    return valid_activities.withColumn("month", utc_month("created_at"))


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def _hll_sketch(id_col: str) -> Column:
    """Build an HLL sketch of ids, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(id_col), SKETCH_BITS)


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
