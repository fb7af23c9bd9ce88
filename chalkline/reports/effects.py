"""Score changes following the improvement projects suggested by a rubric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.functions.documents import is_completed, is_live
from chalkline.functions.numbers import is_finite
from chalkline.functions.text import is_non_empty
from chalkline.operators.ordered import (
    RunningAggregate,
    with_previous_value,
    with_running_aggregates,
)
from chalkline.operators.scores import VISIT_ORDER
from chalkline.operators.shape import filter_not_null, alias_columns, union_by_name
from chalkline.sources.tables import Tables

_HISTORY_KEY = ["entity_id", "solution_id", "criteria_id"]
_SUGGESTION_KEY = ["user_id", "project_template_id"]
_RATING_FIELDS = (
    "criteria_id",
    "score",
    "score_achieved",
    "improvement_projects.project_template_id",
)


def improvement_project_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare criterion scores before and after a suggested project, by template and uptake.

    A case pairs one suggestion from a rating with the entity's next rating on the same criterion.
    Uptake is 'completed', 'started' or 'none', based on the observer's projects between the visits.
    """
    tables = Tables(spark, data_dir)
    observations = tables.observations(criteria=_RATING_FIELDS)
    cases = _with_uptake(_score_changes(observations), tables.read("projects"))
    return cases.groupBy("project_template_id", "uptake").agg(
        *alias_columns(
            cases=F.count("*"),
            entities=F.count_distinct("entity_id"),
            improved=F.count_if(F.col("after") > F.col("before")),
            mean_before=F.avg("before"),
            mean_after=F.avg("after"),
        )
    )


def _score_changes(observations: DataFrame) -> DataFrame:
    visits = filter_not_null(observations, "entity_id", "solution_id", "completed_date")
    criteria = visits.select(
        "*", F.inline(arrays.deduplicate_by_key("criteria", "criteria_id"))
    )
    template_ids = F.array_distinct(
        F.array_compact("improvement_projects.project_template_id")
    )
    rating = F.struct(
        *VISIT_ORDER, "score_achieved", "created_by", template_ids.alias("suggested")
    )
    ratings = criteria.filter(is_non_empty("score")).select(
        *_HISTORY_KEY, rating.alias("rating")
    )
    changes = with_previous_value(ratings, _HISTORY_KEY, "rating").selectExpr(
        "entity_id",
        "rating_before.created_by AS user_id",
        "explode(rating_before.suggested) AS project_template_id",
        "rating_before.completed_date AS at",
        "rating.completed_date AS next_visit",
        "rating_before.score_achieved AS before",
        "rating.score_achieved AS after",
    )
    return changes.filter(is_finite("before") & is_finite("after"))


def _with_uptake(cases: DataFrame, projects: DataFrame) -> DataFrame:
    """Add `uptake` to each case, using running aggregates to avoid joining cases to projects.

    Scans rows newest first per user and template, tracking the earliest project start and finish.
    """
    is_done = is_completed() & F.isnotnull("updated_at")
    finished_at = F.when(is_done, F.greatest("created_at", "updated_at"))
    live_projects = filter_not_null(projects, *_SUGGESTION_KEY, "created_at").filter(
        is_live()
    )
    events = live_projects.select(
        *_SUGGESTION_KEY,
        *alias_columns(at="created_at", start="created_at", finish=finished_at)
    )
    newest_first = [F.desc("at"), F.desc_nulls_last("start")]
    running_mins = RunningAggregate(F.min, "start"), RunningAggregate(F.min, "finish")
    timeline = with_running_aggregates(
        union_by_name(cases, events), _SUGGESTION_KEY, newest_first, *running_mins
    )
    uptake = (
        F.when(F.col("finish_before") <= F.col("next_visit"), "completed")
        .when(F.col("start_before") <= F.col("next_visit"), "started")
        .otherwise("none")
    )
    return filter_not_null(timeline, "next_visit").withColumn("uptake", uptake)
