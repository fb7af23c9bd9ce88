"""Performance reports and district comparisons for observed schools and other entities."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions import arrays, times
from chalkline.functions.documents import is_finished
from chalkline.functions.numbers import is_finite
from chalkline.functions.text import blank_if_null, is_non_empty
from chalkline.operators.joins import join_aggregate
from chalkline.operators.ordered import (
    RunningAggregate,
    latest_per_key,
    with_previous_value,
    with_running_aggregates,
)
from chalkline.operators.places import place_ids, filter_schools
from chalkline.operators.rubric import domain_scores
from chalkline.operators.scores import VISIT_ORDER, scored_observations
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.operators.users import with_profile
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table

_SUBJECT_KEY = ["entity_id", "solution_id"]


def criteria_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities at each criterion level per district, based on their latest visit."""
    tables = Tables(spark, data_dir)
    observations = tables.observations(criteria=["criteria_id", "score"])
    visits = filter_not_null(observations, *_SUBJECT_KEY, "completed_date").select(
        *_SUBJECT_KEY, *VISIT_ORDER, "criteria"
    )
    latest_visits = latest_per_key(visits, _SUBJECT_KEY, VISIT_ORDER).join(
        _districts(tables.entity_links()), "entity_id"
    )
    criteria_scores = latest_visits.select(
        "*", F.inline(arrays.deduplicate_by_key("criteria", "criteria_id"))
    )
    group_keys = ["solution_id", "criteria_id", "district_id"]
    level_counts = criteria_scores.groupBy(
        *group_keys, blank_if_null("score").alias("level")
    ).agg(F.count("*").alias("entities"))
    total_entities = F.sum("entities").over(Window.partitionBy(group_keys))
    return level_counts.withColumn("share", F.col("entities") / total_entities)


def criteria_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count level transitions between consecutive ratings of the same entity and criterion."""
    observations = Tables(spark, data_dir).observations(
        criteria=["criteria_id", "score"]
    )
    criteria_scores = filter_not_null(
        observations, *_SUBJECT_KEY, "completed_date"
    ).select(
        *_SUBJECT_KEY,
        *VISIT_ORDER,
        F.inline(arrays.deduplicate_by_key("criteria", "criteria_id")),
    )
    partition_keys = [*_SUBJECT_KEY, "criteria_id"]
    ratings = criteria_scores.filter(is_non_empty("score")).select(
        *partition_keys, F.struct(*VISIT_ORDER, "score").alias("rating")
    )
    transitions = filter_not_null(
        with_previous_value(ratings, partition_keys, "rating"), "rating_before"
    )
    levels = alias_columns(from_level="rating_before.score", to_level="rating.score")
    days = _days_between("rating_before.completed_date", "rating.completed_date")
    return transitions.groupBy("solution_id", "criteria_id", *levels).agg(
        *alias_columns(transitions=F.count("*"), mean_days=F.avg(days))
    )


def district_domain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly mean scores and quarter-over-quarter change per district and domain."""
    tables = Tables(spark, data_dir)
    finished = tables.observations(themes=["external_id", "score_achieved"]).filter(
        is_finished()
    )
    scores = domain_scores(
        finished.join(_districts(tables.entity_links()), "entity_id")
    )
    group_keys = ["district_id", "domain_external_id"]
    quarter = times.utc_quarter("completed_date").alias("quarter")
    means = (
        scores.filter(is_finite("score"))
        .groupBy(*group_keys, quarter)
        .agg(*alias_columns(scores=F.count("*"), mean_score=F.avg("score")))
    )
    window = Window.partitionBy(group_keys).orderBy("quarter")
    is_consecutive = F.lag("quarter").over(window) == F.add_months("quarter", -3)
    change = F.col("mean_score") - F.lag("mean_score").over(window)
    return means.withColumn("change", F.when(is_consecutive, change))


def entity_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first and latest scores of entities observed repeatedly with the same solution."""
    visits = scored_observations(Tables(spark, data_dir).observations(), *_SUBJECT_KEY)
    visits = visits.select(
        *_SUBJECT_KEY, F.struct(*VISIT_ORDER, "score").alias("visit")
    )
    with_previous_visit = with_previous_value(visits, _SUBJECT_KEY, "visit")
    summaries = with_previous_visit.groupBy(_SUBJECT_KEY).agg(
        *alias_columns(
            submissions=F.count("*"),
            first=F.min("visit"),
            latest=F.max("visit"),
            rises=F.count_if(F.col("visit.score") > F.col("visit_before.score")),
        )
    )
    days = _days_between("first.completed_date", "latest.completed_date")
    return summaries.filter("submissions > 1").select(
        *_SUBJECT_KEY,
        "submissions",
        *alias_columns(
            first_submission_id="first.submission_id",
            first_score="first.score",
            latest_submission_id="latest.submission_id",
            latest_score="latest.score",
            change=F.col("latest.score") - F.col("first.score"),
            days_between=days,
        ),
        "rises",
    )


def school_rank_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools within each district by their latest score per solution; ties share a rank."""
    tables = Tables(spark, data_dir)
    latest_visits = latest_per_key(
        scored_observations(tables.observations(), *_SUBJECT_KEY),
        _SUBJECT_KEY,
        VISIT_ORDER,
    )
    school_scores = latest_visits.join(
        _districts(filter_schools(tables.entity_links())), "entity_id"
    )
    group_keys = ["solution_id", "district_id"]
    per_score = school_scores.groupBy(*group_keys, "score").agg(
        *alias_columns(tied=F.count("*"), points=F.sum("score"))
    )
    ranked = with_running_aggregates(
        per_score,
        group_keys,
        [F.desc("score")],
        RunningAggregate(F.sum, "tied"),
        RunningAggregate(F.sum, "points"),
    )
    return school_scores.join(ranked, [*group_keys, "score"]).selectExpr(
        "solution_id",
        "entity_id",
        "district_id",
        "score",
        "coalesce(tied_before, 0) + 1 AS district_rank",
        "tied_total AS peers",
        "points_total / tied_total AS district_mean",
    )


def school_report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's domain scores from its latest visit with the district means."""
    tables = Tables(spark, data_dir)
    observations = tables.observations(themes=["external_id", "score_achieved"])
    visits = filter_not_null(observations, *_SUBJECT_KEY, "completed_date").select(
        *_SUBJECT_KEY, *VISIT_ORDER, "themes"
    )
    latest_visits = latest_per_key(visits, _SUBJECT_KEY, VISIT_ORDER).drop(
        "completed_date"
    )
    with_district = latest_visits.join(
        _districts(filter_schools(tables.entity_links())), "entity_id"
    )
    scores = materialize_to_table(
        domain_scores(with_district).filter(is_finite("score"))
    )
    group_keys = ["solution_id", "district_id", "domain_external_id"]
    means = scores.groupBy(group_keys).agg(
        *alias_columns(peers=F.count("*"), district_mean=F.avg("score"))
    )
    return join_aggregate(scores, means, group_keys).withColumn(
        "gap", F.expr("score - district_mean")
    )


def school_observation_coverage(
    spark: SparkSession,
    data_dir: str,
    recent_since: date = date(2024, 10, 1),
    as_of: date = date(2025, 1, 1),
) -> DataFrame:
    """Count schools per block by their latest observation before `as_of`: none, lapsed or recent."""
    tables = Tables(spark, data_dir)
    visits = tables.observations().filter(
        F.col("completed_date") < times.start_of_day(as_of)
    )
    per_school = visits.groupBy("entity_id").agg(
        *alias_columns(visits=F.count("*"), latest=F.max("completed_date"))
    )
    school_blocks = place_ids(filter_schools(tables.entity_links()), "block").fillna(
        {"block_id": ""}
    )
    is_recent = F.col("latest") >= times.start_of_day(recent_since)
    return (
        school_blocks.join(per_school, "entity_id", "left")
        .groupBy("block_id")
        .agg(
            *alias_columns(
                schools=F.count("*"),
                never_observed=F.count_if(F.isnull("latest")),
                lapsed=F.count_if(~is_recent),
                recent=F.count_if(is_recent),
                visits=F.coalesce(F.sum("visits"), F.lit(0)),
                coverage=F.count("latest") / F.count("*"),
            )
        )
    )


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per solution and observer's state.

    These are benchmarks for school reports. The relative rank error is at most 0.1%.
    """
    tables = Tables(spark, data_dir)
    visits = scored_observations(tables.observations(), "solution_id", "created_by")
    with_state = with_profile(
        visits, tables.read("user_profiles"), "created_by", state="state"
    )
    percentiles = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy=1000)
    summaries = with_state.groupBy("solution_id", "state").agg(
        *alias_columns(submissions=F.count("*"), at=percentiles)
    )
    return summaries.selectExpr(
        "solution_id",
        "state",
        "submissions",
        "at[0] AS p10",
        "at[1] AS p50",
        "at[2] AS p90",
    )


def _districts(entities: DataFrame) -> DataFrame:
    return filter_not_null(place_ids(entities, "district"), "district_id")


def _days_between(start: str, end: str) -> Column:
    return F.datediff(times.utc_day(end), times.utc_day(start))
