"""Streaming aggregations of submission content: survey vote counts and latest entity scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.documents import is_finished
from chalkline.functions.text import blank_if_null, is_non_empty
from chalkline.operators.answers import leaf_fields, map_leaves
from chalkline.operators.scores import VISIT_ORDER, scored_observations
from chalkline.operators.shape import alias_columns
from chalkline.sources.tables import OBSERVATION, SURVEY, Tables
from chalkline.streaming.announcements import fetch_referenced_submissions
from chalkline.streaming.live_table import StreamingAggregateJob

CHOICE_TYPES = ("radio", "multiselect")


class SurveyTally(StreamingAggregateJob):
    name = "survey_tally"
    topics = (SURVEY,)
    key = ("solution_id", "question_id", "label")
    fact_columns = """
        submission_id string, solution_id string,
        choices array<struct<question_id string, labels array<string>>>"""

    def facts(self, messages: DataFrame, tables: Tables) -> DataFrame:
        def extract_choice(leaf: Column, _position: Column) -> Column:
            labels = F.array_distinct(leaf["payload"]["labels"])
            is_valid_choice = leaf["response_type"].isin(*CHOICE_TYPES) & is_non_empty(
                leaf["qid"]
            )
            return F.when(
                is_valid_choice,
                F.struct(*alias_columns(question_id=leaf["qid"], labels=labels)),
            )

        fields = leaf_fields("qid", "payload.labels")
        finished = fetch_referenced_submissions(
            messages, tables, self.topics, answers=fields
        ).filter(is_finished())
        return finished.select(
            "submission_id",
            blank_if_null("solution_id").alias("solution_id"),
            F.array_compact(map_leaves(extract_choice)).alias("choices"),
        )

    def accumulate(self, facts: DataFrame) -> DataFrame:
        choices = facts.dropDuplicates(["submission_id"]).select(
            "solution_id", F.inline("choices")
        )
        votes = choices.withColumn("label", F.explode("labels")).filter(
            is_non_empty("label")
        )
        return votes.groupBy(*self.key).agg(F.count("*").alias("votes"))


class LatestScores(StreamingAggregateJob):
    """Tracks latest and best scores. Both use max, so duplicates and arrival order don't matter."""

    name = "latest_scores"
    topics = (OBSERVATION,)
    key = ("entity_id", "solution_id")
    fact_columns = """
        entity_id string, solution_id string, submission_id string, completed_date timestamp,
        score double"""

    def facts(self, messages: DataFrame, tables: Tables) -> DataFrame:
        return scored_observations(
            fetch_referenced_submissions(messages, tables, self.topics), *self.key
        )

    def accumulate(self, facts: DataFrame) -> DataFrame:
        aggregates = alias_columns(
            latest=F.max(F.struct(*VISIT_ORDER, "score")), best_score=F.max("score")
        )
        latest_columns = (
            "latest.submission_id",
            "latest.completed_date",
            "latest.score",
        )
        return (
            facts.groupBy(*self.key)
            .agg(*aggregates)
            .select(*self.key, *latest_columns, "best_score")
        )


def survey_live_tally_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes per survey question and label, counting each finished submission once."""
    return SurveyTally.drained(spark, data_dir).read()


def entity_latest_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and best score per entity and solution.

    Latest is by completion time, so a late-arriving message for an older visit can't replace it.
    """
    return LatestScores.drained(spark, data_dir).read()
