"""Enriches survey messages with the submission creator's organisation at processing time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.joins import filter_by_keys
from chalkline.operators.users import with_profile
from chalkline.settings import Settings
from chalkline.sinks.batch_folder import BatchFolder
from chalkline.sources.tables import SURVEY, Tables
from chalkline.streaming.announcements import fetch_referenced_submissions
from chalkline.streaming.runner import StreamJob
from chalkline.workspace import cached


class SurveyOrganisations(StreamJob):
    """Joins survey messages to user profiles, reloaded per batch so updates need no restart.

    Pass `read_profiles` to load profiles from a source other than the data directory.
    """

    name = "survey_organisations"
    topics = (SURVEY,)
    COLUMNS = "message_id bigint, submission_id string, created_by string, organisation_name string"

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        read_profiles: Callable[[], DataFrame] | None = None,
    ):
        super().__init__(spark, settings)
        self._read_profiles = read_profiles
        self._sink = BatchFolder(spark, f"{self.folder}/records")

    def handle(self, messages: DataFrame, tables: Tables, batch_id: int) -> None:
        profiles = (
            self._read_profiles()
            if self._read_profiles
            else tables.read("user_profiles")
        )
        submissions = fetch_referenced_submissions(
            messages, tables, self.topics
        ).select("submission_id", "created_by")
        with cached(
            messages.select("message_id", "submission_id").join(
                submissions, "submission_id"
            )
        ) as joined:
            creators = filter_by_keys(
                profiles, joined.selectExpr("created_by AS user_id")
            )
            enriched = with_profile(
                joined, creators, "created_by", organisation_name="org_name"
            )
            self._sink.append(enriched.drop("has_profile"), batch_id)

    def read(self) -> DataFrame:
        return self._sink.read(self.COLUMNS).drop("batch")
