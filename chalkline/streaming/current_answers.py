"""Maintain a table of observation answers, upserted by submission as new messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.documents import is_finished
from chalkline.operators.answers import LEAF_KEY, leaf_fields, leaves
from chalkline.operators.joins import filter_newer_changes, filter_by_keys
from chalkline.operators.ordered import latest_per_key
from chalkline.operators.shape import union_by_name
from chalkline.settings import Settings
from chalkline.sinks.keyed_table import KeyedTable
from chalkline.sources.tables import OBSERVATION, Tables
from chalkline.streaming.announcements import fetch_referenced_submissions
from chalkline.streaming.runner import StreamJob
from chalkline.workspace import cached


class CurrentAnswers(StreamJob):
    """Stores the leaf answers of each finished submission as of its highest `message_id`.

    Each submission also gets a marker row with null position columns. This row replaces the old
    answers and records the message even when the submission has no answers left.
    """

    name = "current_answers"
    topics = (OBSERVATION,)
    COLUMNS = """
        submission_id string, answer_no int, instance_no int, member_no int, question_id string,
        value string, message_id bigint, sent_at timestamp"""

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self.table = KeyedTable(spark, f"{self.folder}/table", ["submission_id"])

    def handle(self, messages: DataFrame, tables: Tables, batch_id: int) -> None:
        version_columns = ("message_id", "sent_at")
        latest = latest_per_key(
            messages.select("submission_id", *version_columns),
            ["submission_id"],
            version_columns,
        )
        if self.table.exists():
            existing = filter_by_keys(
                self.table.read(), messages.select("submission_id")
            )
            latest = filter_newer_changes(
                latest, existing, "submission_id", "message_id"
            )
        referenced = fetch_referenced_submissions(
            messages, tables, self.topics, answers=leaf_fields("qid", "value")
        )
        finished = referenced.filter(is_finished()).select("submission_id", "answers")
        with cached(finished.join(latest, "submission_id")) as updates:
            answers = leaves(updates).select(
                *LEAF_KEY, "question_id", "value", *version_columns
            )
            self.table.upsert(
                union_by_name(
                    answers, updates.select("submission_id", *version_columns)
                )
            )

    def read(self) -> DataFrame:
        if not self.table.exists():
            return self.spark.createDataFrame([], self.COLUMNS)
        return self.table.read().filter(F.isnotnull("answer_no"))
