"""Validates messages on the raw topics and flags unusable ones in the ledger."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.settings import Settings
from chalkline.sources.tables import Tables
from chalkline.streaming.announcements import (
    MessageLedger,
    fetch_referenced_submissions,
    with_outcome,
)
from chalkline.streaming.runner import StreamJob


class MessageValidation(StreamJob):
    name = "message_validation"

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self.ledger = MessageLedger(spark, self.folder)

    def handle(self, messages: DataFrame, tables: Tables, batch_id: int) -> None:
        with self.ledger.in_parts(batch_id) as write_ledger:
            write_ledger(
                with_outcome(
                    messages,
                    fetch_referenced_submissions(messages, tables),
                    strict_ids=True,
                )
            )


def message_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message on the raw topics, and return the outcome for each.

    The outcome is 'unknown_topic', 'malformed', 'bad_id', 'unknown_submission' or 'ok'.
    """
    ledger = MessageValidation.drained(spark, data_dir).ledger
    return ledger.read().select("message_id", "topic", "outcome", "submission_id")
