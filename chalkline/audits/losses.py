"""Audits of records excluded from the reports and the reasons for their exclusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.documents import app_name, is_finished
from chalkline.functions.json_values import get_string_field
from chalkline.operators.answers import leaf_fields, leaves
from chalkline.operators.shape import alias_columns, deduplicate_projects, union_by_name
from chalkline.operators.users import with_profile
from chalkline.plans.answer_checks import CHECKED_FIELDS, NO_PROFILE, rejected_answers
from chalkline.plans.lookups import Lookups
from chalkline.settings import SiteSettings
from chalkline.sinks.published import output_path, publish_table
from chalkline.sinks.topics import publish_replay_messages
from chalkline.sources.tables import OBSERVATION, SURVEY, TOPICS, Tables
from chalkline.workspace import materialize_to_table

# Maps each document type to its foreign key fields and the collections they reference.
FOREIGN_KEYS = {
    OBSERVATION: {
        "solution_id": "solutions",
        "program_id": "programs",
        "entity_id": "entities",
        "observation_id": "observations",
        "created_by": "user_profiles",
        "qid": "questions",
    },
    SURVEY: {
        "solution_id": "solutions",
        "survey_id": "surveys",
        "created_by": "user_profiles",
        "qid": "questions",
    },
    "project": {"program_id": "programs", "user_id": "user_profiles"},
}

_ID_COLUMNS = {
    "solutions": "solution_id",
    "programs": "program_id",
    "entities": "entity_id",
    "user_profiles": "user_id",
    "questions": "question_id",
}


def answer_reject_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rejected answers from finished observations with their rejection reasons."""
    return _publish_rejects(Tables(spark, data_dir), OBSERVATION, output_dir)


def survey_reject_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rejected survey answers with their rejection reasons."""
    return _publish_rejects(Tables(spark, data_dir), SURVEY, output_dir)


def status_exclusion_reasons(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Return observation submissions excluded by the daily status job, with the reason for each."""
    tables = Tables(spark, data_dir)
    solutions = tables.read("solutions").selectExpr(
        "solution_id", "solution_kind", "true AS has_solution"
    )
    programs = tables.read("programs").selectExpr("program_id", "true AS has_program")
    enriched = (
        tables.observations()
        .join(solutions, "solution_id", "left")
        .join(programs, "program_id", "left")
    )
    enriched = with_profile(
        enriched, tables.read("user_profiles"), "created_by", "left"
    )
    reason = (
        F.when(F.isnull("has_solution"), "unknown_solution")
        .when(~F.col("solution_kind").eqNullSafe(OBSERVATION), "other_solution_kind")
        .when(F.isnull("has_program"), "unknown_program")
        .when(F.isnull("has_profile"), NO_PROFILE)
        .when(~app_name(site).isin(site.survey_app, site.integrated_app), "other_app")
    )
    return enriched.select("submission_id", reason.alias("reason")).dropna()


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling references for each field in `FOREIGN_KEYS`.

    Ids are aggregated before the lookup so that hot keys do not skew the join.
    """
    tables = Tables(spark, data_dir)
    projects = deduplicate_projects(tables.read("projects"), *FOREIGN_KEYS["project"])
    references = [_extract_foreign_keys(projects, "project")]
    for topic in TOPICS:
        submissions = tables.submissions(topic, answers=leaf_fields("qid"))
        question_ids = leaves(submissions).selectExpr("question_id AS qid")
        references += [
            _extract_foreign_keys(submissions, topic),
            _extract_foreign_keys(question_ids, topic),
        ]
    reference_counts = (
        union_by_name(*references).groupBy("source", "field", "target", "id").count()
    )

    named_records = tables.read("named_records").filter(
        F.col("collection").isin("observations", "surveys")
    )
    known_ids = union_by_name(
        named_records.selectExpr("collection AS target", "record_id AS id"),
        *(
            tables.read(table).selectExpr(f"'{table}' AS target", f"{column} AS id")
            for table, column in _ID_COLUMNS.items()
        ),
    )
    joined = reference_counts.join(
        known_ids.withColumn("is_known", F.lit(True)), ["target", "id"], "left"
    )

    values_sql = ", ".join(
        f"('{source}', '{field}', 0L)"
        for source in FOREIGN_KEYS
        for field in FOREIGN_KEYS[source]
    )
    zero_counts = spark.sql(f"VALUES {values_sql} AS fields(source, field, count)")
    is_dangling = F.isnotnull("id") & F.isnull("is_known")
    return (
        union_by_name(joined, zero_counts)
        .groupBy("source", "field")
        .agg(
            *alias_columns(
                total=F.sum("count"),
                null_count=F.sum(F.when(F.isnull("id"), F.col("count")).otherwise(0)),
                dangling_count=F.sum(F.when(is_dangling, F.col("count")).otherwise(0)),
                distinct_dangling=F.count_if(is_dangling),
            )
        )
    )


def unannounced_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return finished submissions the streams missed because no message followed their completion.

    Also publishes `replay_messages`, the messages needed to reprocess them for each topic.
    """
    tables = Tables(spark, data_dir)
    join_keys = ["topic", "submission_id"]
    messages = tables.read("submission_messages").select(
        "message_id",
        "topic",
        "sent_at",
        get_string_field("body", "_id").alias("submission_id"),
    )
    # Only the latest message needs checking: if it precedes completion, so do all the others.
    message_stats = messages.groupBy(join_keys).agg(
        *alias_columns(
            last_sent_at=F.max("sent_at"), messages=F.count_distinct("message_id")
        )
    )
    finished = (
        tables.all_submissions()
        .filter(is_finished())
        .withColumnRenamed("source", "topic")
    )
    missed = materialize_to_table(
        finished.join(message_stats, join_keys, "left")
        .filter("last_sent_at IS NULL OR last_sent_at < completed_date")
        .selectExpr(
            *join_keys, "completed_date", "coalesce(messages, 0) AS earlier_messages"
        )
    )
    publish_replay_messages(missed, output_path(spark, output_dir, "replay_messages"))
    return missed


def _publish_rejects(tables: Tables, topic: str, output_dir: str | None) -> DataFrame:
    submissions = tables.submissions(topic, answers=CHECKED_FIELDS)
    rejected = rejected_answers(submissions, Lookups(tables, topic))
    return publish_table(rejected, output_dir, f"rejected_{topic}_answers")


def _extract_foreign_keys(df: DataFrame, source: str) -> DataFrame:
    """Unpivot the foreign key columns present in `df` into one row per value."""
    structs_sql = ", ".join(
        f"named_struct('field', '{field}', 'target', '{target}', 'id', {field})"
        for field, target in FOREIGN_KEYS[source].items()
        if field in df.columns
    )
    return df.selectExpr(f"'{source}' AS source", f"inline(array({structs_sql}))")
