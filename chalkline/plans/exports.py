"""Export jobs for downstream systems. Each job returns the data it published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, files, json_values
from chalkline.functions.text import is_non_empty, is_true
from chalkline.operators.activities import activities
from chalkline.operators.answers import LEAF_KEY, leaf_fields, leaves
from chalkline.operators.shape import alias_columns, deduplicate_projects, union_by_name
from chalkline.operators.users import with_profile
from chalkline.plans.message_format import MessageFormat
from chalkline.settings import SiteSettings
from chalkline.sinks.published import Export, output_path, publish_table
from chalkline.sources.tables import SURVEY, Tables

FEED_COLUMNS = (
    "activity_type",
    "activity_id",
    "user_id",
    "program_id",
    "created_at",
    "finished_at",
    "status",
    "solution_id",
    "entity_id",
    "project_template_id",
    "state_name",
    "district_name",
)


def activity_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per observation, survey and project, with the user's state and district."""
    tables = Tables(spark, data_dir)
    feed = with_profile(
        activities(tables.all_submissions(), tables.read("projects")),
        tables.read("user_profiles"),
        "user_id",
        "left",
        state_name="state",
        district_name="district",
    )
    return publish_table(feed.select(*FEED_COLUMNS), output_dir, "activity_feed")


def evidence_file_manifest(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = SiteSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a manifest of all referenced evidence files, for bulk download or a storage audit."""
    tables = Tables(spark, data_dir)
    submissions = tables.all_submissions(answers=leaf_fields("file_name.source_path"))
    projects = tables.read("projects", tasks=["attachments"])
    documents = union_by_name(
        submissions.select(
            "created_at", files.get_attachment_paths("answers").alias("paths")
        ),
        deduplicate_projects(
            projects,
            "created_at",
            files.get_task_attachment_paths("tasks").alias("paths"),
        ),
    )
    # In a sorted array, a path's first occurrence differs from the previous element. Flagging it
    # counts distinct documents per path without shuffling the document ID.
    file_refs = documents.withColumn("paths", F.sort_array("paths")).select(
        "created_at", F.inline(F.transform("paths", _file_reference))
    )
    manifest_df = (
        file_refs.filter(is_non_empty("source_path"))
        .groupBy("source_path")
        .agg(
            *alias_columns(
                url=files.build_url(site.evidence_base_url, "source_path"),
                extension=files.get_extension("source_path"),
                reference_count=F.count("*"),
                document_count=F.count_if("is_first"),
                first_seen=F.min("created_at"),
            )
        )
    )
    return publish_table(manifest_df, output_dir, "evidence_file_manifest")


def answer_message_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize each survey answer as a short UTF-8 JSON message, preserving the value's JSON type.

    The messages are published as text. Each line contains a key (the answer's position) and the
    message, separated by a tab, which is the format a console producer sends to a topic.
    """
    fields = leaf_fields("qid", "value", "remarks", "payload.labels")
    answers = leaves(Tables(spark, data_dir).surveys(answers=fields))
    label = F.when(
        arrays.length("payload.labels") > 0, arrays.first("payload.labels")
    ).otherwise("")
    records = answers.select(
        *LEAF_KEY,
        "question_id",
        "program_id",
        "remarks",
        *alias_columns(
            is_a_private_program=is_true("is_a_private_program"),
            answer_json="value",
            response_label=label,
            number_label_json=F.when(
                F.col("response_type") == "number", json_values.encode_string(label)
            ),
        ),
    )
    payload_columns = [
        name for name in records.columns if name not in ("answer_no", "member_no")
    ]
    key = F.struct(*LEAF_KEY)
    line = F.concat_ws(
        "\t", F.to_json(key), MessageFormat(SURVEY).message(payload_columns)
    )
    export = Export(spark, output_path(spark, output_dir, "answer_message_encoding"))
    export.replace(records.select(line.alias("value")), "text")

    published_df = export.read().select(F.split("value", "\t", 2).alias("parts"))
    parsed_key = F.from_json(F.get("parts", 0), records.select(*LEAF_KEY).schema)
    return published_df.select(
        *alias_columns(key=parsed_key, message=F.get("parts", 1))
    ).select("key.*", "message")


def _file_reference(path: Column, index: Column) -> Column:
    is_first = ~path.eqNullSafe(F.get("paths", index - 1))
    return F.struct(*alias_columns(source_path=path, is_first=is_first))
