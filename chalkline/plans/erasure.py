"""Apply user erasure requests to the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions import files
from chalkline.functions.text import is_non_empty
from chalkline.operators.answers import leaf_fields
from chalkline.operators.shape import alias_columns, union_by_name
from chalkline.sinks.published import Export
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table

# Maps each table containing personal data to its user ID column.
USER_COLUMNS = {
    "observation_submissions": "created_by",
    "survey_submissions": "created_by",
    "projects": "user_id",
    "user_profiles": "user_id",
    "user_roles": "user_id",
}


def erase_users(tables: Tables, requests: DataFrame, output_dir: str) -> Export:
    """Rewrite the tables, deleting all rows for the requested `user_id`s.

    Returns a manifest of `source_path`s referenced only by erased rows, accumulated across runs.
    It is published before any table is modified, so a failed run is safe to retry. Tables with no
    matching rows aren't rewritten. Superseded loads still contain the erased rows until
    housekeeping removes them.
    """
    erased_users = materialize_to_table(
        requests.selectExpr("user_id AS erased_user").distinct()
    )
    manifest = Export(tables.spark, f"{output_dir}/erasure/files_to_delete")
    manifest.replace(_find_orphaned_files(tables, erased_users, manifest))
    for table, user_column in USER_COLUMNS.items():
        df = tables.read(table)
        is_erased = F.col(user_column) == F.col("erased_user")
        if not df.join(erased_users, is_erased, "left_semi").isEmpty():
            tables.imported(table).replace(
                df.join(erased_users, is_erased, "left_anti")
            )
    return manifest


def _find_orphaned_files(
    tables: Tables, erased_users: DataFrame, manifest: Export
) -> DataFrame:
    submissions = tables.all_submissions(answers=leaf_fields("file_name.source_path"))
    projects = tables.read("projects", tasks=["attachments"])
    documents = union_by_name(
        submissions.select(
            alias_columns(
                user="created_by", paths=files.get_attachment_paths("answers")
            )
        ),
        projects.select(
            alias_columns(
                user="user_id", paths=files.get_task_attachment_paths("tasks")
            )
        ),
    )
    joined_df = documents.join(
        erased_users, F.col("user") == F.col("erased_user"), "left"
    )
    file_refs = joined_df.selectExpr(
        "explode(paths) AS source_path", "erased_user IS NULL AS stays"
    )
    if manifest.exists():
        file_refs = file_refs.union(manifest.read().withColumn("stays", F.lit(False)))
    refs_by_path = file_refs.filter(is_non_empty("source_path")).groupBy("source_path")
    return (
        refs_by_path.agg(F.bool_or("stays").alias("needed"))
        .filter("NOT needed")
        .drop("needed")
    )
