"""Keep stored tables up to date between, or instead of, full daily loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.documents import is_live
from chalkline.functions.times import utc_day
from chalkline.operators.joins import filter_newer_changes, filter_by_keys
from chalkline.operators.shape import filter_not_null, deduplicate_projects
from chalkline.sinks.daily_table import DAY, DailyTable, Interval
from chalkline.sinks.keyed_table import KeyedTable
from chalkline.workspace import cached

_PROJECT_FIELDS = ("user_id", "status", "updated_at")


def reload_project_days(table: DailyTable, projects: DataFrame) -> Interval | None:
    """Overwrite the table with each project's status and last update date.

    Returns the previously stored date range, if any. Projects with a null `updated_at` have no
    date and are excluded.
    """
    valid_df = filter_not_null(projects, "updated_at")
    return table.reload(
        deduplicate_projects(valid_df, "status", utc_day("updated_at").alias(DAY))
    )


def load_status_days(
    table: DailyTable, submissions: DataFrame, date_range: Interval | None = None
) -> None:
    """Load each submission's status and last update date into the table.

    If `date_range` is given, overwrite only that range, using the submissions that fall within it.
    """
    valid_df = filter_not_null(submissions, "updated_at")
    table.load(
        valid_df.select("submission_id", "status", utc_day("updated_at").alias(DAY)),
        date_range,
    )


class CurrentProjects:
    """The owner and status of every non-deleted project, maintained by incremental merges.

    `last_action` records whether a row was 'kept' from the full load, 'updated' or 'inserted'.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["project_id"])

    def load(self, projects: DataFrame) -> None:
        """Overwrite the table with a full snapshot of projects."""
        action = F.lit("kept").alias("last_action")
        self.table.replace(deduplicate_projects(projects, *_PROJECT_FIELDS, action))

    def merge(self, changed_projects: DataFrame) -> None:
        """Upsert projects that are new or newer than their stored version, and remove deleted ones.

        The merge is idempotent: only actual changes are written, so repeating it writes nothing.
        """
        live_flag = is_live().alias("is_live")
        with cached(
            deduplicate_projects(changed_projects, *_PROJECT_FIELDS, live_flag)
        ) as changes:
            existing_df = filter_by_keys(
                self.table.read(), changes.select("project_id")
            )
            upserts = filter_newer_changes(
                changes.filter("is_live"), existing_df, "project_id", "updated_at"
            )
            action = F.when(F.col("was_stored"), "updated").otherwise("inserted")
            self.table.upsert(
                upserts.select(
                    "project_id", *_PROJECT_FIELDS, action.alias("last_action")
                ),
                deleted_keys=changes.filter("NOT is_live").join(
                    existing_df, "project_id", "left_semi"
                ),
            )

    def read(self) -> DataFrame:
        return self.table.read()
