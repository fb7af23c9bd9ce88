"""Shared logic for daily jobs: build all rows, reload a dataset and export it as JSON."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.json_values import merge_objects
from chalkline.operators.shape import alias_columns
from chalkline.settings import Settings, SiteSettings
from chalkline.sinks.daily_table import DAY, DailyTable, Interval
from chalkline.sinks.published import JSON_TIME_OPTIONS, Export
from chalkline.sources.tables import Tables

# Array column of (key, value) structs, each exported as a top-level JSON field.
NEW_FIELDS = "new_fields"


@dataclass(frozen=True)
class DailyJob:
    """A job that fully refreshes a dataset every day.

    `build` transforms documents from the `source` table into rows with the declared columns.
    `document`, `user` and `updated` name the document ID, user ID and ISO update timestamp columns.
    `export_keys` maps column names to JSON keys for columns that are renamed on export.
    Set `in_day_order` if `build` returns rows ordered by day. Rows may also include `NEW_FIELDS`.
    """

    dataset: str
    source: str
    build: Callable[[DataFrame, Tables, SiteSettings], DataFrame]
    document: str
    user: str
    updated: str
    export_keys: Mapping[str, str]
    in_day_order: bool = False

    def table(self, spark: SparkSession, settings: Settings) -> DailyTable:
        path = f"{settings.output_dir}/datasets/{self.dataset}"
        return DailyTable(spark, path, self.in_day_order)

    def export(self, spark: SparkSession, settings: Settings) -> Export:
        return Export(spark, f"{settings.output_dir}/exports/{self.dataset}")

    def run(
        self,
        spark: SparkSession,
        settings: Settings,
        date_range: Interval | None = None,
    ) -> DataFrame:
        """Overwrite the stored dataset and its export, and return the stored rows.

        If `date_range` is given, backfill only the documents last updated in that range. They
        replace all rows stored for those days, as well as older versions of the same documents.
        """
        tables = Tables(spark, settings.data_dir)
        target_table = self.table(spark, settings)
        source_df = tables.read(self.source)
        if date_range:
            source_df = source_df.filter(date_range.holds_instant("updated_at"))
        update_date = F.substring_index(self.updated, "T", 1).cast("date")
        output_df = self.build(source_df, tables, settings.site).withColumn(
            DAY, update_date
        )
        target_table.load(output_df, date_range, source_df.select(self.document))
        stored_df = target_table.read().drop(DAY)
        self._publish(stored_df, settings)
        return stored_df

    def export_names(self, df: DataFrame) -> dict[str, str]:
        """Map declared columns to export keys, skipping renames that collide with a new field."""
        conflicting_keys = []
        if NEW_FIELDS in df.columns:
            conflicts = F.array_intersect(
                f"{NEW_FIELDS}.key", F.lit([*self.export_keys.values()])
            )
            conflicting_keys = [
                key for (key,) in df.select(F.explode(conflicts)).distinct().collect()
            ]
        renames = {
            name: key
            for name, key in self.export_keys.items()
            if key not in conflicting_keys
        }
        return {name: renames.get(name, name) for name in df.drop(NEW_FIELDS).columns}

    def summary(self, spark: SparkSession, settings: Settings) -> DataFrame:
        """Return one row with the stored dataset's row, document and user counts and date range."""
        document_counts = (
            self.table(spark, settings)
            .read()
            .groupBy(self.document, self.user, DAY)
            .count()
        )
        return document_counts.agg(
            *alias_columns(
                dataset=F.lit(self.dataset),
                row_count=F.coalesce(F.sum("count"), F.lit(0)),
                document_count=F.count(self.document),
                user_count=F.count_distinct(self.user),
                first_day=F.min(DAY),
                last_day=F.max(DAY),
            )
        )

    def _publish(self, df: DataFrame, settings: Settings) -> None:
        export = self.export(df.sparkSession, settings)
        export_columns = alias_columns(
            {key: f"`{name}`" for name, key in self.export_names(df).items()}
        )
        if NEW_FIELDS in df.columns:
            base_json = F.to_json(F.struct(*export_columns), JSON_TIME_OPTIONS)
            line = merge_objects(
                base_json, F.to_json(F.map_from_entries(NEW_FIELDS))
            ).alias("value")
            export.replace(df.select(line), "text", **settings.json_options())
        else:
            export.replace(df.select(export_columns), "json", **settings.json_options())
