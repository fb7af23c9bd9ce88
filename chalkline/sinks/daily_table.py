"""A table that supports loading and overwriting rows by date range."""

from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.functions.times import start_of_day
from chalkline.sinks.published import Load, Manifest, PublishedFolder

DAY = "updated_day"
_MONTH = "updated_month"


class Interval(NamedTuple):
    """A date range, inclusive of both bounds."""

    first: date
    last: date

    @classmethod
    def from_label(cls, label: str) -> "Interval":
        return cls(*map(date.fromisoformat, label.split("_")))

    def label(self) -> str:
        return f"{self.first.isoformat()}_{self.last.isoformat()}"

    def holds(self, date_col: str) -> Column:
        first, last = (F.lit(bound.isoformat()).cast("date") for bound in self)
        return F.col(date_col).between(first, last)

    def holds_instant(self, timestamp_col: str) -> Column:
        end = start_of_day(self.last + timedelta(days=1))
        return (F.col(timestamp_col) >= start_of_day(self.first)) & (
            F.col(timestamp_col) < end
        )


class DailyTable(PublishedFolder):
    """A table partitioned by month and sorted by `updated_day` within each file.

    Deleting a date range and loading its replacement rows is a single atomic commit. Rows are
    rebalanced by month before writing to avoid small files, unless `in_day_order` indicates that
    they are already sorted by day.
    """

    def __init__(self, spark: SparkSession, path: str, in_day_order: bool = False):
        super().__init__(spark, path)
        self.in_day_order = in_day_order

    def load(
        self, df: DataFrame, days: Interval | None = None, ids: DataFrame | None = None
    ) -> None:
        """Overwrite `days` if given, otherwise the entire table."""
        if days:
            self.replace_days(df, days, ids)
        else:
            self.reload(df)

    def reload(self, df: DataFrame) -> Interval | None:
        """Overwrite the entire table with `df` and return the removed date range, if any."""
        manifest = self.manifest()
        removed_days = self.stored_interval()
        load = self._write(manifest, df, removed_days)
        self._publish(manifest, [load], schema=df.schema.jsonValue())
        return removed_days

    def replace_days(
        self, df: DataFrame, days: Interval, ids: DataFrame | None = None
    ) -> None:
        """Overwrite `days` with the matching rows of `df`, without rewriting other days' files.

        `ids` is a single-column DataFrame of the document IDs now in this range. Older rows with
        these IDs are also filtered out on read, regardless of their date.
        """
        if days.first > days.last:
            raise ValueError(f"the interval {days.label()} ends before it starts")
        manifest = self.manifest()
        load = self._write(manifest, df.filter(days.holds(DAY)), days)
        if ids is None:
            load["limited_to"] = days.label()
        else:
            ids.write.parquet(self._ids_path(load))
            load["ids"] = ids.schema.jsonValue()
        retained_loads = [
            old_load
            for old_load in manifest["loads"]
            if not _is_within_interval(old_load, days)
        ]
        self._publish(manifest, [*retained_loads, load], schema=df.schema.jsonValue())

    def stored_interval(self) -> Interval | None:
        """Return the date range of the stored rows, or None if there are no dated rows."""
        if not self.exists():
            return None
        first, last = self.read().agg(F.min(DAY), F.max(DAY)).first()
        return Interval(first, last) if first else None

    def read(self) -> DataFrame:
        return self.read_with_origin().drop("load_no", "removed_interval")

    def read_with_origin(self) -> DataFrame:
        """Read rows with their lineage: the source `load_no` and that load's `removed_interval`."""
        manifest = self._published_manifest()
        schema = StructType.fromJson(manifest["schema"])
        loads = manifest["loads"]
        load_dfs = []
        for position, load in enumerate(loads, start=1):
            df = self.spark.read.schema(schema).parquet(self._load_path(load))
            for later_load in loads[position:]:
                is_replaced = Interval.from_label(later_load["removed"]).holds(DAY)
                df = df.filter(F.col(DAY).isNull() | ~is_replaced)
                if "ids" in later_load:
                    id_schema = StructType.fromJson(later_load["ids"])
                    reloaded_ids = self.spark.read.schema(id_schema).parquet(
                        self._ids_path(later_load)
                    )
                    df = df.join(reloaded_ids, id_schema.names, "left_anti").select(
                        df.columns
                    )
            lineage_columns = {
                "load_no": F.lit(load["number"]),
                "removed_interval": F.lit(load["removed"]).cast("string"),
            }
            load_dfs.append(df.drop(_MONTH).withColumns(lineage_columns))
        return reduce(DataFrame.unionByName, load_dfs)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the month column, rebalance if needed and sort within partitions for writing."""
        with_month = df.withColumn(_MONTH, F.trunc(DAY, "month"))
        partitioned = (
            with_month if self.in_day_order else with_month.hint("rebalance", _MONTH)
        )
        return partitioned.sortWithinPartitions(_MONTH, DAY)

    def _write(
        self, manifest: Manifest, df: DataFrame, removed_days: Interval | None
    ) -> Load:
        load = {
            **self._new_load(manifest),
            "removed": removed_days.label() if removed_days else None,
        }
        self.arranged(df).write.partitionBy(_MONTH).parquet(self._load_path(load))
        return load

    def _ids_path(self, load: Load) -> str:
        return f"{self._load_path(load)}/_reloaded/ids"


def _is_within_interval(load: Load, days: Interval) -> bool:
    if "limited_to" not in load:
        return False
    load_days = Interval.from_label(load["limited_to"])
    return days.first <= load_days.first and load_days.last <= days.last
