"""Readers for the input tables in a data directory."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.sinks.keyed_table import KeyedTable
from chalkline.sources.schemas import table_key, table_schema
from chalkline.storage import Storage
from chalkline.workspace import materialize_to_table

OBSERVATION = "observation"
SURVEY = "survey"
TOPICS = (OBSERVATION, SURVEY)
NAMED_COLLECTIONS = ("observations", "surveys", "roles")


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<table>.parquet`, a file or a directory, without caching between calls.

    Spark prunes unused columns automatically, but not fields inside arrays of structs, which
    hold most of the data. Keyword arguments select the nested fields to read from such a
    column, as in `read("projects", tasks=["status", "children.status"])`.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has_plain(self, table: str) -> bool:
        return Storage(self.spark, self.folder).exists(self.path(table))

    def imported(self, table: str) -> KeyedTable:
        """Return the import target table, which overrides the plain Parquet once it exists."""
        return KeyedTable(
            self.spark, f"{self.folder}/{table}", table_key(table), clustered=True
        )

    def size_in_bytes(self, table: str) -> int:
        imported = self.imported(table)
        path = imported.path if imported.exists() else self.path(table)
        return Storage(self.spark, path).size_in_bytes(path)

    def version(self, table: str) -> Hashable:
        """Return a version token that changes whenever the table does."""
        import_version = self.imported(table).manifest()["version"]
        return import_version or Storage(self.spark, self.folder).state(
            self.path(table)
        )

    def read(self, table: str, **nested_fields: Iterable[str]) -> DataFrame:
        schema = table_schema(table, nested_fields)
        imported = self.imported(table)
        if imported.exists():
            return imported.read(schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def derived(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return transform(self.read(table))

    def submissions(self, topic: str, **nested_fields: Iterable[str]) -> DataFrame:
        return self.read(f"{topic}_submissions", **nested_fields)

    def observations(self, **nested_fields: Iterable[str]) -> DataFrame:
        return self.submissions(OBSERVATION, **nested_fields)

    def surveys(self, **nested_fields: Iterable[str]) -> DataFrame:
        return self.submissions(SURVEY, **nested_fields)

    def all_submissions(self, **nested_fields: Iterable[str]) -> DataFrame:
        """Return the union of observations and surveys, tagged with a `source` column."""
        observations, surveys = (
            self.submissions(topic, **nested_fields).withColumn("source", F.lit(topic))
            for topic in TOPICS
        )
        return observations.unionByName(surveys, allowMissingColumns=True)

    def entity_links(self) -> DataFrame:
        """Read entities with their ancestors (`related_entities`) pruned to ID and type."""
        return self.read("entities", related_entities=["entity_id", "entity_type"])

    def names(self, collection: str) -> DataFrame:
        """Return `record_id` and `name` for all 'observations', 'surveys' or 'roles'."""
        records = self.read("named_records").filter(F.col("collection") == collection)
        return records.select("record_id", "name")


@dataclass(frozen=True)
class CachedTables(Tables):
    """Caches a table's file listing and derived data for streaming jobs until the table changes."""

    _kept: dict[Hashable, tuple[Hashable, DataFrame]] = field(default_factory=dict)

    def read(self, table: str, **nested_fields: Iterable[str]) -> DataFrame:
        return self._reused(
            table, repr(nested_fields), partial(super().read, table, **nested_fields)
        )

    def derived(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return self._reused(
            table, transform, lambda: materialize_to_table(transform(self.read(table)))
        )

    def _reused(
        self, table: str, query_key: Hashable, loader: Callable[[], DataFrame]
    ) -> DataFrame:
        cache_key = (table, query_key)
        version = self.version(table)
        if cache_key not in self._kept or self._kept[cache_key][0] != version:
            self._kept[cache_key] = version, loader()
        return self._kept[cache_key][1]
