"""Lookup tables used to enrich submissions."""

from functools import cached_property

from pyspark.sql import DataFrame

from chalkline.operators.forms import form_layouts
from chalkline.operators.joins import filter_by_keys
from chalkline.operators.themes import last_placements
from chalkline.operators.users import postings
from chalkline.sources.tables import Tables

# Below this size on disk, using the full table is cheaper than prefiltering it by key.
PREFILTER_THRESHOLD_BYTES = 8 * 1024 * 1024


class Lookups:
    """Lazily loaded lookup tables for the submissions of one `topic`."""

    def __init__(self, tables: Tables, topic: str):
        self.tables = tables
        self.topic = topic

    @cached_property
    def solutions(self) -> DataFrame:
        return self.tables.read("solutions")

    @cached_property
    def layouts(self) -> DataFrame:
        return self.tables.derived("solutions", form_layouts)

    @cached_property
    def placements(self) -> DataFrame:
        return self.tables.derived("solutions", last_placements)

    @cached_property
    def questions(self) -> DataFrame:
        return self.tables.read("questions")

    @cached_property
    def criteria(self) -> DataFrame:
        return self.tables.read("criteria")

    @cached_property
    def programs(self) -> DataFrame:
        return self.tables.read("programs")

    @cached_property
    def record_names(self) -> DataFrame:
        """Observation or survey names, depending on the topic."""
        return self.tables.names(f"{self.topic}s")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.tables.read("user_profiles")

    @cached_property
    def user_roles(self) -> DataFrame:
        return self.tables.read("user_roles")

    @cached_property
    def entities(self) -> DataFrame:
        return self.tables.read("entities")

    @cached_property
    def postings(self) -> DataFrame:
        return postings(self.user_roles, self.tables.names("roles"))


class BatchLookups(Lookups):
    """Lookups prefiltered to the users, names and entities a batch of `submissions` can reference.

    Every micro-batch would otherwise transform and shuffle these growing tables in full.
    """

    def __init__(
        self,
        tables: Tables,
        topic: str,
        submissions: DataFrame,
        narrow_above_bytes: int = PREFILTER_THRESHOLD_BYTES,
    ):
        super().__init__(tables, topic)
        self._submissions = submissions
        self._creators = submissions.selectExpr("created_by AS user_id")
        self._narrow_above_bytes = narrow_above_bytes

    @cached_property
    def record_names(self) -> DataFrame:
        record_ids = self._submissions.selectExpr(f"{self.topic}_id AS record_id")
        return self._narrowed("named_records", super().record_names, record_ids)

    @cached_property
    def profiles(self) -> DataFrame:
        return self._narrowed("user_profiles", super().profiles, self._creators)

    @cached_property
    def user_roles(self) -> DataFrame:
        return self._narrowed("user_roles", super().user_roles, self._creators)

    @cached_property
    def entities(self) -> DataFrame:
        role_entity_ids = self.user_roles.selectExpr(
            "explode(flatten(array_compact(roles.entities)))"
        )
        entity_ids = self._submissions.select("entity_id").union(role_entity_ids)
        return self._narrowed("entities", super().entities, entity_ids)

    def _narrowed(self, table: str, df: DataFrame, keys: DataFrame) -> DataFrame:
        is_large = self.tables.size_in_bytes(table) > self._narrow_above_bytes
        return filter_by_keys(df, keys) if is_large else df
