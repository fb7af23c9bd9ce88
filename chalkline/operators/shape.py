"""DataFrame helpers for aliasing, filtering, schema alignment and deduplication."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from chalkline.functions import ColumnOrName, as_column


def alias_columns(
    columns: Mapping[str, ColumnOrName] | None = None, /, **named_columns: ColumnOrName
) -> list[Column]:
    """Return aliased columns from an alias-to-column mapping and `alias=column` arguments."""
    return [
        as_column(column).alias(name)
        for name, column in {**(columns or {}), **named_columns}.items()
    ]


def filter_not_null(df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any required column. Unlike `dropna`, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order, dropping extras and filling missing ones with null."""
    return df.to(StructType.fromDDL(schema))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_projects(projects: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `project_id` and `columns` once per project, removing the export's duplicate rows.

    Selecting first keeps the nested project tasks out of the shuffle, and duplicates within a
    partition are removed before it.
    """
    return projects.select("project_id", *columns).distinct()
