"""Helpers for comparing query results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from chalkline.sources.schemas import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def duckdb_rows(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    if actual and expected:
        mismatched_columns = actual[0].keys() ^ expected[0].keys()
        assert (
            not mismatched_columns
        ), f"columns on one side only: {sorted(mismatched_columns)}"
    unmatched: dict[tuple, list[dict]] = {}
    for row in expected:
        unmatched.setdefault(_exact_match_key(row), []).append(row)
    unexpected = []
    for row in actual:
        candidates = unmatched.get(_exact_match_key(row), [])
        match_index = next(
            (i for i, other in enumerate(candidates) if _floats_are_close(row, other)),
            None,
        )
        if match_index is None:
            unexpected.append(row)
        else:
            candidates.pop(match_index)
    missing = [row for rows in unmatched.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected and {len(missing)} missing of {len(expected)} rows\n"
        f"unexpected: {sorted(unexpected, key=_exact_match_key)[:2]}\n"
        f"missing: {sorted(missing, key=_exact_match_key)[:2]}"
    )


def _exact_match_key(row: dict) -> tuple:
    return tuple(
        (name, type(value).__name__, "" if isinstance(value, float) else str(value))
        for name, value in sorted(row.items())
    )


def _floats_are_close(row: dict, other: dict) -> bool:
    return all(
        math.isclose(value, other[name], rel_tol=1e-9, abs_tol=1e-9)
        or (math.isnan(value) and math.isnan(other[name]))
        for name, value in row.items()
        if isinstance(value, float)
    )
