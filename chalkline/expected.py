"""DuckDB reference SQL that the tests use to compute each query's expected results.

Each query's SQL is stored next to its module as `<query>.sql`. It can reference the input tables
and the shared CTEs in `terms.sql`, such as `leaves` and `postings`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_PATTERN = re.compile(r"^(\w+) AS \(\n.*?\n\)$", re.MULTILINE | re.DOTALL)


def get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def build_expected_sql(query: Callable) -> str:
    """Return the query's reference SQL, prefixed with the shared CTEs it depends on."""
    statement = get_sql_path(query).read_text()
    required_ctes: list[str] = []
    for cte in reversed(
        list(_CTE_PATTERN.finditer(Path(__file__).with_name("terms.sql").read_text()))
    ):
        if any(
            re.search(rf"(FROM|JOIN) {cte[1]}\b", sql)
            for sql in (statement, *required_ctes)
        ):
            required_ctes.insert(0, cte[0])
    if not required_ctes:
        return statement
    return (
        "WITH RECURSIVE\n"
        + ",\n".join(required_ctes)
        + f"\nSELECT * FROM (\n{statement})"
    )
