"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from chalkline import workspace
from chalkline.session import build_session
from tests.support.compare import collect_rows
from tests.support.hostile import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("chalkline tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(spark, tmp_path) -> Callable[..., str]:
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"tables-{next(counter)}", **tables)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of the test."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture each materialized table's initial physical plan, before adaptive query execution."""

    def capture_plan_and_store(df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, folder)

    plans, original_store = [], workspace._stored
    monkeypatch.setattr(workspace, "_stored", capture_plan_and_store)
    return plans


@pytest.fixture
def result_of(spark, make_tables) -> Callable[..., list[tuple]]:
    """Run a query on the given tables. Return selected columns, rounded and sorted nulls first."""

    def run_query(query: Callable, columns: str, **tables: list[dict]) -> list[tuple]:
        rows = collect_rows(query(spark, make_tables(**tables)).select(columns.split()))
        rounded = (
            tuple(
                round(value, 6) if isinstance(value, float) else value
                for value in row.values()
            )
            for row in rows
        )
        return sorted(
            rounded, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query
