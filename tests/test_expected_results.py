"""Compare each query with its reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from chalkline.catalog import get_all_queries
from chalkline.expected import build_expected_sql, get_sql_path
from tests.support.compare import assert_same_rows, duckdb_rows, collect_rows

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since no single query saturates all cores."""

    @inheritable_thread_target(spark)
    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = duckdb_rows(
        build_expected_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert expected or tables == "empty_dir"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result() == []
