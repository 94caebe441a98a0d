"""Check each query's columns, and compare exact results with their SQL or Python reference."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib.resources import files
from pathlib import Path

import pytest

from chartloom.cli import available_queries
from chartloom.queries import get_reference_sql
from tests.by_hand import catalog, cleaning, loading, responses
from tests.support import Tables, assert_same_rows, run_sql

QUERIES = available_queries()
SQL_QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in (files("chartloom.queries") / "sql").iterdir()
)
REFERENCE_QUERIES = {
    name: getattr(module, name)
    for module in (cleaning, loading, catalog, responses)
    for name in QUERIES
    if hasattr(module, name)
}
EXPECTED_COLUMNS = {
    name: columns
    for name, *columns in map(
        str.split,
        Path(__file__).with_name("query_columns.txt").read_text().split("\n\n"),
    )
}

read_tables = cache(Tables.read)
parametrize_datasets = pytest.mark.parametrize("data", ["odd", "sample"])


@pytest.fixture(scope="module")
def folders(odd_dir, samples):
    return {"odd": odd_dir, "sample": str(samples / "sf0.001")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    cases = dict.fromkeys(
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if test.module is request.module
    )
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@parametrize_datasets
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_reference(results, folders, name, data):
    result = results[name, data].result()
    expected = run_sql(folders[data], get_reference_sql(name))
    assert result.column_names == expected.column_names
    assert expected.num_rows
    assert_same_rows(result, expected.to_pylist())


@parametrize_datasets
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_python_reference(results, folders, name, data):
    expected = list(REFERENCE_QUERIES[name](read_tables(folders[data])))
    assert expected
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["sample"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_columns(results, name, data):
    assert results[name, data].result().column_names == EXPECTED_COLUMNS[name]
