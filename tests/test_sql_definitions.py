"""Tests that every query with a SQL definition matches it exactly on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetpulse.queries.catalog import discover_queries
from tests.comparison import assert_matches_sql, run_sql

SQL_QUERIES = {name: query for name, query in discover_queries().items() if query.sql}

ORDERED_QUERY_NAMES = {
    "active_issues",
    "component_latency",
    "component_problems",
    "error_summary",
    "hourly_error_rate",
    "hourly_resources",
    "open_issue_digest",
    "performance_summary",
    "problem_users",
    "top_errors",
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            SQL_QUERIES[name].run(spark, data_dir),
            data_dir,
            SQL_QUERIES[name].sql,
            ordered=name in ORDERED_QUERY_NAMES,
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["dataset"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, dataset): pool.submit(
                compare, name, request.getfixturevalue(dataset)
            )
            for name, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["typical", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_definition(comparisons, name, dataset):
    comparisons[name, dataset].result()


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_sql_definition_returns_rows_on_non_empty_datasets(typical, awkward, name):
    assert all(
        run_sql(data_dir, SQL_QUERIES[name].sql).num_rows
        for data_dir in (typical, awkward)
    )
