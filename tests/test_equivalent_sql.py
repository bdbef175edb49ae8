"""Tests that every named query with a SQL equivalent matches DuckDB's result for that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallygrove.queries import Query, equivalent_sql, named_queries
from tests.support import LARGE_TABLE_PLANS, assert_matches_sql, settings

QUERIES_WITH_SQL = [
    query for query in named_queries().values() if equivalent_sql(query)
]

CASES = {
    "sample tables": ("sample_dir", {}),
    "awkward tables": ("awkward_dir", {}),
    "large-table plans": ("awkward_dir", LARGE_TABLE_PLANS),
    "empty tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark) -> dict[Query, Future]:
    """Return a completed comparison per selected query. Small queries leave cores idle, so they run concurrently."""
    fixture_name, conf_overrides = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        params["query"]
        for params in test_params
        if params["comparisons"] == request.param
    ]

    def compare(query: Query) -> None:
        assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)

    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
