"""Tests that each query with a SQL equivalent matches DuckDB's result on the sample extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_data_dir
from tillstar.cli import discover_queries
from tillstar.crosscheck import get_crosscheck_sql

CROSSCHECKED_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_crosscheck_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    data_dir = get_data_dir("sf0.01")

    def run_crosscheck(query):
        assert_matches_sql(
            query(spark.newSession(), data_dir), get_crosscheck_sql(query), data_dir
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_crosscheck, CROSSCHECKED_QUERIES[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
def test_query_matches_crosscheck_sql(comparisons, name):
    comparisons[name].result()
