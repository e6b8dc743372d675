"""Compare every query that has a SQL equivalent with its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.queries.expected import list_queries_with_sql
from tests.support.compare import QUERIES, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""

    def compare(query):
        assert_matches_sql(QUERIES[query](spark, str(data_dir)), query, data_dir)

    selected_queries = {
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare, query) for query in sorted(selected_queries)
        }


@pytest.mark.parametrize("query", list_queries_with_sql())
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
