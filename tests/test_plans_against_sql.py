"""Tests that each query with reference DuckDB SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.catalogue import STATEMENTS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(query):
        return query(spark, data_dir).toArrow()

    cases = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(case.callspec.params["query"] for case in cases)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert len(expected) > 0
    assert_same_rows(results[query].result(), expected)
