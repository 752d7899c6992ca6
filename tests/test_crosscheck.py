"""Cross-check each named query that has a SQL equivalent against its result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tripmill.catalog import get_crosscheck_sql, get_named_queries

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_crosscheck_sql(query)
}

# The full pipeline rejects empty input; a separate test covers that case.
CASES = [
    (tables, name)
    for name in QUERIES
    for tables in ("awkward_dir", "empty_dir", "sample_dir")
    if (tables, name) != ("empty_dir",)
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected case to a future of its rows.

    Cases run concurrently because a single small job leaves most cores idle.
    """

    def run_query(name, data_dir):
        return collect_rows(QUERIES[name](spark, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_crosscheck_sql(request, results, tables, name):
    expected = run_sql(
        request.getfixturevalue(tables), get_crosscheck_sql(QUERIES[name])
    )
    assert_same_rows(results.pop((tables, name)).result(), expected)
