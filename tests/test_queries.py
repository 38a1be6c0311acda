"""Run every named query on sample, edge-case and empty input, checking any reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from spinlake.crosscheck import load_query_sql
from spinlake.registry import named_queries
from tests.comparison import assert_same_table, run_sql

QUERIES = named_queries()

SCENARIOS = {
    "sample": ("spark", "sample_archive"),
    "awkward": ("large_spark", "awkward_archive"),
    "empty": ("spark", "empty_archive"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def run(request) -> Iterator[tuple[str, dict[str, Future]]]:
    """Run the selected queries concurrently and yield the archive path and a future per query."""
    spark, archive = map(request.getfixturevalue, SCENARIOS[request.param])
    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def execute_query(name: str) -> pa.Table:
        return QUERIES[name](spark, archive).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield archive, {name: pool.submit(execute_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(run, name):
    archive, futures = run
    result = futures[name].result()
    if sql := load_query_sql(QUERIES[name]):
        assert_same_table(result, run_sql(archive, sql))
