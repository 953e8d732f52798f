"""Check that queries with a SQL equivalent match DuckDB's results, and that all others handle empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from spate.cli.commands import QUERIES
from spate.operators.skew import HOT_KEY_ROWS_OPTION
from spate.session import session_options
from tests.support.compare import assert_matches_sql

PACKAGES = [
    "plans.marts",
    "plans.features",
    "plans.charts",
    "plans.quality",
    "plans.hydrology",
    "plans.maintenance",
]

STATEMENTS = {
    name.lower(): statement
    for package in [*PACKAGES, "streaming"]
    for name, statement in vars(import_module(f"spate.{package}.sql")).items()
    if name.lower() in QUERIES
}


def submit_jobs_for_selected_tests(
    request, job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``job`` for the ``name`` parameter of each selected test that uses the fixture.

    Jobs run concurrently because a single small query leaves cores idle.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(job, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Yield futures for the Spark and DuckDB comparisons, keyed by query name.

    In the edge-case dataset one station is treated as a hot key, so both timeline code paths are covered.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    with session_options(
        spark, {HOT_KEY_ROWS_OPTION: "1000"} if request.param == "awkward_dir" else {}
    ):
        yield from submit_jobs_for_selected_tests(request, compare)


@pytest.fixture(scope="module")
def sizes_without_input(spark, empty_dir, request):
    yield from submit_jobs_for_selected_tests(
        request, lambda name: QUERIES[name](spark, empty_dir).count()
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
