"""Tests that every query with an exact specification matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_rows_equal, run_sql, written_plans
from timepoint.queries import sql
from timepoint.queries.catalog import QUERIES

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "SinglePartition")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored_plans():
    """Capture the plans of materialized intermediate results, which final query plans do not show."""
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, data_dir, stored_plans):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result, result.collect()

    tests = (item for item in request.session.items if item.module is request.module)
    selected_names = {test.callspec.params["name"] for test in tests}
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in sorted(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(
    results, data_dir, sample_dir, name, plan_of, stored_plans
):
    result, rows = results[name].result()
    assert_rows_equal(rows, run_sql(name, data_dir, result.columns))
    assert rows or data_dir != sample_dir

    for plan in [
        plan_of(result),
        *(stored_plans.pop() for _ in range(len(stored_plans))),
    ]:
        assert not any(operator in plan for operator in UNSCALABLE_OPERATORS)
