"""Check every job that has reference SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, get_executed_plan, run_sql
from tillhouse.jobs import JOBS, load_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_reference_sql(job)]


@pytest.fixture(scope="module", params=["odd", "small_shop", "empty"])
def runs(spark, request):
    """Run the selected jobs on one dataset. Jobs mostly wait on inputs this small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def run_job(job):
        result_df = job(spark, data_dir)
        return (
            result_df.toArrow(),
            run_sql(data_dir, load_reference_sql(job)),
            get_executed_plan(result_df),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case["name"]: pool.submit(run_job, JOBS[case["name"]])
            for case in selected_cases
            if case["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, name):
    actual, expected, plan = runs[name].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
        if operator in plan
    ]
