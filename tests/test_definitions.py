"""Test that every exact job matches its SQL definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql
from tiffin.plans.definitions import list_defined_jobs, load_job_sql
from tiffin.plans.registry import JOBS
from tiffin.session import default_settings


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables", "empty_tables"]
)
def comparisons(spark, request) -> dict[str, Future]:
    """Compare each selected job with its SQL definition and return the futures by job name.

    Jobs run concurrently because they spend most of their time waiting when tables are small.
    """
    tables = request.getfixturevalue(request.param)
    tests = [test for test in request.session.items if test.path == request.path]
    selected_jobs = {test.callspec.params["job"] for test in tests}

    def compare(job: str) -> None:
        assert_matches_sql(JOBS[job](spark, tables), tables, load_job_sql(job))

    settings = LARGE_DATA_CONF if request.param == "awkward_tables" else {}
    with default_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in sorted(selected_jobs)}


@pytest.mark.parametrize("job", list_defined_jobs())
def test_job_matches_sql_definition(comparisons, job):
    comparisons[job].result()
