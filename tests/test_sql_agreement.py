"""Check that every job expressible in SQL returns exactly the same rows as its reference query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from meteospark.catalog import discover_jobs, get_reference_queries
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, spark_settings


def compare_selected_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    """Compare jobs with their SQL for all tests using the calling fixture, concurrently to keep the cores busy."""

    def compare_job(job: str) -> None:
        assert_matches_sql(discover_jobs()[job](spark, data_dir), job, data_dir)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(compare_job, job)
            for job in (test.callspec.params["job"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, small_dir) -> dict[str, Future]:
    return compare_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_comparisons(request, spark, odd_dir) -> dict[str, Future]:
    with spark_settings(spark, LARGE_SCALE_CONF):
        return compare_selected_jobs(request, spark, odd_dir)


@pytest.mark.parametrize("job", get_reference_queries())
def test_matches_sql_on_sample_tables(sample_comparisons, job):
    sample_comparisons[job].result()


@pytest.mark.parametrize("job", get_reference_queries())
def test_matches_sql_on_edge_cases_with_skew_and_no_broadcast(odd_comparisons, job):
    odd_comparisons[job].result()
