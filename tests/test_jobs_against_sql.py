"""Test every job that has a reference SQL query against the DuckDB result of that query."""

import pytest

from orderpulse.plans import sql
from orderpulse.plans.registry import JOBS
from tests.comparison import assert_same_rows, run_reference_query
from tests.support import running_ahead, create_stress_session

SORTED_JOBS = {"orders_per_minute", "status_latency", "stuck_orders", "delayed_in_area"}


@pytest.fixture(scope="module")
def job_results(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "awkward-strained": awkward_dir,
        "empty": empty_dir,
    }

    def run_job_and_reference(job, data):
        session = (
            create_stress_session(spark)
            if data.endswith("strained")
            else spark.newSession()
        )
        return JOBS[job](session, data_dirs[data]).toArrow(), run_reference_query(
            job, data_dirs[data]
        )

    with running_ahead(request, run_job_and_reference) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward", "awkward-strained", "empty"])
@pytest.mark.parametrize("job", sql.names())
def test_job_matches_reference_query(request, job_results, job, data):
    actual, expected = job_results[request.node.nodeid].result()
    assert_same_rows(actual, expected, ordered=job in SORTED_JOBS)
    assert len(expected) > 0 or data == "empty", "this data does not exercise the job"
