"""Jobs must handle empty input, since every table is empty before the first crawl."""

from functools import partial

import pytest

from roster_analytics.catalog import JOBS_BY_AREA
from roster_analytics.operators.concurrency import run_concurrently
from roster_analytics.plans.refresh.report import report_from_published
from tests.support.tables import write_tables

EMPTY_INPUT_ROW_COUNTS = {
    "coverage_check": 1,
    "profile_tables": 24,
    "profile_inputs": 45,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("area", JOBS_BY_AREA)
def test_jobs_run_concurrently_on_empty_tables(spark, empty_dir, area):
    jobs = [job for job in JOBS_BY_AREA[area] if job is not report_from_published]

    def count_rows(job):
        return job.__name__, len(job(spark, empty_dir).collect())

    counts = dict(run_concurrently(spark, *(partial(count_rows, job) for job in jobs)))
    assert counts == {name: EMPTY_INPUT_ROW_COUNTS.get(name, 0) for name in counts}
