"""Tests that each job with a reference SQL query matches that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableprep.jobs import expected_sql, jobs_with_sql
from tableprep.jobs.registry import all_jobs
from tests.support.compare import assert_matches_sql

JOBS = all_jobs()
TABLES = ("sf0.01", "hostile", "empty", "null")


@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_reference_sql(spark, data_dir, subtests, job):
    def check_job_output(data_path):
        assert_matches_sql(JOBS[job](spark, data_path), expected_sql(job), data_path)

    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(check_job_output, data_dir(dataset))
            for dataset in TABLES
        }
    for dataset, future in futures.items():
        with subtests.test(dataset):
            future.result()
