"""Test that jobs with a SQL equivalent produce the same output as their reference queries."""

import pytest

from lendscope.llm import jobs, jobs_sql
from tests.llm.support import run_sql
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_leaks,
        jobs.url_verdicts,
        jobs.near_duplicates,
        jobs.embedding_duplicates,
    ],
)
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_tables_equal(
        job(spark, small_dir),
        run_sql(getattr(jobs_sql, job.__name__.upper()), small_dir),
    )
