"""Tests that every job with an exact result matches its reference SQL definition."""

import pytest

from dockhand.definitions import read_definition, list_definition_names
from dockhand.jobs import JOBS, RECIPES
from tests.support import assert_same_table, submit_selected_jobs, run_sql

ALL_JOBS = JOBS | RECIPES
JOBS_WITH_DEFINITIONS = [name for name in ALL_JOBS if name in list_definition_names()]


@pytest.fixture(scope="module")
def results(request, spark, awkward):
    yield from submit_selected_jobs(request, lambda job: ALL_JOBS[job](spark, awkward))


@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(job, results, awkward):
    expected = run_sql(read_definition(job), awkward)
    assert expected.num_rows > 0
    assert_same_table(results[job].result(), expected)
