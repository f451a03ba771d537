"""Test each job against its reference SQL on sample, edge-case and empty inputs."""

import pytest

from lanewise import catalog
from tests.support import assert_matches_sql

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if job.plain_sql()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("inputs", ["small_dir", "odd_dir", "empty_dir"])
def test_result_matches_reference_sql(spark, request, inputs, name):
    data_dir = request.getfixturevalue(inputs)
    assert_matches_sql(JOBS[name].run(spark, data_dir), name, data_dir)
