"""Test each job that has a reference SQL query against DuckDB's result on the same tables."""

import importlib
import importlib.util

import pytest

from landfall.jobs import JOBS_BY_SUBJECT
from tests.helpers import assert_same_rows, connect_duckdb


def expected_sql(job):
    """Return the <JOB_NAME>_SQL query from the job's sibling expected_sql module, or None if there is none."""
    module = job.__module__.rpartition(".")[0] + ".expected_sql"
    if importlib.util.find_spec(module):
        return getattr(
            importlib.import_module(module), f"{job.__name__.upper()}_SQL", None
        )
    return None


JOBS = [job for jobs in JOBS_BY_SUBJECT.values() for job in jobs if expected_sql(job)]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_expected_sql(results, sources, job, tables):
    columns, rows = results[job, tables].result()
    expected = connect_duckdb(sources[tables]).sql(expected_sql(job))
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert rows or tables == "empty"
