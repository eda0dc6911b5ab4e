"""Tests that every job with a reference SQL query returns the same rows as that query."""

import pytest

from tailwatch.plans.catalog import discover_jobs, get_reference_sql
from tests.builders import write_tables
from tests.comparison import assert_same_rows, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, folders, name, data):
    assert_same_rows(
        JOBS[name](spark, folders[data]),
        run_sql(get_reference_sql(JOBS[name]), folders[data]),
    )


@pytest.mark.parametrize(
    "name", sorted(set(discover_jobs()) - set(JOBS) - {"check_warehouse"})
)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, tmp_path, name
):
    assert discover_jobs()[name](spark, write_tables(tmp_path)).collect() == []
