"""Test that every job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from rekindle.cli import discover_jobs
from rekindle.plans.sends import circuit_breaker_send
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    profile,
    run_duckdb_sql,
    get_sample_dir,
    session_settings,
    write_tables,
)


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_REFERENCE_SQL = [
    job for job in discover_jobs().values() if get_reference_sql(job)
]


@pytest.fixture(scope="module", params=["sample", "odd_dir", "empty_dir"])
def results(spark, request):
    """Return the data directory and a future for each job's result. The jobs are small, so they run concurrently."""
    data_dir = (
        get_sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with session_settings(
        LARGE_DATA_CONF if request.param == "odd_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        return data_dir, {
            job: pool.submit(run_job, job) for job in JOBS_WITH_REFERENCE_SQL
        }


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, job):
    data_dir, futures_by_job = results
    assert_same_rows(
        futures_by_job[job].result(), run_duckdb_sql(get_reference_sql(job), data_dir)
    )


@pytest.mark.parametrize("renters", [400, 401, 2001])
def test_circuit_breaker_send_matches_sql_at_failure_and_trip_boundaries(
    spark, tmp_path, renters
):
    data_dir = write_tables(
        tmp_path, renter_profiles=[profile(f"r{i}") for i in range(renters)]
    )
    assert_same_rows(
        circuit_breaker_send(spark, data_dir).toArrow(),
        run_duckdb_sql(get_reference_sql(circuit_breaker_send), data_dir),
    )
