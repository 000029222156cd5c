"""Test every job that has a SQL equivalent against the result computed by DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from earshot.cli import discover_jobs
from tests.checks import assert_tables_equal, run_sql

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, request, folders):
    """Yield a future per selected test case. Jobs run concurrently as they mostly wait on Spark."""

    def run_job(name: str, dataset: str):
        return JOBS[name](spark, folders[dataset]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], SQL_STATEMENTS[name])
    assert len(expected) or tables == "empty"
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_STATEMENTS.keys()))
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert len(results[name, tables].result()) == 0
