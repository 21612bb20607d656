"""Every job with a reference SQL statement must match its result, on realistic data and on edge cases."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from islario.cli import discover_jobs
from tests.support import CollectedResult, assert_matches_sql, collect_rows

JOBS = discover_jobs()


def _load_sql_statements() -> dict[str, str]:
    """Return the SQL constants from each job module's sibling ``_sql`` module, keyed by job name."""
    modules = sorted({f"{job.__module__}_sql" for job in JOBS.values()})
    return {
        name.lower(): statement
        for module in filter(find_spec, modules)
        for name, statement in vars(import_module(module)).items()
        if name.lower() in JOBS
    }


STATEMENTS = _load_sql_statements()

# These jobs summarize their inputs or outputs, so they return rows even when the tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "report_full_run": 5,
    "report_from_tables": 5,
    "catalog_report": 5,
    "report_refresh_changes": 5,
    "approx_source_profile": 16,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Submit the job for each selected test in this module. Small jobs mostly wait on Spark, so run them concurrently."""

    def run_job(job, data_dir, output_dir):
        writes_output = "output_dir" in inspect.signature(job).parameters
        result = (
            job(spark, data_dir, output_dir) if writes_output else job(spark, data_dir)
        )
        return CollectedResult(result.dtypes, collect_rows(result))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job,
            JOBS[case["name"]],
            request.getfixturevalue(case["folder"]),
            tmp_path_factory.mktemp("output"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, outcomes, name, folder):
    assert_matches_sql(
        outcomes[name, folder].result(),
        STATEMENTS[name],
        request.getfixturevalue(folder),
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(outcomes, name, folder):
    assert len(outcomes[name, folder].result().rows) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
