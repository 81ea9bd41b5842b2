"""Test that every job with a SQL definition matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.definitions import find_sql_files, sql_definition
from tallyworks.jobs import JOBS
from tests.support import assert_same_rows, run_sql

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in find_sql_files()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since query planning for a job uses only one core."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                lambda job, data_dir: job(spark, data_dir).toArrow(),
                JOBS[case["name"]],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir", "sample_dir"])
def test_job_matches_sql_definition(request, results, name, tables):
    expected = run_sql(sql_definition(name), request.getfixturevalue(tables))
    assert expected.num_rows or tables == "empty_dir"
    assert_same_rows(results[name, tables].result(), expected)
