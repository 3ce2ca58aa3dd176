"""Check that jobs match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from rxtrends.cli import JOBS
from tests.comparison import assert_same_rows, run_sql


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_BY_JOB = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}

# Models and sketches have no exact result; the rest read inputs other than a standard data directory.
TESTED_WITHOUT_SQL = {
    "approx_distinct_drugs",
    "approx_units_quantiles",
    "drug_state_year_effects",
    "estimate_suppressed_units",
    "next_year_units_model",
    "trend_shape_clusters",
    "trend_shape_components",
    "unlisted_opioid_scores",
    "correlate_series_folders",
    "drug_trends",
    "read_pair_folders",
    "trends_from_annual_files",
    "trends_from_folders",
    "year_table_regression",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    selected_items = (
        item for item in request.session.items if item.function is test_job_matches_sql
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_job, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql(request, results, name, data):
    expected = run_sql(SQL_BY_JOB[name], request.getfixturevalue(data))
    assert_same_rows(results[name, data].result(), expected)
    assert expected.num_rows > 0 or data == "empty_dir"
