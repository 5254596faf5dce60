"""Tests that every job with a reference SQL query matches DuckDB's result row by row."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelfit.cli import discover_jobs
from reelfit.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.support import assert_matches_sql, configured, get_test_data_dir

JOBS = discover_jobs()


def get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.fixture(scope="module", params=["supplied", "odd_without_broadcast", "empty"])
def comparisons(request, spark, odd_data, empty_data):
    """Futures comparing each selected job to its SQL on one dataset, run concurrently for speed."""
    data_dir, conf = {
        "supplied": (get_test_data_dir("sf0.001"), {}),
        "odd_without_broadcast": (odd_data, {BROADCAST_LIMIT_SETTING: "0"}),
        "empty": (empty_data, {}),
    }[request.param]
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    job_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]

    def compare_job(job_name: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), data_dir, get_job_sql(job_name)
        )

    with configured(spark, conf), ThreadPoolExecutor(6) as pool:
        yield {job_name: pool.submit(compare_job, job_name) for job_name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
