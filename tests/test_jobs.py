"""Run every job against sample, edge-case and empty input tables.

Each job must match its reference SQL, if it has any, and write exactly its documented output tables.
"""

import importlib
import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from panelwright.cli import find_jobs
from panelwright.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, collect_sorted_rows

JOBS = find_jobs()
JOB_CATALOGUE_PATH = Path(__file__).parents[1] / "JOBS.md"
INPUTS = ("sample", "awkward", "empty")


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None
    )


def get_documented_tables(name: str) -> set[str]:
    """Return the job's output tables, as listed in the last column of the job catalogue."""
    (row,) = (
        line
        for line in JOB_CATALOGUE_PATH.read_text().splitlines()
        if line.startswith(f"| `{name}` |")
    )
    return set(re.findall(r"`([^`]+)`", row.split("|")[-2]))


def check(spark, data_dir: str, name: str) -> set[str]:
    """Run a job, check its result, and return the tables that it wrote."""
    job, warehouse = JOBS[name], Warehouse(spark)
    result_df = job(
        spark,
        data_dir,
        *(
            [warehouse.root]
            if "warehouse_dir" in inspect.signature(job).parameters
            else []
        ),
    )
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, data_dir, sql)
    else:
        collect_sorted_rows(result_df)
    return {re.sub(r"\d{8}_\d{6}$", "<time>", table) for table in warehouse.tables()}


@pytest.fixture(scope="module")
def outcomes(request, spark, slicing_spark, sample_dir, awkward_dir, empty_dir):
    """Submit all selected cases to a thread pool, since a single small job leaves most cores idle."""
    input_args = {
        "sample": (spark, sample_dir),
        "awkward": (slicing_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["tables"], params["name"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (tables, name): pool.submit(check, *input_args[tables], name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_job_without_reference_sql_succeeds(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("tables", INPUTS)
def test_job_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.skipif(
    not JOB_CATALOGUE_PATH.exists(), reason="the documentation is not part of this copy"
)
@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_job_writes_its_documented_tables(outcomes, tables, name):
    assert outcomes[tables, name].result() == get_documented_tables(name)
