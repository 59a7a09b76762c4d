"""Fixtures that run the catalog jobs on generated, edge-case ("odd") and empty datasets.

A test parametrized by ``job`` gets that job's ``result`` on each dataset. Jobs this small leave
most cores idle, so the jobs needed by the selected tests run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from statefold.queries.catalog import JOBS
from statefold.queries.sql_views import with_shared_views
from tests.compare import physical_plan, normalize_result, run_sql
from tests.odd_data import generate_edge_case_tables
from tests.samples import write_dataset


class JobRun(NamedTuple):
    result: pa.Table
    plan: str


@pytest.fixture(scope="package")
def folders(test_data, tmp_path_factory) -> dict[str, str]:
    return {
        "generated": str(test_data / "sf0.01"),
        "odd": write_dataset(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="package")
def runs(request, spark, large_scale_spark, folders):
    def run_job(job: str, dataset: str) -> JobRun:
        result = JOBS[job](
            large_scale_spark if dataset == "odd" else spark, folders[dataset]
        )
        return JobRun(normalize_result(result), physical_plan(result))

    tests = [item for item in request.session.items if "run" in item.fixturenames]
    required_runs = dict.fromkeys(
        (t.callspec.params["job"], t.callspec.params["dataset"]) for t in tests
    )
    # Run streaming jobs serially, because starting one temporarily overrides session settings.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        (job, dataset): (
            stream_pool if job.startswith("stream") else batch_pool
        ).submit(run_job, job, dataset)
        for job, dataset in required_runs
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["generated", "odd", "empty"])
def dataset(request) -> str:
    return request.param


@pytest.fixture
def run(runs, job, dataset) -> JobRun:
    return runs[job, dataset].result()


@pytest.fixture
def result(run) -> pa.Table:
    return run.result


@pytest.fixture
def exact(folders, dataset):
    """Return a function that runs DuckDB SQL on the dataset, with the shared views in scope."""
    return lambda query: run_sql(with_shared_views(query), folders[dataset])
