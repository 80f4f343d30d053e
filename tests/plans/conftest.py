"""Run each job once on the edge-case landing directory and share the result across tests."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pytest

from airside.jobs import JOBS
from airside.sources.warehouse import Warehouse


class RunResult(NamedTuple):
    table: pa.Table
    warehouse: Warehouse


@pytest.fixture(scope="package")
def outcome(request, spark, data_dir, tmp_path_factory):
    """Yield a result lookup by job name. Jobs for the selected tests start eagerly, in parallel."""
    root = tmp_path_factory.mktemp("warehouses")

    def run_job(name):
        warehouse = Warehouse(spark, str(root / name))
        accepts_warehouse = "warehouse" in inspect.signature(JOBS[name]).parameters
        result_df = JOBS[name](
            spark, data_dir, *([warehouse] if accepts_warehouse else [])
        )
        return RunResult(result_df.toArrow(), warehouse)

    pool = ThreadPoolExecutor(6)
    submit_job = cache(lambda name: pool.submit(run_job, name))
    for item in request.session.items:
        if hasattr(item, "callspec") and "job" in item.callspec.params:
            submit_job(item.callspec.params["job"])
    yield lambda name: submit_job(name).result()
    pool.shutdown(cancel_futures=True)
