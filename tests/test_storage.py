from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from airside import storage
from airside.concurrency import run_concurrently
from airside.sources.database import Database
from airside.sources.warehouse import Warehouse


def unconfigured_session(master):
    """Return a SparkSession stub with no shared checkpoint directory configured."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_warehouses_and_checkpoints_use_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first.root.startswith(shared_dir) and first.root != second.root
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert urlparse(spark.sparkContext.getCheckpointDir()).path.startswith(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(unconfigured_session(master))
    with pytest.raises(RuntimeError, match="all executors"):
        Database.embedded(unconfigured_session(master))


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
