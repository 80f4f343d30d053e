"""Test that soft deletes persist across readers and never apply to the wrong rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from airside.sources.warehouse import Warehouse
from airside.sources.withdrawals import StaleDeletionVectorError, Withdrawals
from tests.support.compare import as_tuples
from tests.support.plans import executed_nodes


@pytest.fixture
def folder(tmp_path):
    """Write two Parquet files under a path that needs escaping.

    Their column names deliberately overlap with those of the deletion vectors.
    """
    path = tmp_path / "100% rows é"
    path.mkdir()
    write(path / "a.parquet", range(1500))
    write(path / "b.parquet", range(1500, 3000))
    return path


@pytest.fixture
def reopen(warehouse, folder):
    return lambda: Withdrawals(
        Warehouse(warehouse.spark, warehouse.root), "marks", str(folder)
    )


def write(path, row_ids):
    payloads = [f"wide {n}" for n in row_ids]
    pq.write_table(
        pa.table({"id": list(row_ids), "reason": payloads, "payload": payloads}), path
    )


def ids(df):
    return sorted(row[0] for row in as_tuples(df))


def test_clearing_all_reasons_restores_row_without_modifying_files(
    spark, folder, reopen
):
    original_contents = {file: file.read_bytes() for file in folder.iterdir()}
    assert reopen().remaining().count() == 3000
    reopen().withdraw(
        {"low": spark.range(2000), "high": spark.range(1000, 2990)}, ["id"]
    )
    assert ids(reopen().remaining()) == list(range(2990, 3000))
    assert ids(reopen().withdrawn("low")) == list(range(2000))
    assert reopen().withdrawn("unknown").isEmpty()

    reopen().restore("low", "unknown")
    assert ids(reopen().remaining()) == [*range(1000), *range(2990, 3000)]
    reopen().withdraw({"high": spark.range(2, 3000)}, ["id"])
    reopen().withdraw({"high": spark.range(3, 3000)}, ["id"])
    assert ids(reopen().remaining()) == [0, 1, 2]
    assert {file: file.read_bytes() for file in folder.iterdir()} == original_contents


def test_reader_shuffles_only_deletion_vectors(spark, reopen, many_partitions):
    reopen().withdraw({"low": spark.range(100), "high": spark.range(50, 2000)}, ["id"])
    shuffles = [
        n for n in executed_nodes(reopen().remaining()) if n.nodeName() == "Exchange"
    ]
    assert not any("payload" in str(node.output()) for node in shuffles)


def test_handles_added_and_removed_files(spark, folder, reopen):
    reopen().withdraw({"most": spark.range(1, 3000)}, ["id"])
    write(folder / "c.parquet", [7, 5000])
    (folder / "b.parquet").unlink()
    assert ids(reopen().remaining()) == [0, 7, 5000]


def test_replaced_file_raises_until_deletion_vectors_are_rebuilt(spark, folder, reopen):
    deletions_by_reason = {"most": spark.range(1, 3000)}
    reopen().withdraw(deletions_by_reason, ["id"])
    write(folder / "a.parquet", range(1499, -1, -1))
    os.utime(folder / "a.parquet", (1000, 1000))
    with pytest.raises(StaleDeletionVectorError, match="a.parquet.*most"):
        reopen().remaining()
    reopen().withdraw(deletions_by_reason, ["id"])
    assert ids(reopen().remaining()) == [0]


def test_failed_soft_delete_applies_no_changes(spark, reopen):
    with pytest.raises(AnalysisException):
        reopen().withdraw(
            {"good": spark.range(9), "bad": spark.range(9).toDF("other")}, ["id"]
        )
    assert reopen().remaining().count() == 3000
