"""Test that a table is rebuilt exactly when its source files, parameters or input tables change."""

import os
from pathlib import Path

import pytest

from airside.sources import lineage
from airside.sources.landing import read_landed
from airside.sources.lineage import DerivedTable, rebuild_outdated_stages, stages
from airside.sources.warehouse import Warehouse
from tests.support.builders import land


@stages("names", sources=["watchlist"])
def stage_names(spark, data_dir, warehouse=None, suffix=""):
    df = read_landed(spark, data_dir, "watchlist").selectExpr(
        f"company_name || '{suffix}' name"
    )
    return warehouse.replace_table("names", df)


@stages("fixes", sources=["company_fixes"])
def stage_fixes(spark, data_dir, warehouse=None):
    return warehouse.replace_table(
        "fixes", read_landed(spark, data_dir, "company_fixes")
    )


SIZE_TABLE = DerivedTable(
    "size", lambda names: names.groupBy().count(), reads=["names"]
)
SOURCE_CHANGED_REASONS = {"names": "source watchlist changed"}


@pytest.fixture
def landing(tmp_path):
    land(tmp_path / "landing", "company_fixes", [])
    return land(tmp_path / "landing", "watchlist", [("A", None, None)])


@pytest.fixture
def refresh(warehouse, landing):
    def run_refresh(landing_dir=landing, **params):
        reopened = Warehouse(warehouse.spark, warehouse.root)
        return rebuild_outdated_stages(
            [stage_names, stage_fixes], reopened, landing_dir, **params
        )

    assert run_refresh() == {"names": "absent", "fixes": "absent"}
    return run_refresh


def test_older_file_of_same_size_triggers_rebuild(landing, refresh):
    os.utime(Path(landing, "watchlist.parquet", "part-0.parquet"), (1000, 1000))
    assert refresh() == SOURCE_CHANGED_REASONS


def test_emptied_source_triggers_rebuild_but_archived_source_does_not(
    warehouse, refresh, tmp_path
):
    assert refresh(str(tmp_path)) == {}
    (tmp_path / "watchlist.parquet").mkdir()
    assert (
        refresh(str(tmp_path)) == SOURCE_CHANGED_REASONS
        and warehouse.row_count("names") == 0
    )


def test_table_without_lineage_metadata_is_rebuilt(spark, warehouse, refresh):
    warehouse.replace_table("names", spark.range(3))
    assert refresh() == {"names": "inputs unknown"}


def test_file_landed_during_build_is_detected_on_next_refresh(
    spark, warehouse, landing
):
    @stages("names", sources=["watchlist"])
    def stage_with_late_file(spark, data_dir, warehouse=None, suffix=""):
        staged_df = stage_names.__wrapped__(spark, data_dir, warehouse, suffix)
        land(landing, "watchlist", [("Late", None, None)])
        return staged_df

    stage_with_late_file(spark, landing, warehouse)
    assert (
        rebuild_outdated_stages([stage_names], warehouse, landing)
        == SOURCE_CHANGED_REASONS
    )


def test_code_change_rebuilds_staged_and_derived_tables_once(
    warehouse, refresh, monkeypatch
):
    SIZE_TABLE.catch_up(warehouse)
    monkeypatch.setattr(lineage, "code_digest", lambda function: "upgraded")
    assert (SIZE_TABLE.catch_up(warehouse), SIZE_TABLE.catch_up(warehouse)) == (
        "code changed",
        None,
    )
    assert (refresh(), refresh()) == (
        {"names": "code changed", "fixes": "code changed"},
        {},
    )
