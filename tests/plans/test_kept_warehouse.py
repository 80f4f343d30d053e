"""Test that an incrementally refreshed warehouse matches a full rebuild."""

import pyarrow.compute as pc
import pytest

from airside.plans.marts import airport_summary
from airside.plans.marts.summary import STAGING_JOBS
from airside.plans.quality import staged_profile
from airside.plans.quality.ledger import ReconciliationError, assert_reconciled
from airside.sources import landing as landing_module
from airside.sources.warehouse import Warehouse

PRICE_TABLES = {"share_prices", "agg_share_price", "agg_airport_summary"}


@pytest.mark.parametrize("staging", STAGING_JOBS, ids=lambda staging: staging.table)
def test_staging_job_declares_sources_and_target(spark, data_dir, staging, monkeypatch):
    sources_read = set()
    original_landed_path = landing_module.landed_path

    def landed_path_spy(landing_dir, table):
        sources_read.add(table)
        return original_landed_path(landing_dir, table)

    monkeypatch.setattr(landing_module, "landed_path", landed_path_spy)
    monkeypatch.setattr(Warehouse, "stage", lambda _, name, *args: name)
    assert staging(spark, data_dir) == staging.table and sources_read == set(
        staging.sources
    )


@pytest.mark.parametrize("figure", ["input_rows", "added_rows", "staged_rows"])
def test_reconciliation_fails_when_row_count_is_off_by_one(outcome, figure):
    ledger_df = outcome("staging_ledger").warehouse.read("staging_ledger")
    with pytest.raises(ReconciliationError):
        assert_reconciled(ledger_df.limit(1).withColumn(figure, ledger_df[figure] + 1))
