"""Marts that join several subject areas, and the pipeline runs that rebuild them."""

from airside.plans.marts.charts import (
    flights_vs_covid,
    focus_chart_table,
    price_vs_covid,
)
from airside.plans.marts.impact import (
    co2_per_flight,
    covid_correlation,
    daily_impact_panel,
    flights_covid_regression,
    monthly_impact,
)
from airside.plans.marts.lockdowns import lockdown_impact
from airside.plans.marts.restatements import mart_restatements
from airside.plans.marts.runs import ingest_run_all, mart_refresh, warehouse_catch_up
from airside.plans.marts.summary import airport_summary, join_key_audit

__all__ = [
    "airport_summary",
    "co2_per_flight",
    "covid_correlation",
    "daily_impact_panel",
    "flights_covid_regression",
    "flights_vs_covid",
    "focus_chart_table",
    "ingest_run_all",
    "join_key_audit",
    "lockdown_impact",
    "mart_refresh",
    "mart_restatements",
    "monthly_impact",
    "price_vs_covid",
    "warehouse_catch_up",
]
