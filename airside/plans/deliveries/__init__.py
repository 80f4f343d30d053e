"""Ingestion of CSV files delivered by other teams, and SQL database import and export."""

from airside.plans.deliveries.cleaning import covid_files_clean
from airside.plans.deliveries.drift import csv_type_infer, select_existing
from airside.plans.deliveries.readers import (
    covid_source_select,
    csv_scan,
    melt_indicator_years,
    transpose_records,
)

__all__ = [
    "covid_files_clean",
    "covid_source_select",
    "csv_scan",
    "csv_type_infer",
    "melt_indicator_years",
    "select_existing",
    "transpose_records",
]
