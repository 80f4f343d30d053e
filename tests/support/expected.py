"""Compute each job's expected result for a landing directory without using Spark."""

import importlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from airside.jobs import PACKAGES
from tests.support import plain_files, plain_pages, plain_workbooks

# SQL queries read these views instead of raw documents. Each maps to the job that defines it.
_STAGED_TABLE_QUERIES = {
    "staged_directory": "company_directory",
    "staged_history": "price_history_extract",
    "staged_indicators": "environment_indicators",
    "staged_profiles": "profile_extract",
    "staged_ratings": "esg_ratings",
    "staged_traffic": "monthly_traffic",
}
_DOCUMENT_INPUTS = (
    "landed_pages",
    "landed_files",
    "traffic_workbooks",
    "company_fixes",
    "manual_ratings",
)

SQL = {
    name: statement
    for package in PACKAGES
    for name in package.__all__
    if (
        statement := vars(importlib.import_module(f"{package.__name__}.sql")).get(
            name.upper()
        )
    )
}
BRUTE_FORCE = {
    name: getattr(module, name)
    for package in PACKAGES
    for name in package.__all__
    for module in (plain_files, plain_pages, plain_workbooks)
    if hasattr(module, name)
}
