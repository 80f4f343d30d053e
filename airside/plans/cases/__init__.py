"""Jobs for the COVID case feed: cleaning, profiling, revisions and summaries."""

from airside.plans.cases.cleaning import covid_clean
from airside.plans.cases.inspection import (
    coverage_by_group,
    duplicate_rows,
    forward_fill,
    nulls_by_group,
)
from airside.plans.cases.revisions import case_revision_upsert
from airside.plans.cases.summaries import (
    cases_per_million,
    covid_summary,
    covid_summary_yearly,
)

__all__ = [
    "case_revision_upsert",
    "cases_per_million",
    "coverage_by_group",
    "covid_clean",
    "covid_summary",
    "covid_summary_yearly",
    "duplicate_rows",
    "forward_fill",
    "nulls_by_group",
]
