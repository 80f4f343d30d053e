"""Data quality checks for the feeds and the landed pages."""

from airside.plans.quality.feeds import (
    cast_failures,
    profile_distinct_approx,
    profile_table,
)
from airside.plans.quality.ledger import staged_profile, staging_ledger
from airside.plans.quality.pages import html_table_cells, incomplete_pages

__all__ = [
    "cast_failures",
    "html_table_cells",
    "incomplete_pages",
    "profile_distinct_approx",
    "profile_table",
    "staged_profile",
    "staging_ledger",
]
