"""Jobs for company data: directory, entity resolution, ESG ratings and environmental indicators."""

from airside.plans.companies.directory import (
    company_directory,
    directory_dirty,
    directory_dirty_clean,
    profile_extract,
    search_symbols,
)
from airside.plans.companies.environment import (
    co2_summary,
    environment_indicators,
    environment_trends,
)
from airside.plans.companies.history import profile_history
from airside.plans.companies.identity import company_identity_groups, company_name_match
from airside.plans.companies.ratings import esg_peer_rank, esg_ratings

__all__ = [
    "co2_summary",
    "company_directory",
    "company_identity_groups",
    "company_name_match",
    "directory_dirty",
    "directory_dirty_clean",
    "environment_indicators",
    "environment_trends",
    "esg_peer_rank",
    "esg_ratings",
    "profile_extract",
    "profile_history",
    "search_symbols",
]
