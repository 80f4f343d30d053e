"""Monthly traffic workbooks: amount extraction, edition merging and reconciliation checks."""

from airside.plans.traffic.amounts import monthly_traffic, xlsx_range_scan
from airside.plans.traffic.checks import (
    pivot_series,
    traffic_dirty,
    traffic_dirty_clean,
    traffic_group_check,
)
from airside.plans.traffic.editions import traffic_edition_merge

__all__ = [
    "monthly_traffic",
    "pivot_series",
    "traffic_dirty",
    "traffic_dirty_clean",
    "traffic_edition_merge",
    "traffic_group_check",
    "xlsx_range_scan",
]
