"""Daily flights: extraction, repair, monthly totals and models."""

from airside.plans.flights.inspection import (
    box_stats_approx,
    global_stats,
    row_ordinal,
    sort_by_keys,
)
from airside.plans.flights.models import (
    flight_forecast,
    gap_fill_model,
    recovery_clusters,
)
from airside.plans.flights.refresh import daily_flights_refresh
from airside.plans.flights.regions import report_region_detect
from airside.plans.flights.repair import (
    daily_flights_repair,
    missing_dates,
    sigma_clip_converged,
    sigma_filter_rejects,
)
from airside.plans.flights.reports import daily_flights, region_table_extract
from airside.plans.flights.totals import (
    flight_recovery_index,
    flight_source_reconcile,
    flight_totals,
    flight_totals_yearly,
    report_flight_totals,
)
from airside.plans.flights.trials import flights_dirty, repair_accuracy

__all__ = [
    "box_stats_approx",
    "daily_flights",
    "daily_flights_refresh",
    "daily_flights_repair",
    "flight_forecast",
    "flight_recovery_index",
    "flight_source_reconcile",
    "flight_totals",
    "flight_totals_yearly",
    "flights_dirty",
    "gap_fill_model",
    "global_stats",
    "missing_dates",
    "recovery_clusters",
    "region_table_extract",
    "repair_accuracy",
    "report_flight_totals",
    "report_region_detect",
    "row_ordinal",
    "sigma_clip_converged",
    "sigma_filter_rejects",
    "sort_by_keys",
]
