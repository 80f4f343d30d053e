"""Test that jobs write their tables and snapshots and record rejected input."""

import pytest

from airside.plans.cases import covid_summary
from airside.plans.marts import price_vs_covid
from tests.support.compare import as_tuples

STAGED_TABLES = {
    "company_directory": "airport",
    "daily_flights": "daily_flights",
    "daily_flights_repair": "repaired_flights",
    "monthly_traffic": "monthly_traffic",
    "share_price_clean": "share_prices",
    "esg_ratings": "esg_ratings",
    "covid_clean": "covid",
    "environment_indicators": "airport_env_ind",
    "quote_pages_clean": "page_share_prices",
}
MARTS = {
    "flight_totals": "agg_flights",
    "covid_summary": "agg_covid",
    "share_price_summary": "agg_share_price",
    "airport_summary": "agg_airport_summary",
    "report_flight_totals": "agg_report_flights",
    "profile_history": "airport_history",
    "staging_ledger": "staging_ledger",
}


@pytest.mark.parametrize(
    ("job", "name", "reasons"),
    [
        ("daily_flights_repair", "repaired_flights", {"bad_date"}),
        ("covid_clean", "covid", {"bad_date"}),
        ("share_price_clean", "share_prices", {"bad_date", "bad_price"}),
        ("monthly_traffic", "monthly_traffic", {"unreadable", "unknown_month_name"}),
        (
            "traffic_edition_merge",
            "merged_traffic",
            {"unreadable", "unknown_month_name"},
        ),
        ("pivot_series", "conflicting_traffic", {"several_amounts"}),
        (
            "csv_scan",
            "delivered_prices",
            {"wrong_field_count", "bad_price_date", "bad_open_price"},
        ),
        ("covid_source_select", "covid_files", {"empty_file", "missing_columns"}),
        (
            "covid_files_clean",
            "covid_from_files",
            {"empty_file", "no_location", "bad_date"},
        ),
        ("quote_pages_clean", "page_share_prices", {"bad_date", "bad_price"}),
        (
            "environment_indicators",
            "airport_env_ind",
            {"missing_table", "wrong_row_count"},
        ),
    ],
)
def test_rejected_input_is_quarantined_with_reason(job, name, reasons, outcome):
    rejected_df = outcome(job).warehouse.read(name, "quarantine")
    assert {
        reason.split(":")[0] for (reason,) in as_tuples(rejected_df.select("reason"))
    } >= reasons


@pytest.mark.parametrize(
    ("job", "name", "column", "finding"),
    [
        ("daily_flights", "unreadable_templates", "report_id", 9003),
        ("xlsx_range_scan", "unreadable_workbooks", "company_name", "Odd AG"),
        ("co2_summary", "unreadable_co2", "cell_text", "n/a"),
    ],
)
def test_data_quality_issues_are_reported(job, name, column, finding, outcome):
    assert (finding,) in as_tuples(
        outcome(job).warehouse.read(name, "reports").select(column)
    )


def test_chart_rows_are_sorted_by_month(outcome):
    months = outcome("focus_chart_table").table["month_end"].to_pylist()
    assert months == sorted(months)


def test_whole_month_option_uses_monthly_case_totals(spark, data_dir, outcome):
    impact = outcome("monthly_impact").table.select(
        ["company_name", "month_end", "month_cases"]
    )
    monthly_df = price_vs_covid(spark, data_dir, whole_month=True)
    rows = set(as_tuples(monthly_df.select("company_name", "month_end", "new_cases")))
    assert rows and rows <= set(as_tuples(impact))
