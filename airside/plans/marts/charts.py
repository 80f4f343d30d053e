"""Tables for the two charts that compare flights and share prices with new COVID cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.aggregates import monthly_sum
from airside.operators.joins import fan_out, lookup
from airside.operators.reshape import pivot_series
from airside.plans.cases.cleaning import load_clean_cases
from airside.plans.cases.summaries import focus_cases
from airside.plans.flights.repair import aggregate_repaired_months
from airside.plans.flights.totals import load_flight_totals, total_flights
from airside.plans.focus import FOCUS, FocusCompany, flight_columns, price_columns
from airside.plans.prices.cleaning import (
    validate_quotes,
    load_plausible_quotes,
    repair_quotes,
)
from airside.plans.prices.summaries import monthly_prices
from airside.plans.traffic.amounts import validate_workbooks, get_current_amounts
from airside.sources.landing import read_landed


def with_country_metrics(
    monthly_df: DataFrame, metrics: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Join ``metrics`` on country and month. Countries with many companies are hot keys."""
    return lookup(
        monthly_df,
        metrics,
        ["country", "month_end"],
        "company_name",
        keyed_like=watchlist,
    )


def new_cases(cases: DataFrame, whole_month: bool = False) -> DataFrame:
    """Return new cases per country on each month's last day, or monthly sums if ``whole_month``."""
    if not whole_month:
        cases = cases.filter("case_date = last_day(case_date)")
    return monthly_sum(cases, ["country"], "case_date", ["new_cases"])


def load_watchlist_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watchlist company to the monthly prices of its ticker."""
    watchlist = read_landed(spark, data_dir, "watchlist")
    prices = monthly_prices(load_plausible_quotes(spark, data_dir))
    return fan_out(watchlist, prices, ["ticker"], spread_by="company_name")


def flights_vs_covid(
    spark: SparkSession, data_dir: str, whole_month: bool = False
) -> DataFrame:
    """Join each company's monthly flights to its country's new cases on the month's last day."""
    countries = read_landed(spark, data_dir, "watchlist").select(
        "company_name", "country"
    )
    flights = load_flight_totals(spark, data_dir).join(
        countries, "company_name", "left"
    )
    cases = new_cases(load_clean_cases(spark, data_dir), whole_month)
    return with_country_metrics(flights, cases, countries).select(
        "company_name", "month_end", "flights", "country", "new_cases"
    )


def price_vs_covid(
    spark: SparkSession, data_dir: str, whole_month: bool = False
) -> DataFrame:
    """Join each watchlist company's monthly price to the new cases on the month's last day."""
    prices = load_watchlist_prices(spark, data_dir)
    cases = new_cases(load_clean_cases(spark, data_dir), whole_month)
    return with_country_metrics(
        prices, cases, read_landed(spark, data_dir, "watchlist")
    ).select(
        "company_name", "ticker", "country", "month_end", "share_price", "new_cases"
    )


def focus_chart_table(
    spark: SparkSession, data_dir: str, focus: Sequence[FocusCompany] = FOCUS
) -> DataFrame:
    """Pivot each focus company's flights, share price and cases into columns, ordered by month."""
    companies = flight_columns(focus)
    tickers = price_columns(focus)
    # Spark always pushes the focus filter down to the case feed, but not to these three sources.
    is_focus = F.col("company_name").isin(*companies.values())
    flight_feed = read_landed(spark, data_dir, "flight_days").filter(is_focus)
    workbooks = read_landed(spark, data_dir, "traffic_workbooks").filter(is_focus)
    raw_prices = read_landed(spark, data_dir, "price_rows").filter(
        F.col("ticker").isin(*tickers.values())
    )
    traffic = get_current_amounts(validate_workbooks(workbooks))
    flights = total_flights(aggregate_repaired_months(flight_feed), traffic)
    prices = monthly_prices(repair_quotes(validate_quotes(raw_prices)))
    cases = focus_cases(load_clean_cases(spark, data_dir), focus)
    month_key = ["month_end"]
    return (
        pivot_series(flights, month_key, "company_name", "flights", companies)
        .join(
            pivot_series(prices, month_key, "ticker", "share_price", tickers),
            month_key,
            "full",
        )
        .join(cases.withColumnRenamed("case_date", "month_end"), month_key, "left")
        .orderBy(month_key)
    )
