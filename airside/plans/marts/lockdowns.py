"""Impact of each lockdown period on the watchlist companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.joins import fan_out
from airside.operators.periods import (
    PERIOD_COLUMNS,
    find_consecutive_periods,
    with_before_and_during_means,
)
from airside.operators.spread import Spread
from airside.plans.cases.cleaning import load_clean_cases
from airside.plans.flights.repair import load_repaired_flights
from airside.plans.prices.cleaning import load_clean_prices
from airside.sources.landing import read_landed
from airside.storage import checkpoint

# Minimum stringency index at which restrictions count as a lockdown.
LOCKDOWN_STRINGENCY = 60

# Number of days before a lockdown that form its comparison baseline.
BASELINE_DAYS = 28


def find_lockdown_periods(
    cases: DataFrame, min_stringency: float = LOCKDOWN_STRINGENCY
) -> DataFrame:
    """Find each country's periods of consecutive lockdown days and sum the new cases in each."""
    is_lockdown = F.col("stringency_index") >= min_stringency
    aggregations = {"new_cases": F.sum("new_cases")}
    return find_consecutive_periods(
        cases, ["country"], "case_date", is_lockdown, aggregations
    )


def lockdown_impact(
    spark: SparkSession,
    data_dir: str,
    min_stringency: float = LOCKDOWN_STRINGENCY,
    days_before: int = BASELINE_DAYS,
) -> DataFrame:
    """Compare each watchlist company's mean daily flights and close before and during lockdowns.

    Lockdowns are matched on the company's country, and flights are summed across its airports.
    A mean is null if its period has no values.
    """
    lockdowns = find_lockdown_periods(load_clean_cases(spark, data_dir), min_stringency)
    watchlist = read_landed(spark, data_dir, "watchlist")
    periods = checkpoint(
        fan_out(watchlist, lockdowns, ["country"], spread_by="company_name")
    )
    company_spread = Spread.of(
        read_landed(spark, data_dir, "flight_days"), ["company_name"]
    )
    ticker_spread = Spread.of(read_landed(spark, data_dir, "price_rows"), ["ticker"])
    flights = (
        load_repaired_flights(spark, data_dir)
        .transform(company_spread.deal, ["company_name", "flight_date"])
        .groupBy("company_name", "flight_date")
        .agg(F.sum("flights").alias("flights"))
    )
    prices = (
        load_clean_prices(spark, data_dir)
        .transform(ticker_spread.deal, ["ticker", "price_date"])
        .withColumnRenamed("close_price", "price")
    )
    with_flights = with_before_and_during_means(
        periods,
        flights,
        "company_name",
        "flight_date",
        "flights",
        days_before,
        "start_date",
    )
    with_prices = with_before_and_during_means(
        periods, prices, "ticker", "price_date", "price", days_before, "company_name"
    ).select("company_name", "start_date", "price_before", "price_during")
    return with_flights.join(with_prices, ["company_name", "start_date"]).select(
        "company_name",
        "country",
        *PERIOD_COLUMNS,
        "new_cases",
        "flights_before",
        "flights_during",
        "price_before",
        "price_during",
    )
