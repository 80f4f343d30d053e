"""Standalone steps that aggregate or reshape raw feeds, for comparison with the cleaned marts."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators import aggregates, reshape
from airside.plans.cases.cleaning import MEASURES, parse_case_dates, load_case_feed
from airside.plans.flights.repair import COUNT_COLUMNS, SERIES_KEYS, parse_flight_dates
from airside.sources.landing import read_landed


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported departures and arrivals by company."""
    feed = read_landed(spark, data_dir, "flight_days")
    return aggregates.group_sum(feed, ["company_name"], COUNT_COLUMNS)


def monthly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported departures and arrivals by company and month."""
    daily_flights = parse_flight_dates(read_landed(spark, data_dir, "flight_days"))
    return aggregates.monthly_sum(
        daily_flights, ["company_name"], "flight_date", COUNT_COLUMNS
    )


def yearly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported new cases by location and year."""
    daily_cases = parse_case_dates(load_case_feed(spark, data_dir))
    return aggregates.yearly_sum(
        daily_cases, ["location_name"], "case_date", ["new_cases"]
    )


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the case feed's measures by location and month."""
    daily_cases = parse_case_dates(load_case_feed(spark, data_dir))
    return aggregates.monthly_mean(
        daily_cases, ["location_name"], "case_date", MEASURES
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum reported departures for each airport."""
    feed = read_landed(spark, data_dir, "flight_days")
    return aggregates.group_stats(feed, SERIES_KEYS, "departures", "departures")


def pivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each airport's reported departures, pivoted to one column per year in the feed."""
    daily_flights = parse_flight_dates(read_landed(spark, data_dir, "flight_days"))
    return reshape.pivot_years(
        daily_flights, SERIES_KEYS, "flight_date", "departures", None, "departures_"
    )


def melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the case feed to one row per input row and measure, keeping nulls."""
    feed = load_case_feed(spark, data_dir)
    return feed.unpivot(
        ["row_id", "location_name"], list(MEASURES), "measure", "amount"
    )
