"""Standalone projection and filter steps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators import duplicates, filters, projections
from airside.plans.cases.cleaning import (
    AGGREGATE_LOCATIONS,
    CONTENT_COLUMNS,
    MIN_NON_NULL_TOTALS,
    load_case_feed,
)
from airside.plans.flights.repair import COUNT_COLUMNS, parse_flight_dates
from airside.sources.landing import read_landed


def select_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Select the given columns from the case feed. Unknown columns raise an error."""
    return load_case_feed(spark, data_dir).select(*columns)


def conform_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the leading columns of the price rows and rename them by position."""
    columns = ["row_id", "ticker", "day", "open", "high", "low", "close"]
    return projections.conform_by_position(
        read_landed(spark, data_dir, "price_rows"), columns
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unusable ``volume`` and the last column (``scraped_at``) from the price rows."""
    return projections.drop_columns(
        read_landed(spark, data_dir, "price_rows"), "volume", -1
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the watchlist's columns to avoid name collisions with the company directory."""
    watchlist = read_landed(spark, data_dir, "watchlist")
    renamed = projections.rename_columns(watchlist, {"ticker": "symbol"})
    return projections.add_prefix(renamed, "watched_", keys=["company_name"])


def tag_constant(
    spark: SparkSession, data_dir: str, origin: str = "manual"
) -> DataFrame:
    """Add a constant ``origin`` column to the manual scores for a union with other sources."""
    ratings = projections.nan_to_null(read_landed(spark, data_dir, "manual_ratings"))
    return ratings.select(
        "entry_id", "company_name", "esg_score", F.lit(origin).alias("origin")
    )


def filter_compare(
    spark: SparkSession, data_dir: str, since: date = date(2020, 3, 1)
) -> DataFrame:
    """Keep flight rows with departures on or after ``since`` (default: start of the pandemic)."""
    daily_flights = parse_flight_dates(
        read_landed(spark, data_dir, "flight_days")
    ).drop("received_at")
    return daily_flights.filter(
        (F.col("flight_date") >= since) & (F.col("departures") > 0)
    )


def filter_not_equal(
    spark: SparkSession, data_dir: str, continent: str = "Europe"
) -> DataFrame:
    """Exclude one continent from the case feed, keeping rows with a null continent."""
    feed = load_case_feed(spark, data_dir).drop("received_at")
    return filters.exclude_values(feed, "continent", [continent])


def filter_membership(
    spark: SparkSession, data_dir: str, locations: Sequence[str] = AGGREGATE_LOCATIONS
) -> DataFrame:
    """Exclude ``locations`` (default: the aggregate locations) from the case feed."""
    feed = load_case_feed(spark, data_dir).drop("received_at")
    return filters.exclude_values(feed, "location_name", locations)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flight rows with null departures or arrivals."""
    return (
        read_landed(spark, data_dir, "flight_days")
        .drop("received_at")
        .dropna(subset=COUNT_COLUMNS)
    )


def drop_sparse_groups(
    spark: SparkSession, data_dir: str, min_totals: int = MIN_NON_NULL_TOTALS
) -> DataFrame:
    """Drop all rows for locations with fewer than ``min_totals`` non-null case totals."""
    feed = load_case_feed(spark, data_dir).drop("received_at")
    return filters.drop_sparse_groups(
        feed, ["location_name"], "total_cases", min_totals, "row_id"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the case feed on its content columns, keeping the lowest ``row_id``."""
    feed = load_case_feed(spark, data_dir).drop("received_at")
    return duplicates.distinct_rows(feed, CONTENT_COLUMNS, "row_id")
