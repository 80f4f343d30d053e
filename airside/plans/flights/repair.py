"""Clean the daily flight feed and audit the rejected and imputed rows.

The feed is deduplicated to one row per series and day before any other per-series processing.
This caps each series at a century of daily rows, however many duplicates were received.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.dates import parse_date
from airside.operators import gaps
from airside.operators.duplicates import get_latest_per_key
from airside.operators.outliers import (
    iterative_sigma_clip,
    sigma_filter,
    flag_sigma_outliers,
)
from airside.operators.projections import keep_parsed
from airside.operators.spread import Spread
from airside.sources.landing import read_landed
from airside.sources.lineage import stages
from airside.sources.warehouse import Warehouse

SERIES_KEYS = ("company_name", "airport")
DAY_KEYS = (*SERIES_KEYS, "flight_date")
COUNT_COLUMNS = ("departures", "arrivals")
DATE_FORMAT = "dd.MM.yy"


def flight_date() -> Column:
    """Parse the feed's date string, returning null if it is invalid."""
    return parse_date("flight_date", DATE_FORMAT)


def parse_flight_dates(feed: DataFrame) -> DataFrame:
    """Parse ``flight_date`` as a date and drop the rows where it is invalid."""
    return keep_parsed(feed, "flight_date", flight_date())


def latest_days(dated: DataFrame) -> DataFrame:
    """Return the latest row by ``row_id`` for each series and day."""
    return get_latest_per_key(dated, DAY_KEYS, ["row_id"])


def deduplicate_daily_flights(feed: DataFrame) -> DataFrame:
    """Keep the latest row per series and day. Downstream per-series steps reuse this shuffle."""
    parsed = parse_flight_dates(feed.drop("received_at"))
    return latest_days(
        Spread.of(feed, SERIES_KEYS, labels=SERIES_KEYS).gather(
            parsed, shrink=latest_days
        )
    )


def filter_plausible_days(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed and drop days with invalid or outlier counts."""
    return sigma_filter(deduplicate_daily_flights(feed), SERIES_KEYS, COUNT_COLUMNS)


def repair_days(days: DataFrame, series_keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Drop invalid and outlier days, impute gaps with monthly means and add total ``flights``."""
    filled = gaps.fill_gaps_monthly_mean(
        sigma_filter(days, series_keys, COUNT_COLUMNS),
        series_keys,
        "flight_date",
        COUNT_COLUMNS,
    )
    return filled.selectExpr(
        "* EXCEPT (imputed)", "departures + arrivals AS flights", "imputed"
    )


def load_repaired_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily feed from the landing zone and repair it."""
    return repair_days(
        deduplicate_daily_flights(read_landed(spark, data_dir, "flight_days"))
    )


def aggregate_repaired_months(feed: DataFrame) -> DataFrame:
    """Return repaired flight totals per airport and month, keyed by the month-end date."""
    months = gaps.filled_monthly_totals(
        filter_plausible_days(feed), SERIES_KEYS, "flight_date", COUNT_COLUMNS
    )
    return months.selectExpr(*DAY_KEYS, "departures + arrivals AS flights")


def load_repaired_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily feed from the landing zone, repair it and sum it per airport and month."""
    return aggregate_repaired_months(read_landed(spark, data_dir, "flight_days"))


@stages("repaired_flights", sources=["flight_days"])
def daily_flights_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the raw daily feed into a gap-free time series per airport.

    Stages the table ``repaired_flights`` and quarantines rows with an invalid date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_landed(spark, data_dir, "flight_days")
    rejects = feed.filter(flight_date().isNull()).withColumn(
        "reason", F.lit("bad_date")
    )
    return warehouse.stage(
        "repaired_flights", repair_days(deduplicate_daily_flights(feed)), rejects
    )


def sigma_filter_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every feed row rejected by the repair, with the reason and any violated upper bound.

    The rows are quarantined as ``discarded_flight_days``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_landed(spark, data_dir, "flight_days")
    outlier_flags = flag_sigma_outliers(
        deduplicate_daily_flights(feed), SERIES_KEYS, COUNT_COLUMNS
    ).selectExpr("row_id", "reason", "upper_bound", "true AS is_latest")
    reason = (
        F.when(F.col("is_latest"), F.col("reason"))
        .when(flight_date().isNull(), "bad_date")
        .otherwise("superseded")
    )
    rejects = (
        feed.transform(Spread.of(feed, SERIES_KEYS).deal, ["row_id"])
        .join(outlier_flags.hint("merge"), "row_id", "left")
        .filter("is_latest IS NULL OR reason IS NOT NULL")
        .select(
            "row_id",
            *SERIES_KEYS,
            *COUNT_COLUMNS,
            reason.alias("reason"),
            "upper_bound"
        )
    )
    return warehouse.quarantine("discarded_flight_days", rejects)


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates missing from each airport's series, with the gap each belongs to."""
    feed = parse_flight_dates(read_landed(spark, data_dir, "flight_days"))
    return gaps.missing_dates(feed, SERIES_KEYS, "flight_date")


def sigma_clip_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively clip departures per airport at two sigma, so large outliers can't mask small ones."""
    days = deduplicate_daily_flights(
        read_landed(spark, data_dir, "flight_days").drop("arrivals")
    )
    return iterative_sigma_clip(days, SERIES_KEYS, "departures")
