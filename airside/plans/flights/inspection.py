"""Profile and inspect the raw daily flight feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators import profiling
from airside.operators.ordering import order_by_id, with_row_numbers
from airside.operators.quantiles import estimate_box_stats
from airside.plans.flights.repair import COUNT_COLUMNS, SERIES_KEYS, flight_date
from airside.sources.landing import read_landed
from airside.sources.warehouse import Warehouse


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion and range of the raw flight counts across the whole feed."""
    stats = profiling.global_stats(
        read_landed(spark, data_dir, "flight_days"), COUNT_COLUMNS
    )
    return stats.withColumnRenamed("column_name", "measure")


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each company's daily counts in one pass, to screen for outliers."""
    return estimate_box_stats(
        read_landed(spark, data_dir, "flight_days"), ["company_name"], COUNT_COLUMNS
    )


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the feed: globally, per company and per airport file."""
    flights = read_landed(spark, data_dir, "flight_days").select("row_id", *SERIES_KEYS)
    partition_keys = {
        "global_pos": [],
        "company_pos": ["company_name"],
        "file_pos": SERIES_KEYS,
    }
    return with_row_numbers(order_by_id(flights, "row_id"), partition_keys)


def sort_by_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the feed sorted by company, airport and date.

    Unparseable dates become null and sort last.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    flights = read_landed(spark, data_dir, "flight_days").select(
        *SERIES_KEYS, flight_date().alias("flight_date"), "row_id", *COUNT_COLUMNS
    )
    sort_keys = [*SERIES_KEYS, F.asc_nulls_last("flight_date"), "row_id"]
    return warehouse.export("flight_days", flights, sort_keys)
