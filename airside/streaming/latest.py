"""Streaming jobs that maintain the latest values per key, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.projections import nan_to_null
from airside.plans.cases.cleaning import (
    FORWARD_FILL_COLUMNS,
    parse_case_dates,
    population,
)
from airside.plans.companies.directory import (
    FETCH_ORDER,
    PROFILE_FIELDS,
    extract_profile_records,
)
from airside.sources.landing import stream_landed
from airside.sources.warehouse import Warehouse
from airside.streaming.sinks import upsert_stream


def stream_case_latest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each location's latest case total, stringency and population into ``live_cases``.

    Each column takes its latest non-null value by date, so a late-arriving row for an earlier date
    does not overwrite it.
    """

    def latest_non_null(column_name: str) -> Column:
        version = F.when(F.isnotnull(column_name), F.struct("case_date", "row_id"))
        return F.max_by(column_name, version).alias(column_name)

    warehouse = warehouse or Warehouse.scratch(spark)
    latest_cases = (
        parse_case_dates(nan_to_null(stream_landed(spark, data_dir, "case_counts")))
        .withColumn("population", population())
        .groupBy("location_name")
        .agg(
            F.max("case_date").alias("last_date"),
            F.count("*").alias("row_count"),
            *map(latest_non_null, FORWARD_FILL_COLUMNS),
        )
    )
    return upsert_stream(
        latest_cases, warehouse, "live_cases", ["location_name"]
    ).read()


def stream_profile_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each symbol's latest complete company record into ``live_profiles``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    latest_profile = F.max_by(
        F.struct("page_id", *PROFILE_FIELDS), F.struct(*FETCH_ORDER)
    )
    profiles = (
        extract_profile_records(stream_landed(spark, data_dir, "landed_pages"))
        .groupBy("symbol")
        .agg(latest_profile.alias("newest"), F.count("*").alias("fetch_count"))
        .select("symbol", "newest.*", "fetch_count")
    )
    return upsert_stream(profiles, warehouse, "live_profiles", ["symbol"]).read()
