"""Standalone imputation and outlier handling steps, for inspecting each in isolation."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators import gaps, imputation, outliers
from airside.plans.cases.cleaning import load_case_feed
from airside.plans.flights.repair import (
    COUNT_COLUMNS,
    SERIES_KEYS,
    filter_plausible_days,
    deduplicate_daily_flights,
)
from airside.plans.prices.cleaning import (
    PRICE_LIMIT,
    PRICE_COLUMNS,
    OHLC_COLUMNS,
    validate_quotes,
    cast_valid_quotes,
)
from airside.sources.landing import read_landed


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ``new_cases`` in the case feed with zero."""
    return load_case_feed(spark, data_dir).drop("received_at").fillna(0, "new_cases")


def impute_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a quote's missing OHLC prices with the mean of its non-null OHLC prices."""
    return imputation.impute_row_mean(_load_quotes(spark, data_dir), OHLC_COLUMNS)


def mask_above(
    spark: SparkSession, data_dir: str, limit: float = PRICE_LIMIT
) -> DataFrame:
    """Set OHLC prices above ``limit`` to null."""
    return outliers.mask_above(_load_quotes(spark, data_dir), OHLC_COLUMNS, limit)


def impute_column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the per-ticker column mean."""
    return imputation.impute_column_mean(
        _load_quotes(spark, data_dir), ["ticker"], PRICE_COLUMNS, "row_id"
    )


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep days with positive flight counts within two standard deviations of the airport mean."""
    return filter_plausible_days(read_landed(spark, data_dir, "flight_days"))


def fill_gaps_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each airport's missing days with monthly means, leaving reported counts unchanged."""
    daily_flights = deduplicate_daily_flights(
        read_landed(spark, data_dir, "flight_days")
    )
    return gaps.fill_gaps_monthly_mean(
        daily_flights, SERIES_KEYS, "flight_date", COUNT_COLUMNS
    )


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_valid_quotes(
        validate_quotes(read_landed(spark, data_dir, "price_rows"))
    )
