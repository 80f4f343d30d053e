"""Data quality checks that run on all three raw feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.numbers import PLAIN_DECIMAL
from airside.operators import profiling
from airside.operators.joins import union_by_name
from airside.plans.cases.cleaning import case_date, population
from airside.plans.flights.repair import flight_date
from airside.plans.prices.cleaning import PRICE_COLUMNS, price_date
from airside.sources.landing import read_landed

FEEDS = ("flight_days", "price_rows", "case_counts")


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's row count, and each column's type and number of missing values."""
    return _for_each_feed(spark, data_dir, lambda _, df: profiling.profile_table(df))


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the feeds."""
    return _for_each_feed(
        spark, data_dir, lambda _, df: profiling.estimate_distinct(df)
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string values that would fail a strict cast to a date or number."""
    rules_by_feed = {
        "flight_days": {"flight_date": flight_date().isNotNull()},
        "price_rows": {
            "price_date": price_date().isNotNull(),
            **{
                name: F.col(name).rlike(PLAIN_DECIMAL)
                for name in (*PRICE_COLUMNS, "volume")
            },
        },
        "case_counts": {
            "case_date": case_date().isNotNull(),
            "population": population().isNotNull(),
        },
    }
    return _for_each_feed(
        spark,
        data_dir,
        lambda name, df: profiling.cast_failures(df, rules_by_feed[name], "row_id"),
    )


def _for_each_feed(
    spark: SparkSession, data_dir: str, check: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    results = {name: check(name, read_landed(spark, data_dir, name)) for name in FEEDS}
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return union_by_name(*tagged_dfs)
