"""Summaries of the cleaned case counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.operators.reshape import pivot_series, pivot_years
from airside.plans.cases.cleaning import load_clean_cases
from airside.plans.focus import FOCUS, FocusCompany, case_columns
from airside.sources.warehouse import Warehouse

YEARS = (2020, 2021)


def focus_cases(cases: DataFrame, focus: Sequence[FocusCompany] = FOCUS) -> DataFrame:
    """Pivot daily new cases into one column per focus country. Duplicates fail the job."""
    return pivot_series(
        cases, ["case_date"], "country", "new_cases", case_columns(focus)
    )


def aggregate_yearly_cases(cases: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Sum each country's new cases into one column per year."""
    return pivot_years(cases, ["country"], "case_date", "new_cases", years, "cases_")


def aggregate_monthly_cases(cases: DataFrame) -> DataFrame:
    """Aggregate new cases, mean stringency index and reported days by country and month."""
    return cases.groupBy("country", F.last_day("case_date").alias("month_end")).agg(
        F.sum("new_cases").alias("month_cases"),
        F.avg("stringency_index").alias("mean_stringency"),
        F.count("*").alias("case_days"),
    )


def covid_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    focus: Sequence[FocusCompany] = FOCUS,
) -> DataFrame:
    """Pivot daily new cases by focus country and overwrite the ``agg_covid`` table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    daily_df = focus_cases(load_clean_cases(spark, data_dir), focus)
    return warehouse.replace_table("agg_covid", daily_df)


def covid_summary_yearly(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Sum each country's new cases per year. A year without rows is null."""
    return aggregate_yearly_cases(load_clean_cases(spark, data_dir), years)


def cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily and rolling seven-day new cases per million inhabitants."""
    week_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("case_date"))
        .rangeBetween(-6, 0)
    )
    return load_clean_cases(spark, data_dir).select(
        "country",
        "case_date",
        F.try_divide("new_cases", "population_mio").alias("daily_per_million"),
        F.count("*").over(week_window).cast("int").alias("week_days"),
        F.try_divide(F.sum("new_cases").over(week_window), "population_mio").alias(
            "week_per_million"
        ),
    )
