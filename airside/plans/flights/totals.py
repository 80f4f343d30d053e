"""Aggregate flights per company and month from the daily feed and the monthly workbooks."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.operators.aggregates import monthly_sum
from airside.operators.joins import union_by_name
from airside.operators.reshape import pivot_years
from airside.plans.flights.repair import load_repaired_months
from airside.plans.flights.reports import daily_flights
from airside.plans.traffic.amounts import (
    CATEGORIES,
    is_group_total,
    load_traffic,
    monthly_traffic,
)
from airside.sources.warehouse import Warehouse

COMPANY_MONTH_KEYS = ("company_name", "month_end")

# First date covered by both feeds.
COMMON_START = date(2019, 1, 1)
YEARS = (2019, 2020, 2021)

# The last pre-pandemic year, used as the baseline for later months.
BASE_YEAR = 2019


def aggregate_flights_by_feed(
    daily: DataFrame, traffic: DataFrame, since: date = COMMON_START
) -> DataFrame:
    """Sum both feeds per company and month, as ``daily_flights`` and ``monthly_flights``.

    Non-positive totals become null. The feeds are unioned rather than joined, so they share
    one shuffle.
    """
    group_movements = traffic.filter(
        (F.col("category") == CATEGORIES["flights"]) & is_group_total()
    )
    combined = union_by_name(
        daily.selectExpr(
            "company_name", "last_day(flight_date) AS month_end", "flights"
        ),
        group_movements.selectExpr(
            "company_name", "last_day(month_start) AS month_end", "amount"
        ),
        widen=True,
    )
    totals = {
        "daily_flights": F.sum("flights"),
        "monthly_flights": F.floor(F.sum("amount")),
    }
    return (
        combined.filter(F.col("month_end") >= since)
        .groupBy(*COMPANY_MONTH_KEYS)
        .agg(*(F.when(total > 0, total).alias(name) for name, total in totals.items()))
        .dropna(how="all", subset=list(totals))
    )


def total_flights(daily: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return one total per company and month, preferring the daily feed where available."""
    return aggregate_flights_by_feed(daily, traffic).selectExpr(
        *COMPANY_MONTH_KEYS,
        "coalesce(daily_flights, monthly_flights) AS flights",
        "if(daily_flights IS NULL, 'monthly', 'daily') AS feed",
    )


def aggregate_yearly_flights(
    totals: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Sum monthly totals and pivot them into one column per year."""
    return pivot_years(
        totals, ["company_name"], "month_end", "flights", years, "flights_"
    )


def load_flight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and workbooks from the landing zone and sum flights per company and month."""
    return total_flights(
        load_repaired_months(spark, data_dir), load_traffic(spark, data_dir)
    )


def flight_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate both flight sources per company and month, and write the table ``agg_flights``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace_table("agg_flights", load_flight_totals(spark, data_dir))


def flight_totals_yearly(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Sum each company's flights per year. Years with no data are null."""
    return aggregate_yearly_flights(load_flight_totals(spark, data_dir), years)


def report_flight_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate flights from printed reports and workbooks per company, month and year.

    Stages both sources first, then builds the table ``agg_report_flights`` from the staged data.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staging_jobs = (
        partial(job, spark, data_dir, warehouse)
        for job in (daily_flights, monthly_traffic)
    )
    daily, traffic = run_concurrently(spark, *staging_jobs)
    imputed_days = daily.filter("imputed").withColumnRenamed(
        "flights", "imputed_flights"
    )
    imputed_totals = monthly_sum(
        imputed_days, ["company_name"], "flight_date", ["imputed_flights"]
    )
    year_window = Window.partitionBy("company_name", F.year("month_end"))
    totals = (
        total_flights(daily, traffic)
        .join(imputed_totals, list(COMPANY_MONTH_KEYS), "left")
        .fillna(0, "imputed_flights")
        .withColumn("year_flights", F.sum("flights").over(year_window))
    )
    return warehouse.replace_table("agg_report_flights", totals)


def flight_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily feed against the workbook by month, for companies in both sources."""
    totals = aggregate_flights_by_feed(
        load_repaired_months(spark, data_dir), load_traffic(spark, data_dir)
    )
    daily = F.col("daily_flights")
    monthly = F.col("monthly_flights")
    company_window = Window.partitionBy("company_name")
    has_both = (
        F.least(
            F.count(daily).over(company_window), F.count(monthly).over(company_window)
        )
        > 0
    )
    status = (
        F.when(monthly.isNull(), "daily_only")
        .when(daily.isNull(), "monthly_only")
        .when(daily == monthly, "equal")
        .otherwise("different")
    )
    return (
        totals.withColumn("has_both", has_both)
        .filter("has_both")
        .drop("has_both")
        .withColumns({"difference": daily - monthly, "status": status})
    )


def flight_recovery_index(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compare each month's flights with the same month of the base year and the previous month."""
    flights = F.col("flights")
    month_end = F.col("month_end")
    calendar_month_window = Window.partitionBy("company_name", F.month(month_end))
    company_window = Window.partitionBy("company_name").orderBy(month_end)
    is_consecutive = F.lag(month_end).over(company_window) == F.date_sub(
        F.trunc(month_end, "month"), 1
    )
    base_flights = F.max(F.when(F.year(month_end) == base_year, flights)).over(
        calendar_month_window
    )
    return (
        load_flight_totals(spark, data_dir)
        .withColumn(
            "previous", F.when(is_consecutive, F.lag(flights).over(company_window))
        )
        .withColumn("base_flights", base_flights)
        .filter(F.year(month_end) > base_year)
        .selectExpr(
            *COMPANY_MONTH_KEYS,
            "flights",
            "base_flights",
            "flights / base_flights AS recovery",
            "flights - previous AS month_change",
        )
    )
