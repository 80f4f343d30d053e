"""Pandemic impact on the watchlist companies, and their CO2 emissions per flight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.aggregates import correlation, fit_least_squares
from airside.operators.joins import as_of_join, union_by_name
from airside.operators.spread import Spread
from airside.plans.cases.cleaning import clean_cases, load_case_feed, load_clean_cases
from airside.plans.cases.summaries import aggregate_monthly_cases
from airside.plans.companies.environment import aggregate_co2_totals, load_indicators
from airside.plans.flights.repair import (
    SERIES_KEYS,
    parse_flight_dates,
    latest_days,
    repair_days,
)
from airside.plans.flights.totals import COMPANY_MONTH_KEYS, load_flight_totals
from airside.plans.marts.charts import load_watchlist_prices, with_country_metrics
from airside.plans.prices.cleaning import load_clean_prices
from airside.plans.prices.summaries import get_daily_closes
from airside.sources.landing import read_landed
from airside.storage import materialize

MIN_CORRELATED_MONTHS = 3
MIN_FITTED_DAYS = 30

# Years with both emissions and flight data.
EMISSION_YEARS = (2019, 2020)


def load_watched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum repaired flights across airports for each watchlist company and day.

    The repair, aggregation and join share one shuffle by company. A company that is too large for
    one task is repaired per airport instead.
    """
    flight_feed = read_landed(spark, data_dir, "flight_days").drop("received_at")
    watchlist = read_landed(spark, data_dir, "watchlist")
    company_spread = Spread.of(flight_feed, ["company_name"], labels=SERIES_KEYS)
    series_spread = Spread.of(flight_feed, SERIES_KEYS, labels=SERIES_KEYS)

    def repair_and_aggregate(df: DataFrame) -> DataFrame:
        return (
            repair_days(latest_days(df))
            .filter("flights IS NOT NULL")
            .groupBy("company_name", "flight_date")
            .agg(F.sum("flights").alias("flights"), F.count("*").alias("airport_count"))
            .join(watchlist, "company_name")
        )

    def repair_by_airport(df: DataFrame) -> DataFrame:
        return repair_and_aggregate(series_spread.gather(df, shrink=latest_days))

    return company_spread.apply(
        repair_and_aggregate,
        parse_flight_dates(flight_feed),
        ungathered=repair_by_airport,
    )


def with_daily_cases(
    daily_df: DataFrame, cases: DataFrame, metric_columns: Sequence[str], spread: Spread
) -> DataFrame:
    """Join ``metric_columns`` from ``cases``, which must have at most one row per country and day.

    The join key is country and week. This distributes a hot country across tasks while keeping a
    company's consecutive days together, so they compress well. ``spread`` determines the number of
    partitions for ``daily_df``.
    """
    entries = F.collect_list(F.struct("case_date", F.struct(*metric_columns)))
    cases_by_week = cases.groupBy(
        "country", F.trunc("case_date", "week").alias("week")
    ).agg(F.map_from_entries(entries).alias("by_day"))
    day_metrics = F.try_element_at("by_day", F.col("flight_date"))
    return (
        daily_df.withColumn("week", F.trunc("flight_date", "week"))
        .transform(spread.deal, ["country", "week"])
        .join(cases_by_week, ["country", "week"], "left")
        .select(
            *daily_df.columns,
            *(day_metrics[name].alias(name) for name in metric_columns),
        )
    )


def monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watchlist company's monthly flights and price to monthly cases and stringency."""
    watchlist = read_landed(spark, data_dir, "watchlist")
    flights = load_flight_totals(spark, data_dir)
    prices = load_watchlist_prices(spark, data_dir).select(
        *COMPANY_MONTH_KEYS, "share_price"
    )
    monthly_df = flights.join(prices, list(COMPANY_MONTH_KEYS), "full").join(
        watchlist, "company_name"
    )
    cases = aggregate_monthly_cases(load_clean_cases(spark, data_dir))
    return with_country_metrics(monthly_df, cases, watchlist).selectExpr(
        *COMPANY_MONTH_KEYS,
        "flights",
        "share_price",
        "month_cases",
        "mean_stringency",
        "coalesce(case_days, 0) AS case_days",
    )


def covid_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each company's monthly flights and share price with cases."""
    measures = monthly_impact(spark, data_dir).unpivot(
        ["company_name", "month_cases"], ["flights", "share_price"], "measure", "value"
    )
    keys = ["company_name", "measure"]
    correlations = correlation(
        measures, keys, "value", "month_cases", MIN_CORRELATED_MONTHS
    )
    return correlations.withColumnRenamed("pair_count", "month_count")


def daily_impact_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watchlist company's daily flights to that day's cases and its last known close."""
    daily_flights = materialize(load_watched_days(spark, data_dir), "watched-days")
    closes = get_daily_closes(load_clean_prices(spark, data_dir))
    raw_prices = read_landed(spark, data_dir, "price_rows")
    ticker_spread = Spread.of(
        union_by_name(daily_flights.select("ticker"), raw_prices.select("ticker")),
        ["ticker"],
    )
    with_prices = as_of_join(
        daily_flights, closes, ["ticker"], "flight_date", "price_date", ticker_spread
    )
    cases = load_clean_cases(spark, data_dir)
    return with_daily_cases(
        with_prices, cases, ["new_cases", "stringency_index"], ticker_spread
    ).select(
        "company_name",
        "flight_date",
        "flights",
        "airport_count",
        "new_cases",
        "stringency_index",
        "price_date",
        "close_price",
    )


def flights_covid_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each company's daily flights on the stringency index and log cases per million."""
    cases_per_million = F.expr("try_divide(greatest(new_cases, 0), population_mio)")
    cases = clean_cases(load_case_feed(spark, data_dir), bundled=True)
    metric_columns = ["new_cases", "stringency_index", "population_mio"]
    company_spread = Spread.of(
        read_landed(spark, data_dir, "flight_days"), ["company_name"]
    )
    daily_df = (
        with_daily_cases(
            load_watched_days(spark, data_dir), cases, metric_columns, company_spread
        )
        .filter("population_mio > 0")
        .withColumn("log_cases", F.log1p(cases_per_million))
    )
    fits = fit_least_squares(
        daily_df, ["company_name"], "flights", "stringency_index", "log_cases"
    )
    return fits.filter(F.col("row_count") >= MIN_FITTED_DAYS).withColumnsRenamed(
        {"row_count": "day_count", "coef_1": "stringency_coef", "coef_2": "cases_coef"}
    )


def co2_per_flight(
    spark: SparkSession, data_dir: str, years: Sequence[int] = EMISSION_YEARS
) -> DataFrame:
    """Compute yearly CO2 emissions per flight. The rate is null for a year with missing months."""
    keys = ["company_name", "report_year"]
    co2_by_year = F.map_from_arrays(
        F.lit(list(years)), F.array([f"co2_{year}" for year in years])
    )
    emissions = (
        aggregate_co2_totals(load_indicators(spark, data_dir))
        .select(
            "company_name", F.explode(co2_by_year).alias("report_year", "co2_tonnes")
        )
        .filter("co2_tonnes > 0")
    )
    flights = (
        load_flight_totals(spark, data_dir)
        .withColumn("report_year", F.year("month_end"))
        .groupBy(keys)
        .agg(
            F.sum("flights").alias("flights"),
            F.count("*").cast("int").alias("month_count"),
        )
    )
    rate = F.expr("if(month_count = 12, 1000 * co2_tonnes / flights, NULL)")
    return emissions.join(flights, keys).withColumn("kg_per_flight", rate)
