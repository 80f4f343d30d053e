"""Standalone join and union steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators import joins
from airside.operators.projections import nan_to_null, select_existing
from airside.operators.tiled_joins import salted_merge
from airside.plans.cases.cleaning import load_clean_cases
from airside.plans.cases.summaries import focus_cases
from airside.plans.prices.cleaning import load_plausible_quotes
from airside.plans.prices.summaries import monthly_prices, price_statistics
from airside.sources.buckets import BucketSpec
from airside.sources.landing import read_landed
from airside.sources.warehouse import Warehouse

MANUAL_TABLES = ("watchlist", "company_fixes", "manual_ratings")
CATALOGUE_COLUMNS = ("company_name", "airport", "report_id", "workbook_id")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the watchlist to the manual ratings on company name."""
    ratings = nan_to_null(read_landed(spark, data_dir, "manual_ratings")).drop(
        "entered_at"
    )
    return salted_merge(
        read_landed(spark, data_dir, "watchlist"), ratings, ["company_name"]
    )


def outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the flight reports and traffic workbooks on company name."""
    reports = read_landed(spark, data_dir, "flight_reports").drop("template_json")
    workbooks = read_landed(spark, data_dir, "traffic_workbooks").drop("file_bytes")
    return salted_merge(reports, workbooks, ["company_name"], "full")


def inner_join(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Inner join the watchlist to the price statistics on ticker.

    Writes the tables ``watched_companies`` and ``price_statistics``, bucketed identically by
    ticker and a salt that mitigates skew. Joins on those two keys, including this one, need no
    shuffle.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    statistics = price_statistics(load_plausible_quotes(spark, data_dir))
    watchlist = read_landed(spark, data_dir, "watchlist")
    salted, replicated = joins.with_salts(
        watchlist, statistics, ["ticker"], "company_name", "salt"
    )
    buckets = BucketSpec(
        ["ticker", "salt"], int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    watchlist = warehouse.replace_table("watched_companies", salted, buckets)
    statistics = warehouse.replace_table("price_statistics", replicated, buckets)
    return watchlist.join(statistics.hint("merge"), buckets.keys).drop("salt")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ticker's monthly price to the focus countries' month-end case counts."""
    prices = monthly_prices(load_plausible_quotes(spark, data_dir))
    cases = focus_cases(load_clean_cases(spark, data_dir))
    month_end_cases = cases.filter("case_date = last_day(case_date)")
    # Safe to broadcast: there is at most one row per month.
    broadcast_cases = F.broadcast(
        month_end_cases.withColumnRenamed("case_date", "month_end")
    )
    return prices.join(broadcast_cases, "month_end", "left")


def lookup_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply country corrections to the watchlist, keeping replaced values in ``old_country``."""
    watchlist = read_landed(spark, data_dir, "watchlist")
    corrections = _load_country_corrections(spark, data_dir)
    return joins.lookup_override(
        watchlist,
        corrections,
        ["company_name"],
        "country",
        "old_country",
        spread_by="ticker",
    )


def patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's country after upserting the corrections into the watchlist."""
    watchlist = read_landed(spark, data_dir, "watchlist").drop("ticker")
    return joins.patch_rows(
        watchlist, _load_country_corrections(spark, data_dir), ["company_name"]
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the company names from the manually maintained tables, keeping duplicates."""
    return joins.union_by_name(
        *(
            read_landed(spark, data_dir, name).selectExpr(
                "company_name", f"'{name}' AS table_name"
            )
            for name in MANUAL_TABLES
        )
    )


def union_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union report and workbook metadata by column name, filling missing columns with null."""
    documents = (
        select_existing(read_landed(spark, data_dir, name), CATALOGUE_COLUMNS)
        for name in ("flight_reports", "traffic_workbooks")
    )
    return joins.union_by_name(*documents, widen=True)


def _load_country_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    fixes = read_landed(spark, data_dir, "company_fixes")
    return fixes.selectExpr("company_name", "new_country AS country").dropna()
