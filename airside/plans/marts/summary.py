"""A summary mart with one row per listed company, and an audit of its join keys."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.operators.joins import lookup, union_by_name
from airside.plans.cases.cleaning import (
    MIN_NON_NULL_TOTALS,
    covid_clean,
    load_clean_cases,
)
from airside.plans.cases.summaries import aggregate_yearly_cases
from airside.plans.companies.directory import company_directory, load_directory
from airside.plans.companies.environment import (
    aggregate_co2_totals,
    environment_indicators,
    load_indicators,
)
from airside.plans.companies.ratings import esg_ratings, load_ratings
from airside.plans.flights.repair import daily_flights_repair, load_repaired_months
from airside.plans.flights.totals import total_flights, aggregate_yearly_flights
from airside.plans.prices.cleaning import (
    PRICE_LIMIT,
    load_plausible_quotes,
    share_price_clean,
)
from airside.plans.prices.summaries import price_statistics
from airside.plans.traffic.amounts import load_traffic, monthly_traffic
from airside.sources.lineage import DerivedTable, rebuild_outdated_stages
from airside.sources.warehouse import Warehouse

# The directory column used as the join key for each source.
JOIN_KEYS = {
    "esg": "company_name",
    "prices": "ticker",
    "cases": "country",
    "flights": "company_name",
    "co2": "company_name",
}

# Staging jobs, in the same order as the fields of CleanTables.
STAGING_JOBS = (
    company_directory,
    esg_ratings,
    environment_indicators,
    share_price_clean,
    covid_clean,
    daily_flights_repair,
    monthly_traffic,
)


@dataclass(frozen=True)
class CleanTables:
    """The cleaned tables that the marts are built from.

    ``flights`` may be daily or monthly. ``prices`` may or may not be imputed with ticker means.
    """

    directory: DataFrame
    ratings: DataFrame
    indicators: DataFrame
    prices: DataFrame
    cases: DataFrame
    flights: DataFrame
    traffic: DataFrame


def load_clean_tables(
    spark: SparkSession,
    data_dir: str,
    limit: float = PRICE_LIMIT,
    min_totals: int = MIN_NON_NULL_TOTALS,
) -> CleanTables:
    """Load the landed sources with only the cleaning the marts need, without staging them."""
    loaders = (
        load_directory,
        load_ratings,
        load_indicators,
        partial(load_plausible_quotes, limit=limit),
        partial(load_clean_cases, min_totals=min_totals),
        load_repaired_months,
        load_traffic,
    )
    return CleanTables(
        *run_concurrently(spark, *(partial(load, spark, data_dir) for load in loaders))
    )


def aggregate_sources_by_join_key(tables: CleanTables) -> dict[str, DataFrame]:
    """Aggregate each source to one row per join key value."""
    return {
        "esg": tables.ratings.select("company_name", "esg_score"),
        "prices": price_statistics(tables.prices),
        "cases": aggregate_yearly_cases(tables.cases),
        "flights": aggregate_yearly_flights(
            total_flights(tables.flights, tables.traffic)
        ),
        "co2": aggregate_co2_totals(tables.indicators),
    }


def summarise_companies(tables: CleanTables) -> DataFrame:
    """Join every source's metrics to the directory rows whose ticker has prices.

    Many rows may share a country, a ticker or a name, so the hot keys of all three are salted.
    """
    sources = aggregate_sources_by_join_key(tables)
    company_metrics = (
        sources["esg"]
        .join(sources["flights"], "company_name", "full")
        .join(sources["co2"], "company_name", "full")
    )
    metric_columns = [
        name for source in sources.values() for name in source.columns[1:]
    ]
    salted_lookup = partial(lookup, spread_by="listing", keyed_like=tables.directory)
    return (
        tables.directory.withColumn("listing", F.hash("*"))
        .transform(salted_lookup, sources["prices"], ["ticker"], how="inner")
        .transform(salted_lookup, sources["cases"], ["country"])
        .transform(salted_lookup, company_metrics, ["company_name"])
        .select(*tables.directory.columns, *metric_columns)
    )


SUMMARY = DerivedTable(
    "agg_airport_summary",
    lambda *staged: summarise_companies(CleanTables(*staged)),
    reads=[job.table for job in STAGING_JOBS],
)


def airport_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    use_staged: bool = True,
    limit: float = PRICE_LIMIT,
    min_totals: int = MIN_NON_NULL_TOTALS,
) -> DataFrame:
    """Build ``agg_airport_summary`` from the directory, ratings, prices, cases, flights and CO2.

    If a warehouse is given, its outdated staged tables are rebuilt first and the rest are reused.
    Without one, or if ``use_staged`` is false, the summary is computed directly from the landed
    sources.
    """
    if warehouse and use_staged:
        rebuild_outdated_stages(
            STAGING_JOBS, warehouse, data_dir, limit=limit, min_totals=min_totals
        )
        SUMMARY.catch_up(warehouse)
        return warehouse.read(SUMMARY.table)
    summary = summarise_companies(load_clean_tables(spark, data_dir, limit, min_totals))
    return (warehouse or Warehouse.scratch(spark)).replace_table(SUMMARY.table, summary)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names, tickers and countries found only in the directory or only in a source."""
    tables = load_clean_tables(spark, data_dir)
    directory_keys = tables.directory.select(
        *(F.col(join_key).alias(link_name) for link_name, join_key in JOIN_KEYS.items())
    ).unpivot([], None, "link_name", "key_text")
    source_keys = (
        source.selectExpr(
            f"'{link_name}' AS link_name", f"{JOIN_KEYS[link_name]} AS key_text"
        )
        for link_name, source in aggregate_sources_by_join_key(tables).items()
    )
    all_keys = union_by_name(
        directory_keys.withColumn("is_listed", F.lit(True)),
        union_by_name(*source_keys).withColumn("is_listed", F.lit(False)),
    )
    found_in = F.when(F.every("is_listed"), "directory").when(
        ~F.some("is_listed"), "source"
    )
    return (
        all_keys.groupBy("link_name", "key_text")
        .agg(found_in.alias("found_in"))
        .dropna()
    )
