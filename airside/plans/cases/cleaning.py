"""Clean the COVID case feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.dates import parse_date
from airside.functions.text import null_non_numeric
from airside.operators.duplicates import distinct_rows, get_latest_per_key
from airside.operators.filters import count_non_null, exclude_values
from airside.operators.imputation import forward_fill_series
from airside.operators.ordering import order_by_id, forward_fill
from airside.operators.projections import keep_parsed, nan_to_null
from airside.operators.spread import Spread
from airside.sources.landing import read_landed
from airside.sources.lineage import stages
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint

MEASURES = ("total_cases", "new_cases", "stringency_index")
CONTENT_COLUMNS = ("location_name", "continent", "case_date", *MEASURES, "population")
LABEL_COLUMNS = ("location_name", "continent", "population")
FORWARD_FILL_COLUMNS = ("total_cases", "stringency_index", "population")
DATE_FORMATS = ("yyyy-MM-dd", "yyyy.MM.dd", "dd.MM.yyyy")

# Locations in the feed that aggregate multiple countries.
AGGREGATE_LOCATIONS = (
    "World",
    "Africa",
    "Asia",
    "Europe",
    "North America",
    "South America",
    "Oceania",
    "European Union",
    "International",
    "High income",
    "Low income",
    "Lower middle income",
    "Upper middle income",
)

# A country with fewer non-null totals than this is too sparse for time series analysis.
MIN_NON_NULL_TOTALS = 400


def case_date() -> Column:
    """Parse the ``case_date`` string, returning null for invalid dates."""
    return parse_date("case_date", *DATE_FORMATS)


def population() -> Column:
    """Cast the ``population`` string to double, returning null unless it contains only digits."""
    return null_non_numeric("population").cast("double")


def parse_case_dates(feed: DataFrame) -> DataFrame:
    """Parse ``case_date`` and drop rows with an invalid date."""
    return keep_parsed(feed, "case_date", case_date())


def filter_country_rows(feed: DataFrame) -> DataFrame:
    """Drop rows for continents and other aggregate locations."""
    return exclude_values(feed, "location_name", AGGREGATE_LOCATIONS)


def deduplicate_daily_cases(df: DataFrame) -> DataFrame:
    """Return the latest row per location and day, with date and population parsed.

    Exact duplicates are dropped first, so a redelivered row cannot overwrite a newer revision.
    """
    distinct_df = parse_case_dates(distinct_rows(df, CONTENT_COLUMNS, "row_id"))
    typed_df = distinct_df.withColumn("population", population())
    return get_latest_per_key(typed_df, ["location_name", "case_date"], ["row_id"])


def fill_missing_values(
    daily_df: DataFrame, *extra_cols: str, across_countries: bool = False
) -> DataFrame:
    """Fill missing values and select the cleaned table's columns plus any ``extra_cols``."""
    if across_countries:
        daily_df = forward_fill(
            order_by_id(checkpoint(daily_df), "row_id"), FORWARD_FILL_COLUMNS
        )
    else:
        daily_df = forward_fill_series(
            daily_df, ["location_name"], "case_date", FORWARD_FILL_COLUMNS
        )
    return daily_df.selectExpr(
        "location_name AS country",
        "continent",
        "case_date",
        "total_cases",
        "coalesce(new_cases, 0) AS new_cases",
        "stringency_index",
        "population",
        "population / 1e6 AS population_mio",
        *extra_cols,
    )


def clean_cases(
    feed: DataFrame,
    min_totals: int = MIN_NON_NULL_TOTALS,
    fill_across_countries: bool = False,
    bundled: bool = False,
) -> DataFrame:
    """Return one row per country and day, excluding sparse countries and filling missing values.

    Values are forward-filled per country, or in file order with ``fill_across_countries``.
    ``bundled`` reduces the shuffle cost of a very large feed, unless only a few countries are used.
    """
    country_df = filter_country_rows(feed).drop("received_at")
    non_null_counts = count_non_null(country_df, ["location_name"], "total_cases")
    sparse_countries = non_null_counts.filter(F.col("value_count") < min_totals)
    partitioning = Spread.of(
        country_df, ["location_name"], LABEL_COLUMNS if bundled else ()
    )

    def deduplicate_and_drop_sparse(df: DataFrame) -> DataFrame:
        # Deduplication leaves one row per country and day, and the join and fill share a shuffle.
        return deduplicate_daily_cases(df).join(
            sparse_countries, "location_name", "left_anti"
        )

    if fill_across_countries:
        return fill_missing_values(
            partitioning.apply(deduplicate_and_drop_sparse, country_df),
            across_countries=True,
        )
    return partitioning.apply(
        lambda df: fill_missing_values(deduplicate_and_drop_sparse(df)), country_df
    )


def load_case_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw case feed, replacing NaN with null."""
    return nan_to_null(read_landed(spark, data_dir, "case_counts"))


def load_clean_cases(
    spark: SparkSession, data_dir: str, min_totals: int = MIN_NON_NULL_TOTALS
) -> DataFrame:
    """Read and clean the raw case feed."""
    return clean_cases(load_case_feed(spark, data_dir), min_totals)


@stages("covid", sources=["case_counts"])
def covid_clean(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_totals: int = MIN_NON_NULL_TOTALS,
) -> DataFrame:
    """Drop aggregates, sparse countries and duplicates from the case feed, and fill missing values.

    Stages the ``covid`` table and quarantines country rows with an invalid date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = load_case_feed(spark, data_dir)
    quarantine_df = (
        filter_country_rows(feed)
        .filter(case_date().isNull())
        .withColumn("reason", F.lit("bad_date"))
    )
    return warehouse.stage(
        "covid", clean_cases(feed, min_totals, bundled=True), quarantine_df
    )
