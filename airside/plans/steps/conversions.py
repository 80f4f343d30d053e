"""Standalone column conversion steps, for comparing converted values with their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions import dates, numbers, text
from airside.operators.aggregates import monthly_mean
from airside.plans.cases.cleaning import (
    case_date,
    parse_case_dates,
    load_case_feed,
    population,
)
from airside.plans.flights.repair import (
    COUNT_COLUMNS,
    SERIES_KEYS,
    parse_flight_dates,
    flight_date,
)
from airside.plans.prices.cleaning import (
    PRICE_COLUMNS,
    validate_quotes,
    cast_valid_quotes,
)
from airside.sources.landing import read_landed

# Risk levels that require follow-up; all others default to "routine".
RISK_ACTIONS = {"High": "monitor", "Severe": "escalate"}


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the risk level of each manual rating to an action."""
    action = text.recode("risk_level", RISK_ACTIONS, default="routine")
    ratings = read_landed(spark, data_dir, "manual_ratings")
    return ratings.select(
        "entry_id", "company_name", "risk_level", action.alias("action")
    )


def split_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each watchlist ticker into symbol and exchange at the first dot."""
    symbol, exchange = text.split_once("ticker", ".")
    watchlist = read_landed(spark, data_dir, "watchlist")
    return watchlist.withColumns({"symbol": symbol, "exchange": exchange}).drop(
        "country"
    )


def strip_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip thousands separators from the case feed's population strings."""
    stripped = text.strip_literal("population", ",").alias("without_commas")
    return read_landed(spark, data_dir, "case_counts").select(
        "row_id", "population", stripped
    )


def split_merged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split report words on spaces to separate counts that were merged into one cell."""
    cells = F.posexplode(text.split_merged_cells("word")).alias("cell_idx", "cell_text")
    return read_landed(spark, data_dir, "report_words").select("*", cells)


def null_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out population strings in the case feed unless they contain only digits."""
    digits = text.null_non_numeric("population").alias("digits")
    return read_landed(spark, data_dir, "case_counts").select(
        "row_id", "population", digits
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flight feed's dates, which use a single format with two-digit years."""
    feed = read_landed(spark, data_dir, "flight_days")
    return feed.select("row_id", "flight_date", flight_date().alias("parsed_date"))


def parse_date_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the case feed's dates, accepting any of three formats."""
    feed = read_landed(spark, data_dir, "case_counts")
    return feed.select("row_id", "case_date", case_date().alias("parsed_date"))


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month and year-month key for each case row with a valid date."""
    return parse_case_dates(read_landed(spark, data_dir, "case_counts")).select(
        "row_id",
        F.year("case_date").alias("case_year"),
        F.month("case_date").alias("case_month"),
        dates.month_key("case_date").alias("month_key"),
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast the prices of valid quotes, failing on non-numeric values validation missed."""
    valid_df = validate_quotes(read_landed(spark, data_dir, "price_rows")).filter(
        "reason IS NULL"
    )
    prices = (
        numbers.cast_numeric(text.null_if_missing(name)).alias(name)
        for name in PRICE_COLUMNS
    )
    return valid_df.select("row_id", *prices)


def derive_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the previous day's total and the population in millions for each case row."""
    return load_case_feed(spark, data_dir).select(
        "row_id",
        (F.col("total_cases") - F.col("new_cases")).alias("previous_total"),
        (population() / 1_000_000).alias("population_mio"),
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each airport's monthly mean flight counts to integers using half-even rounding."""
    daily_flights = parse_flight_dates(read_landed(spark, data_dir, "flight_days"))
    means = monthly_mean(daily_flights, SERIES_KEYS, "flight_date", COUNT_COLUMNS)
    return means.withColumns(
        {name: numbers.round_half_even(name) for name in COUNT_COLUMNS}
    )


def row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the non-null prices of each valid quote."""
    quotes = cast_valid_quotes(
        validate_quotes(read_landed(spark, data_dir, "price_rows"))
    )
    return quotes.select(
        "row_id", "ticker", numbers.row_mean(PRICE_COLUMNS).alias("average")
    )
