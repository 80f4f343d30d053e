"""Audit the changes made by price cleaning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.numbers import row_mean
from airside.operators.outliers import is_above
from airside.plans.prices.cleaning import (
    PRICE_LIMIT,
    PRICE_COLUMNS,
    OHLC_COLUMNS,
    validate_quotes,
    clean_prices,
    cast_valid_quotes,
)
from airside.plans.prices.summaries import get_daily_closes
from airside.sources.landing import read_landed

# Decimal point errors occur on isolated days. A share that closes above the limit for this many
# consecutive days is considered high-priced.
MIN_DAYS_ABOVE_LIMIT = 5


def price_repair_log(
    spark: SparkSession, data_dir: str, limit: float = PRICE_LIMIT
) -> DataFrame:
    """Return every imputed or replaced price with its raw text and the repair rule applied."""
    raw_df = read_landed(spark, data_dir, "price_rows")
    ohlc_values = [F.col(name).try_cast("double") for name in OHLC_COLUMNS]
    is_ohlc = F.col("column_name").isin(*OHLC_COLUMNS)
    repair_rule = (
        F.when(is_ohlc & is_above("stored", limit), "outlier")
        .when(F.isnotnull("stored"), None)
        .when(is_ohlc & ~is_above("row_mean", limit), "row_mean")
        .otherwise("column_mean")
    )
    candidates_df = (
        raw_df.withColumn("row_mean", row_mean(ohlc_values))
        .unpivot(["row_id", "row_mean"], list(PRICE_COLUMNS), "column_name", "raw_text")
        .withColumn("stored", F.col("raw_text").try_cast("double"))
        .withColumn("repair", repair_rule)
        .filter("repair IS NOT NULL")
    )
    cleaned_df = clean_prices(validate_quotes(raw_df), limit)
    new_value = F.map_from_arrays(F.lit(list(PRICE_COLUMNS)), F.array(*PRICE_COLUMNS))[
        F.col("column_name")
    ]
    return cleaned_df.join(candidates_df.hint("merge"), "row_id").select(
        "row_id",
        "ticker",
        "column_name",
        "raw_text",
        new_value.alias("new_value"),
        "repair",
    )


def price_limit_check(
    spark: SparkSession,
    data_dir: str,
    limit: float = PRICE_LIMIT,
    min_days: int = MIN_DAYS_ABOVE_LIMIT,
) -> DataFrame:
    """Return tickers with closes above the limit and flag those that are legitimately high-priced.

    Uses the last scraped close of each day and sets ``is_dear`` if at least ``min_days``
    consecutive closes exceed the limit. Cleaning replaces every close above the limit, so the
    cleaned prices of a flagged ticker should not be used.
    """
    quotes_df = cast_valid_quotes(
        validate_quotes(read_landed(spark, data_dir, "price_rows"))
    )
    exceeds_limit = is_above("close_price", limit)
    # There is one close per day, so the window partition size is bounded by the date range.
    streak_id = F.count_if(~exceeds_limit).over(
        Window.partitionBy("ticker").orderBy("price_date")
    )
    return (
        get_daily_closes(quotes_df)
        .withColumn("run", streak_id)
        .groupBy("ticker", "run")
        .agg(F.count("*").alias("days"), F.count_if(exceeds_limit).alias("days_above"))
        .groupBy("ticker")
        .agg(
            F.sum("days").alias("close_count"),
            F.sum("days_above").alias("above_count"),
            F.max("days_above").alias("longest_run"),
        )
        .filter("above_count > 0")
        .withColumn("is_dear", F.col("longest_run") >= min_days)
    )
