"""Summaries of the cleaned closing prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.numbers import six_decimals
from airside.operators.aggregates import group_stats, total
from airside.operators.duplicates import get_latest_per_key
from airside.plans.prices.cleaning import load_clean_prices, load_plausible_quotes
from airside.sources.warehouse import Warehouse

# The last year before the pandemic, used as the baseline for later prices.
BASE_YEAR = 2019


def monthly_prices(prices: DataFrame) -> DataFrame:
    """Compute the average close per ticker and month.

    Null closes are treated as the ticker's mean, so the input does not need to be imputed first.
    """
    monthly_df = prices.groupBy(
        "ticker", F.last_day("price_date").alias("month_end")
    ).agg(
        total("close_price").alias("total"),
        F.count("close_price").alias("closes"),
        F.count("*").alias("quotes"),
    )
    ticker_window = Window.partitionBy("ticker")
    ticker_mean = F.try_divide(
        F.sum("total").over(ticker_window), F.sum("closes").over(ticker_window)
    )
    return monthly_df.withColumn("mean", ticker_mean).selectExpr(
        "ticker",
        "month_end",
        "(total + (quotes - closes) * mean) / quotes AS share_price",
        "if(mean IS NULL, 0, quotes) AS price_count",
    )


def price_statistics(prices: DataFrame) -> DataFrame:
    """Compute the mean, max and min close per ticker. Mean imputation does not affect these."""
    return group_stats(prices, ["ticker"], "close_price", "share_price")


def get_daily_closes(prices: DataFrame) -> DataFrame:
    """Return the last scraped non-null close for each ticker and date."""
    closes_df = prices.select("ticker", "price_date", "row_id", "close_price").dropna()
    return get_latest_per_key(closes_df, ["ticker", "price_date"], ["row_id"]).drop(
        "row_id"
    )


def share_price_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the average cleaned close per ticker and month to the table ``agg_share_price``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    monthly_df = monthly_prices(load_plausible_quotes(spark, data_dir))
    return warehouse.replace_table("agg_share_price", monthly_df)


def share_price_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time mean, max and min cleaned close per ticker."""
    return price_statistics(load_plausible_quotes(spark, data_dir))


def share_price_change(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute each ticker's decline from its base-year mean and the date it recovered."""
    close = F.col("close_price")
    price_date = F.col("price_date")
    # There is one close per day, so the window partition size is bounded by the date range.
    ticker_window = Window.partitionBy("ticker")
    later_closes_df = (
        get_daily_closes(load_clean_prices(spark, data_dir))
        .withColumn(
            "base_price",
            F.avg(F.when(F.year(price_date) == base_year, close)).over(ticker_window),
        )
        .filter(F.isnotnull("base_price") & (F.year(price_date) > base_year))
        .withColumn(
            "trough_date",
            F.min_by(price_date, F.struct(six_decimals(close), price_date)).over(
                ticker_window
            ),
        )
    )
    base_price = F.col("base_price")
    trough_date = F.col("trough_date")
    has_recovered = (price_date > trough_date) & (
        six_decimals(close) >= six_decimals(base_price)
    )
    trough_price = F.max(F.when(price_date == trough_date, close))
    last_price = F.max_by(close, price_date)
    divisor = F.when(six_decimals(base_price) != 0, base_price)
    return later_closes_df.groupBy("ticker", base_price).agg(
        trough_price.alias("trough_price"),
        F.max(trough_date).alias("trough_date"),
        last_price.alias("last_price"),
        (trough_price / divisor - 1).alias("trough_change"),
        (last_price / divisor - 1).alias("last_change"),
        F.min(F.when(has_recovered, price_date)).alias("recovery_date"),
    )
