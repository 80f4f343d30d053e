"""Extract the dividends dropped by price cleaning and compute total returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.operators.aggregates import total
from airside.operators.duplicates import get_latest_per_key
from airside.operators.joins import union_by_name
from airside.operators.projections import keep_parsed
from airside.plans.prices.cleaning import (
    PRICE_COLUMNS,
    is_notice,
    load_clean_prices,
    price_date,
)
from airside.plans.prices.summaries import get_daily_closes
from airside.sources.landing import read_landed

DIVIDEND_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?(?= Dividend\z)"


def extract_dividends(raw_df: DataFrame) -> DataFrame:
    """Return the last scraped ``dividend`` for each ticker and date."""
    amount = F.coalesce(
        *(F.regexp_substr(name, F.lit(DIVIDEND_PATTERN)) for name in PRICE_COLUMNS)
    )
    notices_df = (
        raw_df.filter(is_notice())
        .transform(keep_parsed, "dividend", amount.cast("double"))
        .transform(keep_parsed, "price_date", price_date())
        .select("ticker", "price_date", "row_id", "dividend")
    )
    return get_latest_per_key(notices_df, ["ticker", "price_date"], ["row_id"]).drop(
        "row_id"
    )


def dividend_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dividends, yield on the last close and total return per ticker and year."""
    dividends_df = extract_dividends(read_landed(spark, data_dir, "price_rows"))
    daily_df = union_by_name(
        dividends_df, get_daily_closes(load_clean_prices(spark, data_dir)), widen=True
    )
    yearly_df = daily_df.groupBy(
        "ticker", F.year("price_date").alias("report_year")
    ).agg(
        F.count("dividend").alias("payment_count"),
        total("dividend").alias("dividend_total"),
        F.expr(
            "max_by(close_price, if(close_price IS NULL, NULL, price_date)) AS last_close"
        ),
    )
    prev_year_window = (
        Window.partitionBy("ticker").orderBy("report_year").rangeBetween(-1, -1)
    )
    last_close = F.col("last_close")
    dividend_total = F.col("dividend_total")
    return yearly_df.withColumns(
        {
            "dividend_yield": F.try_divide(dividend_total, last_close),
            "return_factor": F.try_divide(
                last_close + dividend_total, F.max(last_close).over(prev_year_window)
            ),
        }
    )
