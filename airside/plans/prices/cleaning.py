"""Clean scraped share prices."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.dates import parse_date
from airside.functions.numbers import PLAIN_DECIMAL, row_mean, six_decimals
from airside.functions.text import null_if_missing
from airside.operators.duplicates import distinct_rows
from airside.operators.imputation import impute_column_mean, impute_row_mean
from airside.operators.outliers import mask_above
from airside.operators.projections import compute_once
from airside.operators.spread import DEFAULT_PARTITIONING, Spread
from airside.sources.landing import read_landed
from airside.sources.lineage import stages
from airside.sources.warehouse import Warehouse

OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
PRICE_COLUMNS = (*OHLC_COLUMNS, "adj_close")
QUOTE_COLUMNS = ("price_date", *PRICE_COLUMNS, "volume")
DATE_FORMATS = ("MMM d, yyyy", "yyyy-MM-dd")

# Keywords that identify footer and dividend notice rows in a price table.
NOTICE_KEYWORDS = ("Close", "Dividend")

# OHLC prices above this threshold are treated as decimal point errors.
PRICE_LIMIT = 500


def price_date() -> Column:
    """Parse the scraped date, returning null if it is invalid."""
    return parse_date("price_date", *DATE_FORMATS)


def is_notice() -> Column:
    """Return whether a scraped row is a footer or a dividend notice rather than a quote."""
    row_text = F.concat_ws("\n", *QUOTE_COLUMNS)
    return F.greatest(*(row_text.contains(keyword) for keyword in NOTICE_KEYWORDS))


def validate_quotes(raw_df: DataFrame) -> DataFrame:
    """Drop notices, parse ``quote_date`` and add a rejection ``reason`` to invalid quotes."""
    has_bad_price = F.greatest(
        *(~null_if_missing(name).rlike(PLAIN_DECIMAL) for name in PRICE_COLUMNS)
    )
    reason = F.when(F.isnull("quote_date"), "bad_date").when(has_bad_price, "bad_price")
    quotes_df = compute_once(raw_df.filter(~is_notice()), "quote_date", price_date())
    return quotes_df.withColumn("reason", reason)


def get_rejected_quotes(validated_df: DataFrame) -> DataFrame:
    """Return the quotes that failed validation."""
    return validated_df.filter("reason IS NOT NULL").drop("quote_date")


def cast_valid_quotes(validated_df: DataFrame) -> DataFrame:
    """Return the valid quotes with typed date and price columns."""
    # Downstream joins would push these null checks into only one of the two branches that read the
    # quotes, which would prevent Spark from reusing a single scan for both.
    valid_df = validated_df.filter(
        "reason IS NULL AND ticker IS NOT NULL AND quote_date IS NOT NULL"
    )
    return valid_df.select(
        "row_id",
        "ticker",
        F.col("quote_date").alias("price_date"),
        *(F.col(name).try_cast("double").alias(name) for name in PRICE_COLUMNS),
        null_if_missing("volume").alias("volume"),
    )


def repair_quotes(
    validated_df: DataFrame,
    limit: float = PRICE_LIMIT,
    tickers: Spread = DEFAULT_PARTITIONING,
) -> DataFrame:
    """Impute missing OHLC prices with the row mean, deduplicate and set outliers to null."""
    return tickers.apply(
        partial(_apply_quote_repairs, limit=limit), cast_valid_quotes(validated_df)
    )


def clean_prices(
    validated_df: DataFrame,
    limit: float = PRICE_LIMIT,
    tickers: Spread = DEFAULT_PARTITIONING,
) -> DataFrame:
    """Repair the quotes, impute remaining nulls with the per-ticker mean and add ``average``.

    If ``tickers`` provides the key distribution, the quotes are shuffled once rather than twice.
    """

    def repair_and_impute(quotes: DataFrame, spread_by: str | None = None) -> DataFrame:
        return impute_column_mean(
            _apply_quote_repairs(quotes, limit), ["ticker"], PRICE_COLUMNS, spread_by
        )

    repair_and_impute_salted = partial(repair_and_impute, spread_by="row_id")
    imputed_df = tickers.apply(
        repair_and_impute,
        cast_valid_quotes(validated_df),
        ungathered=repair_and_impute_salted,
    )
    return imputed_df.withColumn("average", row_mean(PRICE_COLUMNS))


def load_plausible_quotes(
    spark: SparkSession, data_dir: str, limit: float = PRICE_LIMIT
) -> DataFrame:
    """Load repaired quotes for the summaries, skipping column mean imputation to avoid a join."""
    return repair_quotes(
        validate_quotes(read_landed(spark, data_dir, "price_rows")), limit
    )


def load_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the landed price rows."""
    raw_df = read_landed(spark, data_dir, "price_rows")
    return clean_prices(validate_quotes(raw_df), tickers=Spread.of(raw_df, ["ticker"]))


@stages("share_prices", sources=["price_rows"])
def share_price_clean(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: float = PRICE_LIMIT,
) -> DataFrame:
    """Clean the scraped price histories and add each quote's average price.

    Stages the table ``share_prices`` and quarantines quotes with an invalid date or price.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = read_landed(spark, data_dir, "price_rows")
    validated_df = validate_quotes(raw_df)
    cleaned_df = clean_prices(
        validated_df, limit, Spread.of(raw_df, ["ticker"], labels=["ticker"])
    )
    return warehouse.stage(
        "share_prices", cleaned_df, get_rejected_quotes(validated_df)
    )


def _apply_quote_repairs(quotes: DataFrame, limit: float) -> DataFrame:
    dedup_keys = ["ticker", "price_date", "volume", *map(six_decimals, PRICE_COLUMNS)]
    return (
        quotes.transform(impute_row_mean, OHLC_COLUMNS)
        .transform(distinct_rows, dedup_keys, "row_id")
        .drop("volume")
        .transform(mask_above, OHLC_COLUMNS, limit)
    )
