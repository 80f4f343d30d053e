"""Inspect and profile the raw scraped price rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.numbers import plain_decimal
from airside.operators import filters, ordering, profiling, quantiles
from airside.operators.ordering import order_by_id, with_row_numbers
from airside.operators.projections import keep_parsed
from airside.plans.prices.cleaning import QUOTE_COLUMNS, NOTICE_KEYWORDS, PRICE_COLUMNS
from airside.sources.landing import read_landed
from airside.sources.warehouse import Warehouse

NOTICE_PATTERN = "|".join(NOTICE_KEYWORDS)

# Values that make up roughly this fraction of a column or more are reported as frequent.
MIN_FREQUENT_SHARE = 0.0015


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first rows of every ticker's file."""
    raw_df = read_landed(spark, data_dir, "price_rows")
    head_df = ordering.slice_rows(raw_df, ["ticker"], "row_id", 0, count)
    return head_df.selectExpr(
        "ticker", "int(row_pos) AS row_pos", "row_id", *QUOTE_COLUMNS
    )


def slice_rows(
    spark: SparkSession,
    data_dir: str,
    row_range: tuple[int, int] = (157, 294),
    column_range: tuple[int, int] = (1, 5),
) -> DataFrame:
    """Slice every ticker's file by row and column. Both ranges are zero-based and end-exclusive."""
    raw_df = read_landed(spark, data_dir, "price_rows")
    sliced_df = ordering.slice_rows(raw_df, ["ticker"], "row_id", *row_range)
    return sliced_df.select(
        "ticker", "row_pos", "row_id", *QUOTE_COLUMNS[slice(*column_range)]
    )


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with missing values, along with their position in the ticker's file."""
    raw_df = read_landed(spark, data_dir, "price_rows")
    flagged_df = raw_df.select(
        "row_id", "ticker", filters.missing_column_names(QUOTE_COLUMNS).alias("missing")
    )
    return (
        with_row_numbers(order_by_id(flagged_df, "row_id"), {"row_pos": ["ticker"]})
        .filter("size(missing) > 0")
        .withColumn("null_count", F.size("missing"))
        .withColumn("null_columns", F.array_join("missing", ","))
        .drop("missing")
    )


def rows_containing(
    spark: SparkSession, data_dir: str, pattern: str = NOTICE_PATTERN
) -> DataFrame:
    """Find the rows in which a cell matches a pattern, by default footers and dividend notices."""
    matches_df = filters.rows_containing(
        read_landed(spark, data_dir, "price_rows"), QUOTE_COLUMNS, pattern
    )
    first_column = F.get("found_in", 0)
    return matches_df.select(
        "row_id",
        "ticker",
        F.size("found_in").alias("match_count"),
        first_column.alias("first_column"),
        F.map_from_arrays(F.lit(list(QUOTE_COLUMNS)), F.array(*QUOTE_COLUMNS))[
            first_column
        ].alias("first_text"),
    )


def drop_rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop notices and rows with missing values, then renumber the remaining rows."""
    raw_df = read_landed(spark, data_dir, "price_rows")
    invalid_df = filters.rows_containing(
        raw_df, QUOTE_COLUMNS, NOTICE_PATTERN
    ).unionByName(filters.rows_with_nulls(raw_df, QUOTE_COLUMNS))
    remaining_df = filters.drop_rows_by_id(raw_df, invalid_df, "row_id")
    ordered_df = order_by_id(remaining_df, "row_id", spread_like=raw_df)
    numbered_df = with_row_numbers(ordered_df, {"row_pos": ["ticker"]})
    return numbered_df.select("row_id", "ticker", "row_pos", *QUOTE_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the raw volume values to check whether the column is usable."""
    return profiling.value_counts(read_landed(spark, data_dir, "price_rows"), "volume")


def value_counts_approx(
    spark: SparkSession, data_dir: str, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find placeholders and other frequent values in the quote columns using approximate counts."""
    return profiling.estimate_frequent_values(
        read_landed(spark, data_dir, "price_rows"), QUOTE_COLUMNS, min_share
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per ticker and price column for outlier detection."""
    unpivoted_df = read_landed(spark, data_dir, "price_rows").unpivot(
        "ticker", list(PRICE_COLUMNS), "column_name", "text"
    )
    prices_df = keep_parsed(unpivoted_df, "price", plain_decimal("text"))
    return quantiles.box_stats(prices_df, ["ticker", "column_name"], "price")


def snapshot_price_rows(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite the source snapshot ``price_rows`` with numbered rows and read it back."""
    rows_df = raw_df.drop("scraped_at")
    numbered_df = with_row_numbers(
        order_by_id(rows_df, "row_id"), {"row_no": []}
    ).select("row_no", *rows_df.columns)
    warehouse.snapshot("source", "price_rows", numbered_df)
    return warehouse.read_snapshot("source", "price_rows", numbered_df.schema)


def csv_sink(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the CSV snapshot of the price rows and read it back."""
    raw_df = read_landed(spark, data_dir, "price_rows")
    return snapshot_price_rows(warehouse or Warehouse.scratch(spark), raw_df)
