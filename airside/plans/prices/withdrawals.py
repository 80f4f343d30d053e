"""Soft-delete unusable scraped price rows without rewriting the landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.filters import rows_with_nulls
from airside.operators.joins import union_by_name, with_group_stats
from airside.plans.prices.cleaning import QUOTE_COLUMNS, is_notice
from airside.sources.landing import SCHEMAS, landed_path, read_landed
from airside.sources.warehouse import Warehouse
from airside.sources.withdrawals import Withdrawals


def open_price_withdrawals(warehouse: Warehouse, data_dir: str) -> Withdrawals:
    """Return the ``Withdrawals`` object that tracks soft deletes for the landed price rows."""
    path = landed_path(data_dir, "price_rows")
    return Withdrawals(warehouse, "price_row_marks", path, SCHEMAS["price_rows"])


def find_price_issues(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Return footers and dividend notices, incomplete rows and duplicates, keyed by reason."""
    stats = {"first_row_id": F.min("row_id"), "copies": F.count("*") - 1}
    duplicates_df = with_group_stats(
        raw_df, ["ticker", *QUOTE_COLUMNS], stats, "row_id", F.col("copies") > 0
    )
    return {
        "notice": raw_df.filter(is_notice()),
        "incomplete": rows_with_nulls(raw_df, QUOTE_COLUMNS),
        "repeated": duplicates_df.filter("row_id != first_row_id"),
    }


def price_withdrawals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Soft-delete notices, incomplete rows and duplicates, and count them by ticker.

    A row is counted under every reason that applies. Deletion markers are persisted in
    ``price_row_marks`` for downstream readers. Manually added markers also reduce
    ``remaining_rows``.
    """
    withdrawals = open_price_withdrawals(
        warehouse or Warehouse.scratch(spark), data_dir
    )
    raw_df = read_landed(spark, data_dir, "price_rows")
    issues = find_price_issues(raw_df)
    withdrawals.withdraw(issues, ["row_id"])
    dfs_by_category = {
        "delivered": raw_df,
        **{reason: withdrawals.withdrawn(reason) for reason in issues},
        "remaining": withdrawals.remaining(),
    }
    tagged_dfs = (
        df.select("ticker", F.lit(name).alias("part"))
        for name, df in dfs_by_category.items()
    )
    count_exprs = (
        F.count_if(F.col("part") == name).alias(f"{name}_rows")
        for name in dfs_by_category
    )
    return union_by_name(*tagged_dfs).groupBy("ticker").agg(*count_exprs)
