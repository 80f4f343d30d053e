"""Extract price rows from landed quote pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.text import strip_thousands
from airside.plans.prices.cleaning import (
    QUOTE_COLUMNS,
    PRICE_LIMIT,
    validate_quotes,
    clean_prices,
    get_rejected_quotes,
)
from airside.sources.landing import filter_by_kind, read_landed
from airside.sources.warehouse import Warehouse
from airside.sources.web_pages import (
    get_body_rows,
    get_cell,
    read_tables,
    find_table_by_path,
)
from airside.storage import checkpoint

# The HTML elements that directly enclose the price table on a quote page.
TABLE_PARENTS = ("section", "div")


def extract_price_history(pages_df: DataFrame) -> DataFrame:
    """Return the non-header rows of each quote page's price table as strings."""
    quote_pages_df = filter_by_kind(pages_df, "history").selectExpr(
        "page_id", "subject AS ticker", "html"
    )
    exploded_rows = F.posexplode(
        get_body_rows(find_table_by_path(*TABLE_PARENTS))
    ).alias("row_idx", "cells")
    cell_exprs = {
        name: strip_thousands(get_cell("cells", idx))
        for idx, name in enumerate(QUOTE_COLUMNS)
    }
    table_rows_df = read_tables(quote_pages_df).select(
        "page_id", "ticker", exploded_rows
    )
    return table_rows_df.withColumns(cell_exprs).drop("cells")


def price_history_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract the quote pages' price tables into the source snapshot ``price_history``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history_df = checkpoint(
        extract_price_history(read_landed(spark, data_dir, "landed_pages"))
    )
    warehouse.snapshot("source", "price_history", history_df)
    return history_df


def quote_pages_clean(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: float = PRICE_LIMIT,
) -> DataFrame:
    """Extract the quote pages' prices and clean all pages of a ticker as one history.

    Writes the source snapshot, stages ``page_share_prices`` and quarantines invalid quotes.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    validated_df = validate_quotes(price_history_extract(spark, data_dir, warehouse))
    keyed_df = validated_df.withColumn("row_id", F.struct("page_id", "row_idx"))
    cleaned_df = clean_prices(keyed_df, limit).selectExpr(
        "row_id.*", "* EXCEPT (row_id)"
    )
    return warehouse.stage(
        "page_share_prices", cleaned_df, get_rejected_quotes(validated_df)
    )
