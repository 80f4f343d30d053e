"""Share prices: extraction, inspection, cleaning and summaries."""

from airside.plans.prices.audits import price_limit_check, price_repair_log
from airside.plans.prices.cleaning import share_price_clean
from airside.plans.prices.dividends import dividend_returns
from airside.plans.prices.history import price_history_extract, quote_pages_clean
from airside.plans.prices.inspection import (
    box_stats,
    csv_sink,
    drop_rows_by_id,
    head_rows,
    rows_containing,
    rows_with_nulls,
    slice_rows,
    value_counts,
    value_counts_approx,
)
from airside.plans.prices.summaries import (
    share_price_change,
    share_price_summary,
    share_price_summary_stats,
)
from airside.plans.prices.withdrawals import price_withdrawals

__all__ = [
    "box_stats",
    "csv_sink",
    "dividend_returns",
    "drop_rows_by_id",
    "head_rows",
    "price_history_extract",
    "price_limit_check",
    "price_repair_log",
    "price_withdrawals",
    "quote_pages_clean",
    "rows_containing",
    "rows_with_nulls",
    "share_price_change",
    "share_price_clean",
    "share_price_summary",
    "share_price_summary_stats",
    "slice_rows",
    "value_counts",
    "value_counts_approx",
]
