"""Filter rows by value, id or group size."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.functions.text import null_if_missing
from airside.operators.deletion_vectors import DeletionVectors
from airside.operators.joins import with_group_stats
from airside.operators.projections import compute_once


def exclude_values(df: DataFrame, name: str, values: Sequence[Any]) -> DataFrame:
    """Drop rows where the column is in ``values``. Unlike ``NOT IN``, this keeps nulls."""
    value = column(name)
    return df.filter(value.isNull() | ~value.isin(*values))


def rows_with_nulls(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Keep rows missing a value in any given column, listing those columns in ``found_in``."""
    return _filter_flagged_rows(df, missing_column_names(column_names))


def rows_containing(
    df: DataFrame, column_names: Sequence[str], pattern: str
) -> DataFrame:
    """Keep rows where any given column matches a regex, listing those columns in ``found_in``."""
    return _filter_flagged_rows(
        df, _matching_column_names(column_names, lambda text: text.rlike(pattern))
    )


def missing_column_names(column_names: Sequence[str]) -> Column:
    """Return, per row, the names of the given columns that are null, empty or ``NA``."""
    return _matching_column_names(
        column_names, lambda text: null_if_missing(text).isNull()
    )


def drop_rows_by_id(df: DataFrame, deletes_df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id appears at least once in ``deletes_df``.

    Only the ids are shuffled, not the full rows.
    """
    return DeletionVectors.of_listed(df, deletes_df, [id_column]).remaining()


def count_non_null(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count each group's non-null values as ``value_count``."""
    return df.groupBy(columns(keys)).agg(F.count(column(name)).alias("value_count"))


def drop_sparse_groups(
    df: DataFrame, keys: Sequence[str], name: str, min_values: int, spread_by: str
) -> DataFrame:
    """Drop all rows in groups with fewer than ``min_values`` non-null values."""
    stats = {"_values": F.count(column(name))}
    has_enough_values = F.col("_values") >= min_values
    return with_group_stats(df, keys, stats, spread_by, having=has_enough_values).drop(
        "_values"
    )


def _matching_column_names(
    column_names: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    matches = [
        F.when(predicate(column(name).cast("string")), name) for name in column_names
    ]
    return F.array_compact(F.array(matches))


def _filter_flagged_rows(df: DataFrame, flagged_columns: Column) -> DataFrame:
    return compute_once(df, "found_in", flagged_columns).filter(F.size("found_in") > 0)
