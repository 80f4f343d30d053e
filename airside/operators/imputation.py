"""Impute missing values using row means, column means or forward fill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.functions.numbers import row_mean
from airside.operators.joins import with_group_stats


def impute_row_mean(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fill nulls in the given columns with the row-wise mean of their non-null values."""
    imputed_cols = {name: F.coalesce(column(name), "_mean") for name in names}
    return (
        df.withColumn("_mean", row_mean(names)).withColumns(imputed_cols).drop("_mean")
    )


def impute_column_mean(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], spread_by: str | None
) -> DataFrame:
    """Fill nulls with the column mean per key, or with the global mean if ``keys`` is empty.

    ``spread_by`` is a column, such as a row id, used to salt large groups across tasks. Pass
    None to avoid a join when every group is known to fit in a single task.
    """
    means = {f"_mean_{name}": F.avg(column(name)) for name in names}
    imputed_cols = {
        name: F.coalesce(column(name), column(mean)) for name, mean in zip(names, means)
    }
    if spread_by is None:
        group_window = Window.partitionBy(columns(keys))
        df = df.withColumns(
            {name: mean.over(group_window) for name, mean in means.items()}
        )
    else:
        df = with_group_stats(df, keys, means, spread_by)
    return df.withColumns(imputed_cols).drop(*means)


def forward_fill_series(
    df: DataFrame, keys: Sequence[str], date: str, names: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each series. Leading nulls are preserved.

    Each series must have at most one row per date, so the date range bounds the window size. For
    sequences of arbitrary length, see :func:`airside.operators.ordering.forward_fill`.
    """
    running_window = (
        Window.partitionBy(columns(keys))
        .orderBy(column(date))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            name: F.last(column(name), ignorenulls=True).over(running_window)
            for name in names
        }
    )
