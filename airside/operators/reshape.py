"""Pivot rows into columns. Specifying the output columns up front avoids an extra scan."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import column, columns


def pivot_series(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    labels: Mapping[str, str],
    strict: bool = True,
) -> DataFrame:
    """Pivot ``value_col`` into one column per label, without aggregating.

    ``labels`` maps each output column to its label; rows with other labels are excluded, and a
    missing (key, label) pair is null. A duplicate pair fails the job. With ``strict=False`` it is
    null instead, and counted in ``conflict_count``.
    """
    aggs, conflict_flags = [], []
    for name, label in labels.items():
        matches_label = column(label_col) == label
        has_duplicates = F.count_if(matches_label) > 1
        on_conflict = (
            F.raise_error(f"Several rows for {label} share a key") if strict else None
        )
        value = F.when(has_duplicates, on_conflict).otherwise(
            F.max(F.when(matches_label, column(value_col)))
        )
        aggs.append(value.alias(name))
        conflict_flags.append(has_duplicates.cast("int"))
    if not strict:
        aggs.append(reduce(add, conflict_flags).alias("conflict_count"))
    return (
        df.filter(column(label_col).isin(*labels.values()))
        .groupBy(columns(keys))
        .agg(*aggs)
    )


def pivot_years(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    years: Sequence[int] | None,
    prefix: str,
) -> DataFrame:
    """Sum ``value_col`` into one row per key and one column per year, null for years without rows.

    If ``years`` is None, an extra scan collects the distinct years first.
    """
    row_year = F.year(column(date_col))
    value = column(value_col)
    if years is None:
        years = sorted(df.agg(F.collect_set(row_year)).first()[0])
    if not years:
        return df.select(columns(keys)).distinct()
    return df.groupBy(columns(keys)).agg(
        *(
            F.sum(F.when(row_year == year, value)).alias(f"{prefix}{year}")
            for year in years
        )
    )


def transpose_records(
    df: DataFrame,
    keys: Sequence[str],
    attribute_col: str,
    value_col: str,
    attributes: Mapping[str, str],
    order_by: str,
) -> DataFrame:
    """Pivot entity-attribute-value rows into one row per entity.

    ``attributes`` maps each output column to its attribute. For duplicate attributes, the last
    value by ``order_by`` is used, even if it is null.
    """
    value = column(value_col)
    sort_key = column(order_by)
    return df.groupBy(columns(keys)).agg(
        *(
            F.max_by(value, F.when(column(attribute_col) == attribute, sort_key)).alias(
                name
            )
            for name, attribute in attributes.items()
        )
    )


def block_header_to_column(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    label_col: str,
    block_size: int,
    name: str,
) -> DataFrame:
    """Copy each block's header label into column ``name`` and drop the header row.

    A block is ``block_size`` consecutive zero-based positions, the first of which is the header.
    A block with no header row gets null.
    """
    is_header = column(position_col) % block_size == 0
    block_window = Window.partitionBy(
        *columns(keys), F.floor(column(position_col) / block_size)
    )
    header = F.max(F.when(is_header, column(label_col))).over(block_window)
    return df.withColumn(name, header).filter(~is_header)
