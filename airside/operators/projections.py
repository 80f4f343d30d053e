"""Select, rename and add columns."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import column, columns


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(columns(name for name in names if name in df.columns))


def conform_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the first ``len(names)`` columns and rename them by position."""
    if len(df.columns) < len(names):
        raise ValueError(f"Expected at least {len(names)} columns, found {df.columns}")
    return df.select(columns(df.columns[: len(names)])).toDF(*names)


def drop_columns(df: DataFrame, *cols: str | int) -> DataFrame:
    """Drop columns by name or position, raising an error if any does not exist."""
    names = [df.columns[col] if isinstance(col, int) else col for col in cols]
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"No such columns: {missing}")
    return df.drop(*names)


def rename_columns(
    df: DataFrame, mapper: Mapping[str, str] | Callable[[str], str]
) -> DataFrame:
    """Rename all columns at once using a mapping or function, so two names can be swapped."""
    if isinstance(mapper, Mapping):
        return df.toDF(*(mapper.get(name, name) for name in df.columns))
    return df.toDF(*map(mapper, df.columns))


def add_prefix(df: DataFrame, prefix: str, keys: Sequence[str] = ()) -> DataFrame:
    """Prefix the name of every non-key column."""
    return rename_columns(df, lambda name: name if name in keys else prefix + name)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it and sort it above all numbers."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.when(~F.isnan(column(name)), column(name)) for name in float_cols}
    )


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter. Spark cannot do that with
    the output of a generator such as ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def keep_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Store ``parsed`` in column ``name`` and drop the rows that failed to parse."""
    return compute_once(df, name, parsed).filter(column(name).isNotNull())


def attach_by_position(
    df: DataFrame, name: str, values: Sequence[Any], position: str, keys: Sequence[str]
) -> DataFrame:
    """Add a column by indexing ``values`` with each row's zero-based ``position`` in its group.

    The job fails if a group does not have exactly one row per value.
    """
    group_size = F.count("*").over(Window.partitionBy(columns(keys)))
    value = F.get(F.lit(list(values)), column(position))
    size_error = F.raise_error(f"Column {name} needs groups of {len(values)} rows")
    return df.withColumn(
        name, F.when(group_size == len(values), value).otherwise(size_error)
    )
