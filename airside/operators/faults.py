"""Inject known faults into clean data to test a cleaning job at full scale.

Injection is deterministic: faults apply where a condition holds, usually :func:`is_every_nth_row`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column, columns
from airside.functions.numbers import six_decimals
from airside.operators.joins import union_by_name


def is_every_nth_row(step: int, position: ColumnOrName) -> Column:
    """Match every ``step``-th row by zero-based position, so the first row always matches."""
    return column(position) % step == 0


def inject_duplicates(df: DataFrame, where: Column) -> DataFrame:
    """Duplicate the matching rows in a single scan, flagging each duplicate with ``is_copy``."""
    copy_flags = F.when(where, F.lit([False, True])).otherwise(F.lit([False]))
    return df.withColumn("is_copy", F.explode(copy_flags))


def inject_gaps(df: DataFrame, where: Column) -> DataFrame:
    """Drop the matching rows."""
    return df.filter(~where.eqNullSafe(True))


def inject_spikes(df: DataFrame, name: str, factor: float, where: Column) -> DataFrame:
    """Multiply a column by ``factor`` in the matching rows."""
    return df.withColumn(
        name, F.when(where, column(name) * factor).otherwise(column(name))
    )


def inject_nulls(df: DataFrame, name: str, where: Column) -> DataFrame:
    """Set a column to null in the matching rows."""
    return df.withColumn(name, F.when(where, None).otherwise(column(name)))


def evaluate_recovery(
    original: DataFrame, cleaned: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Reconcile the original rows with a cleaning job's output before deduplication.

    Each distinct record gets a ``dirty_rows`` count and a ``status``: ``intact`` if it is in both
    inputs, ``damaged`` if only in ``cleaned``, or ``lost`` if only in ``original``. Nulls compare
    equal, and ``measures`` are compared to six decimal places.
    """
    combined = union_by_name(
        original.withColumn("_is_original", F.lit(True)),
        cleaned.select(columns(original.columns)).withColumn(
            "_is_original", F.lit(False)
        ),
    )
    key_columns = [name for name in original.columns if name not in measures]
    records = combined.groupBy(*columns(key_columns), *map(six_decimals, measures)).agg(
        *(F.min(column(name)).alias(name) for name in measures),
        F.some("_is_original").alias("_is_original"),
        F.count_if(~F.col("_is_original")).alias("dirty_rows"),
    )
    status = F.expr(
        "if(dirty_rows = 0, 'lost', if(_is_original, 'intact', 'damaged')) AS status"
    )
    return records.select(*columns(original.columns), status, "dirty_rows")
