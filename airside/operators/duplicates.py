"""Deduplicate rows and select the latest version of each record.

Uses aggregation instead of window functions, so duplicates are combined before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column, columns
from airside.operators.joins import with_group_stats
from airside.operators.ordering import order_by_id, with_row_numbers
from airside.storage import checkpoint


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. ``order_by`` must be non-null and unique within each key."""
    values = [name for name in df.columns if name not in keys]
    groups = df.groupBy(columns(keys))
    if len(order_by) == 1:
        # Per-column aggregates allow column pruning, and hash aggregation if they are numeric.
        version = column(order_by[0])
        return groups.agg(
            *(F.max_by(column(name), version).alias(name) for name in values)
        )
    latest = F.max_by(F.struct(columns(values)), F.struct(columns(order_by)))
    return groups.agg(latest.alias("_latest")).select(*columns(keys), "_latest.*")


def distinct_rows(
    df: DataFrame, compared: Sequence[ColumnOrName], id_column: str
) -> DataFrame:
    """Deduplicate on the ``compared`` columns or expressions, keeping the row with the lowest id.

    Nulls compare equal.
    """
    key_columns = [item for item in compared if isinstance(item, str)]
    row_id = column(id_column)
    value_columns = [name for name in df.columns if name not in key_columns]
    first_values = [
        F.min_by(column(name), row_id).alias(name) for name in value_columns
    ]
    return df.groupBy(columns(compared)).agg(*first_values).select(columns(df.columns))


def find_duplicate_rows(
    df: DataFrame, compared: Sequence[str], id_column: str
) -> DataFrame:
    """Return the duplicate rows that :func:`distinct_rows` drops.

    ``first_row_id`` is the id of the retained row, and ``copy_no`` numbers its duplicates from 1.
    """
    row_id = column(id_column)
    first_id = F.col("first_row_id")
    stats = {"first_row_id": F.min(row_id), "_rows": F.count("*")}
    duplicate_groups = with_group_stats(
        df, compared, stats, id_column, having=F.col("_rows") > 1
    )
    duplicates = checkpoint(duplicate_groups.drop("_rows").filter(row_id != first_id))
    numbered = with_row_numbers(
        order_by_id(duplicates, id_column), {"copy_no": ["first_row_id"]}
    )
    return numbered.withColumn("copy_no", F.col("copy_no") + 1)
