"""Build an SCD Type 2 version history from record snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.operators.ordering import (
    order_by_columns,
    with_previous_non_null,
    with_exclusive_prefix_sums,
)


def build_version_history(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into one row per version.

    Input rows must be unique by key and time. Each version has a one-based ``version_no``,
    ``valid_from``, ``valid_to`` (null while current), a ``rows`` count and the names of its
    ``changed_fields`` (null for the first). A key may have any number of rows, as they never need
    to fit in a single task.
    """
    record = F.struct(columns(tracked_cols))
    snapshots = df.select(
        *columns([*keys, time_col]), record.alias("_record"), record.alias("_before")
    )
    with_previous = with_previous_non_null(
        order_by_columns(snapshots, *keys, time_col), ["_before"], keys
    )
    is_new_version = F.expr("int(NOT _record <=> _before)")
    flagged = with_previous.withColumns(
        {"_is_start": is_new_version, "_earlier_starts": is_new_version}
    )
    numbered = with_exclusive_prefix_sums(
        order_by_columns(flagged, *keys, time_col), {"_earlier_starts": keys}
    )

    first_snapshot = F.min_by(F.struct("_record", "_before"), column(time_col))
    version_no = F.expr("int(_earlier_starts + _is_start) AS version_no")
    versions = numbered.groupBy(*columns(keys), version_no).agg(
        first_snapshot.alias("_first"),
        F.min(column(time_col)).alias("valid_from"),
        F.count("*").alias("rows"),
    )
    end_times = versions.select(
        *columns(keys),
        F.expr("version_no - 1 AS version_no"),
        F.expr("valid_from AS valid_to"),
    )
    new = F.col("_first._record")
    old = F.col("_first._before")
    changed_fields = F.array(
        [F.when(~new[name].eqNullSafe(old[name]), name) for name in tracked_cols]
    )
    return versions.join(end_times, [*keys, "version_no"], "left").select(
        *columns(keys),
        "version_no",
        "_first._record.*",
        "valid_from",
        "valid_to",
        "rows",
        F.when(old.isNotNull(), F.array_compact(changed_fields)).alias(
            "changed_fields"
        ),
    )
