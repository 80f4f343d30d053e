"""Detect and remove outliers.

The sigma operators expect at most one row per series and day, so the date range bounds each window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.functions.numbers import six_decimals

SIGMAS = 2.0

# A value exactly on the bound must be removed regardless of floating-point rounding in the bound.
_BOUND_TOLERANCE_FACTOR = 1 - 1e-13


def is_above(name: str, limit: float) -> Column:
    """Return whether a value exceeds ``limit`` by more than floating-point noise."""
    return six_decimals(name) > limit


def mask_above(df: DataFrame, names: Sequence[str], limit: float) -> DataFrame:
    """Replace values above ``limit`` with null, without dropping rows."""
    return df.withColumns(
        {name: F.when(~is_above(name, limit), column(name)) for name in names}
    )


def sigma_filter(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Keep the rows whose measures are positive and below their series' upper bound.

    The bound is the mean plus ``sigmas`` sample standard deviations of the positive values; a
    constant series has no bound. Measures are filtered in order, so each is evaluated only on the
    rows that passed the previous filters.
    """
    series_window = Window.partitionBy(columns(keys))
    for value in columns(measures):
        df = (
            df.filter(value > 0)
            .transform(_with_upper_bound, value, series_window, sigmas)
            .filter(~_is_at_or_above_bound(value, F.col("_bound")))
        )
    return df.drop("_bound")


def flag_sigma_outliers(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Return all rows, adding a ``reason`` to those that :func:`sigma_filter` would drop.

    The reason is ``<measure>_null``, ``<measure>_not_positive`` or ``<measure>_high``. Rows flagged
    as high also include the ``upper_bound`` that the value met or exceeded.
    """
    series_window = Window.partitionBy(columns(keys))
    reason, bound = F.col("reason"), F.col("_bound")
    df = df.withColumns({"reason": F.lit(None), "upper_bound": F.lit(None)})
    for name in measures:
        value = column(name)
        eligible_value = F.when(reason.isNull() & (value > 0), value)
        is_high = _is_at_or_above_bound(eligible_value, bound)
        measure_reason = (
            F.when(value.isNull(), f"{name}_null")
            .when(value <= 0, f"{name}_not_positive")
            .when(is_high, f"{name}_high")
        )
        df = _with_upper_bound(df, eligible_value, series_window, sigmas).withColumns(
            {
                "reason": F.coalesce(reason, measure_reason),
                "upper_bound": F.coalesce("upper_bound", F.when(is_high, bound)),
            }
        )
    return df.drop("_bound")


def iterative_sigma_clip(
    df: DataFrame, keys: Sequence[str], measure: str, sigmas: float = SIGMAS
) -> DataFrame:
    """Apply sigma clipping to each series' positive values until convergence.

    Returns one row per series with ``rounds`` (iterations that removed values), ``kept_count``,
    ``removed_count``, ``kept_mean`` and ``kept_max``.

    Clipping only removes the largest values, so one cumulative window computes the bound that would
    apply if each value were the remaining maximum. Scanning these bounds in descending value order
    reproduces every iteration, so extra iterations do not add Spark jobs.
    """
    value = column(measure)
    cumulative_window = Window.partitionBy(columns(keys)).orderBy(value)
    cumulative_stats = F.struct(
        value.alias("value"),
        F.col("_bound").alias("bound"),
        F.count(value).over(cumulative_window).alias("count"),
        F.avg(value).over(cumulative_window).alias("mean"),
    )
    series_stats_df = (
        df.filter(value > 0)
        .transform(_with_upper_bound, value, cumulative_window, sigmas)
        .select(*columns(keys), cumulative_stats.alias("level"))
        .groupBy(columns(keys))
        .agg(F.sort_array(F.collect_set("level"), asc=False).alias("levels"))
    )

    def update_clip_state(state: Column, candidate: Column) -> Column:
        current_max = state["top"]
        is_new_max = _is_at_or_above_bound(
            current_max["value"], current_max["bound"]
        ) & ~_is_at_or_above_bound(candidate["value"], current_max["bound"])
        next_state = F.struct(candidate.alias("top"), (state["cuts"] + 1).alias("cuts"))
        return F.when(is_new_max, next_state).otherwise(state)

    initial_state = F.expr("struct(levels[0] AS top, 0 AS cuts)")
    return series_stats_df.withColumn(
        "stable", F.aggregate("levels", initial_state, update_clip_state)
    ).select(
        *columns(keys),
        F.col("stable.cuts").alias("rounds"),
        F.col("stable.top.count").alias("kept_count"),
        F.expr("levels[0].count - stable.top.count AS removed_count"),
        F.col("stable.top.mean").alias("kept_mean"),
        F.col("stable.top.value").alias("kept_max"),
    )


def _with_upper_bound(
    df: DataFrame, value: Column, window: WindowSpec, sigmas: float
) -> DataFrame:
    """Add ``_bound``: the mean plus ``sigmas`` standard deviations, or null for constant values."""
    moments = {
        "_mean": F.avg(value).over(window),
        "_spread": F.stddev_samp(value).over(window),
    }
    bound = F.col("_mean") + sigmas * F.nullifzero("_spread")
    return df.withColumns(moments).withColumn("_bound", bound).drop(*moments)


def _is_at_or_above_bound(value: Column, bound: Column) -> Column:
    return (value >= bound * _BOUND_TOLERANCE_FACTOR).eqNullSafe(True)
