"""Find periods in daily series, and compare other series before and during them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.operators.joins import lookup

PERIOD_COLUMNS = ("start_date", "end_date")


def find_consecutive_periods(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    condition: Column,
    stats: Mapping[str, Column],
) -> DataFrame:
    """Return ``PERIOD_COLUMNS`` and ``stats`` for each run of consecutive matching rows per series.

    A row where ``condition`` is false or null ends a run, but a missing date does not. Each series
    must have at most one row per day, so the date range bounds the window size.
    """
    is_match = condition.eqNullSafe(True)
    run_id = F.count_if(~is_match).over(
        Window.partitionBy(columns(keys)).orderBy(column(date))
    )
    start = F.min(column(date)).alias(PERIOD_COLUMNS[0])
    end = F.max(column(date)).alias(PERIOD_COLUMNS[1])
    return (
        df.withColumn("_breaks", run_id)
        .filter(is_match)
        .groupBy(*columns(keys), "_breaks")
        .agg(start, end, *(value.alias(name) for name, value in stats.items()))
        .drop("_breaks")
    )


def with_before_and_during_means(
    periods_df: DataFrame,
    values_df: DataFrame,
    key: str,
    date: str,
    measure: str,
    days_before: int,
    spread_by: str,
) -> DataFrame:
    """Add the means ``<measure>_before`` and ``<measure>_during`` for each key and period.

    The lookback covers the ``days_before`` days before the start, even if they overlap another
    period. A mean is null if there are no values. Values are pre-aggregated by day and joined on
    key and day to avoid a per-key cross join. ``periods_df`` is scanned several times.
    """
    daily_df = values_df.groupBy(column(key), column(date).alias("_day")).agg(
        F.sum(column(measure)).alias("_sum"), F.count(column(measure)).alias("_count")
    )
    start, end = columns(PERIOD_COLUMNS)
    days = F.explode(F.sequence(F.date_sub(start, days_before), end))

    def compute_mean(condition: Column) -> Column:
        sums = (F.sum(F.when(condition, F.col(name))) for name in ("_sum", "_count"))
        return F.try_divide(*sums)

    means_df = (
        periods_df.select(columns([key, *PERIOD_COLUMNS]))
        .distinct()
        .withColumn("_day", days)
        .join(daily_df.hint("merge"), [key, "_day"])
        .groupBy(columns([key, *PERIOD_COLUMNS]))
        .agg(
            compute_mean(F.col("_day") < start).alias(f"{measure}_before"),
            compute_mean(F.col("_day") >= start).alias(f"{measure}_during"),
        )
    )
    return lookup(periods_df, means_df, [key, *PERIOD_COLUMNS], spread_by)
