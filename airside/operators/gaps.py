"""Detect and fill missing dates in daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.functions.numbers import round_half_even


def find_series_gaps(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Return a ``gaps`` array per series, with ``gap_start``, ``gap_end`` and ``gap_days`` fields.

    Dates are deduplicated before the shuffle, so each collected set is bounded by the date range
    regardless of how many rows share a date. Supports streaming input.
    """
    days = F.col("_days")

    def build_gap(day: Column, index: Column) -> Column:
        next_date = F.get(days, index + 1)
        return F.struct(
            F.date_add(day, 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            (F.datediff(next_date, day) - 1).alias("gap_days"),
        )

    series_dates_df = df.groupBy(columns(keys)).agg(
        F.sort_array(F.collect_set(column(date))).alias("_days")
    )
    gaps = F.filter(F.transform(days, build_gap), lambda gap: gap["gap_days"] > 0)
    return series_dates_df.select(*columns(keys), gaps.alias("gaps"))


def missing_dates(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Return one row per ``missing_date`` in a series, with the start and length of its gap."""
    gaps_df = find_series_gaps(df, keys, date).select(*columns(keys), F.inline("gaps"))
    missing_date = F.explode(F.sequence("gap_start", "gap_end")).alias("missing_date")
    return gaps_df.select(*columns(keys), missing_date, "gap_start", "gap_days")


def fill_gaps_monthly_mean(
    df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Add a row flagged as ``imputed`` for each missing date within an integer-valued series.

    Imputed rows use the series' means for that calendar month, rounded half to even, or nulls if
    the month has no rows. The input must have at most one row per series and date.

    Each row is exploded into the dates up to the next row. These fall in the current row's month,
    the next row's month or an empty month, so no calendar table or join is needed.
    """
    row_date = column(date)
    output_date = F.col("_day")
    # Both windows share a single sort on series, month and date.
    month_window = (
        Window.partitionBy(columns([*keys, "_month"]))
        .orderBy(row_date)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    series_window = Window.partitionBy(columns(keys)).orderBy("_month", row_date)
    means = {
        f"_mean_{name}": round_half_even(F.avg(column(name)).over(month_window))
        for name in measures
    }
    next_means = {
        f"_next{name}": F.lead(column(name)).over(series_window) for name in means
    }
    gap_days = F.coalesce(F.datediff("_next_date", row_date) - 1, F.lit(0))
    daily_df = (
        df.withColumn("_month", F.last_day(row_date))
        .withColumns(means)
        .withColumns({**next_means, "_next_date": F.lead(row_date).over(series_window)})
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), gap_days)))
        .withColumn("_day", F.date_add(row_date, "_offset"))
    )
    is_imputed = output_date > row_date
    in_current_month = output_date <= F.col("_month")
    in_next_month = output_date >= F.trunc("_next_date", "month")
    filled_values = (
        F.when(~is_imputed, column(name))
        .when(in_current_month, column(f"_mean_{name}"))
        .when(in_next_month, column(f"_next_mean_{name}"))
        .alias(name)
        for name in measures
    )
    return daily_df.select(
        *columns(keys),
        output_date.alias(date),
        *filled_values,
        is_imputed.alias("imputed"),
    )


def filled_monthly_totals(
    df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Compute monthly totals of :func:`fill_gaps_monthly_mean` without generating imputed rows.

    Each missing date contributes its month's rounded mean. ``date`` is set to the last day of the
    month, and months with no rows are omitted.
    """
    row_date = column(date)
    series_window = Window.partitionBy(columns(keys))
    monthly_df = df.groupBy(*columns(keys), F.last_day(row_date).alias("_month")).agg(
        F.count("*").alias("_days"),
        F.min(row_date).alias("_first"),
        F.max(row_date).alias("_last"),
        *(F.sum(column(name)).alias(name) for name in measures),
        *(
            round_half_even(F.avg(column(name))).alias(f"_mean_{name}")
            for name in measures
        ),
    )
    start = F.greatest(F.trunc("_month", "month"), F.min("_first").over(series_window))
    end = F.least("_month", F.max("_last").over(series_window))
    missing_days = F.col("_missing")
    return monthly_df.withColumn(
        "_missing", F.datediff(end, start) + 1 - F.col("_days")
    ).select(
        *columns(keys),
        F.col("_month").alias(date),
        *(
            (column(name) + missing_days * column(f"_mean_{name}")).alias(name)
            for name in measures
        ),
    )
