"""Sums, means and regressions by key and calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from airside.functions.dates import year_end
from airside.functions.names import ColumnOrName, column, columns
from airside.functions.numbers import six_decimals

# Two predictors are treated as collinear if their squared correlation exceeds this threshold.
MAX_COLLINEARITY = 0.999


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column(value)), F.lit(0))


def group_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum measures per key. Rows with a null key are excluded, and an all-null sum is 0."""
    return _group_by_keys(df, keys).agg(*(total(name).alias(name) for name in measures))


def monthly_sum(
    df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Sum measures per key and month, labelled by ``month_end``."""
    months = df.withColumn("month_end", F.last_day(column(date)))
    return group_sum(months, [*keys, "month_end"], measures)


def yearly_sum(
    df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Sum measures per key and year, labelled by ``year_end``."""
    return group_sum(
        df.withColumn("year_end", year_end(date)), [*keys, "year_end"], measures
    )


def monthly_mean(
    df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Average measures per key and month, labelled by ``month_end``."""
    months = _group_by_keys(
        df.withColumn("month_end", F.last_day(column(date))), [*keys, "month_end"]
    )
    return months.agg(*(F.avg(column(name)).alias(name) for name in measures))


def group_stats(
    df: DataFrame, keys: Sequence[str], measure: str, suffix: str
) -> DataFrame:
    """Compute ``mean_<suffix>``, ``max_<suffix>`` and ``min_<suffix>`` per key."""
    value = column(measure)
    return _group_by_keys(df, keys).agg(
        F.avg(value).alias(f"mean_{suffix}"),
        F.max(value).alias(f"max_{suffix}"),
        F.min(value).alias(f"min_{suffix}"),
    )


def correlation(
    df: DataFrame, keys: Sequence[str], x: str, y: str, min_pairs: int
) -> DataFrame:
    """Compute ``pair_count`` and Pearson ``correlation`` per key, ignoring incomplete pairs.

    The correlation is null, never NaN, if there are fewer than ``min_pairs`` pairs or either
    variable is constant to six decimal places.
    """
    has_pair = column(x).isNotNull() & column(y).isNotNull()
    xs = F.when(has_pair, column(x))
    ys = F.when(has_pair, column(y))
    is_defined = (
        (F.count(xs) >= min_pairs)
        & _has_variance(six_decimals(xs))
        & _has_variance(six_decimals(ys))
    )
    pearson = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return df.groupBy(columns(keys)).agg(
        F.count(xs).alias("pair_count"),
        F.when(is_defined, pearson).alias("correlation"),
    )


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str
) -> DataFrame:
    """Fit ``y = intercept + coef_1 * x1 + coef_2 * x2`` per key from moments computed in one pass.

    Also returns ``row_count`` and ``r_squared``. Rows with a null variable are excluded. The fit is
    null if a variable is constant or the two predictors are collinear.
    """
    variables = {"y": column(y), "x1": column(x1), "x2": column(x2)}
    rows = df.select(
        *columns(keys), *(value.alias(name) for name, value in variables.items())
    )
    moments = (
        rows.dropna(subset=list(variables))
        .groupBy(columns(keys))
        .agg(
            F.count("*").alias("row_count"),
            (_has_variance("y") & _has_variance("x1") & _has_variance("x2")).alias(
                "varies"
            ),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(F.var_pop(name).alias(f"var_{name}") for name in variables),
            *(
                F.covar_pop(a, b).alias(a + b)
                for a, b in [("x1", "x2"), ("x1", "y"), ("x2", "y")]
            ),
        )
    )
    is_solvable = F.expr(
        f"varies AND x1x2 * x1x2 <= {MAX_COLLINEARITY} * var_x1 * var_x2"
    )
    determinant = F.when(is_solvable, F.expr("var_x1 * var_x2 - x1x2 * x1x2"))
    fitted = moments.withColumns(
        {
            "coef_1": F.try_divide(F.expr("x1y * var_x2 - x2y * x1x2"), determinant),
            "coef_2": F.try_divide(F.expr("x2y * var_x1 - x1y * x1x2"), determinant),
        }
    )
    return fitted.select(
        *columns(keys),
        "row_count",
        F.expr("mean_y - coef_1 * mean_x1 - coef_2 * mean_x2 AS intercept"),
        "coef_1",
        "coef_2",
        F.expr("try_divide(coef_1 * x1y + coef_2 * x2y, var_y) AS r_squared"),
    )


def _group_by_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    for key in keys:
        df = df.filter(column(key).isNotNull())
    return df.groupBy(columns(keys))


def _has_variance(value: ColumnOrName) -> Column:
    return F.min(value) < F.max(value)
