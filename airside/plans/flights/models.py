"""Flight models: gap imputation, monthly forecasting and clustering companies by recovery.

The daily models decompose the log of an airport's flights into a slowly varying level plus a
weekday effect. Each airport is fitted with window functions over its own series, reusing the
partitioning from the repair step.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.numbers import six_decimals
from airside.operators.clustering import array_mean, k_means
from airside.plans.flights.repair import DAY_KEYS, SERIES_KEYS, filter_plausible_days
from airside.plans.flights.totals import BASE_YEAR, load_flight_totals
from airside.sources.landing import read_landed
from airside.sources.literals import literal_table
from airside.sources.warehouse import Warehouse

HOLDOUT_DAYS = (5, 15, 25)
FORECAST_MONTH = date(2021, 8, 1)
MIN_TRAINING_DAYS = 60
NUM_CLUSTERS = 4

# A day this far from its monthly mean on the log scale (a factor of 3.3) is a residual outlier.
SPIKE_THRESHOLD = 1.2

# Pseudo-count of zero-effect days that shrinks the weekday effects toward zero.
WEEKDAY_SHRINKAGE = 2

# The level of a missing day is estimated from this many days on either side.
LEVEL_WINDOW_RADIUS = 4

# Lookback period for the forecast trend, and the damping factor applied per day ahead.
TREND_DAYS = 28
TREND_DAMPING = 0.95

# Ridge penalty added to the day offsets' variance, so a few close days cannot give a steep slope.
TREND_SHRINKAGE = 10.0


def fill_held_out_days(days: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict held-out days from neighboring days, with the monthly mean as the baseline."""
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-LEVEL_WINDOW_RADIUS, LEVEL_WINDOW_RADIUS)
    )
    month_window = Window.partitionBy(*SERIES_KEYS, "month")
    level = F.coalesce(F.avg("adjusted").over(rolling_window), "month_level")
    decomposed = _decompose(
        days, is_held_out, lambda value: F.avg(value).over(month_window)
    )
    return _predictions(decomposed, level, baseline=F.col("month_mean"))


def forecast_month(days: DataFrame, month: date) -> DataFrame:
    """Forecast a month using a damped trend, with the year-to-date mean as the baseline."""
    day = F.col("flight_date")
    series_window = Window.partitionBy(*SERIES_KEYS)
    year_to_date = days.filter(
        day.between(month.replace(month=1), F.last_day(F.lit(month)))
    )
    last_training_date = F.max(F.when(F.isnotnull("adjusted"), day)).over(series_window)
    horizon = F.col("days_ahead")
    is_recent = F.isnotnull("adjusted") & (horizon > -TREND_DAYS)
    x = F.when(is_recent, horizon)
    y = F.when(is_recent, F.col("adjusted"))
    slope = F.covar_pop(x, y).over(series_window) / (
        F.var_pop(x).over(series_window) + TREND_SHRINKAGE
    )
    damped_horizon = (1 - F.pow(F.lit(TREND_DAMPING), horizon)) / (1 - TREND_DAMPING)
    level = F.avg(y).over(series_window) + slope * (
        damped_horizon - F.avg(x).over(series_window)
    )
    has_enough_history = F.count("known").over(series_window) >= MIN_TRAINING_DAYS
    # The data covers a single year, so the month number is a unique key.
    monthly_mean = partial(_aggregate_by_date_part, F.month(day), month.month, F.avg)
    decomposed = _decompose(year_to_date, day >= month, monthly_mean)
    return _predictions(
        decomposed.withColumn("days_ahead", F.datediff(day, last_training_date)),
        level,
        baseline=F.when(has_enough_history, F.avg("known").over(series_window)),
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error (MAE) of the model and of the baseline."""
    return predictions.selectExpr(
        "count(*) AS day_count",
        "avg(abs(predicted_flights - actual_flights)) AS model_error",
        "avg(abs(baseline_flights - actual_flights)) AS baseline_error",
    )


def recovery_curves(totals: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return monthly ratios of the next year to the base year, for companies with all 24 months."""
    return (
        totals.filter(F.year("month_end").isin(base_year, base_year + 1))
        .groupBy("company_name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month_end, flights))).flights AS months"
            )
        )
        .filter("size(months) = 24")
        .selectExpr(
            "company_name",
            "transform(sequence(0, 11), m -> months[m + 12] / months[m]) AS curve",
        )
    )


def gap_fill_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    held_out_days: Sequence[int] = HOLDOUT_DAYS,
) -> DataFrame:
    """Impute held-out days and evaluate the predictions against the monthly mean baseline.

    Writes the table ``gap_fill_predictions`` and the report ``gap_fill_errors``.
    """
    days = filter_plausible_days(read_landed(spark, data_dir, "flight_days"))
    predictions = fill_held_out_days(
        days, F.dayofmonth("flight_date").isin(*held_out_days)
    )
    return _publish(warehouse or Warehouse.scratch(spark), "gap_fill", predictions)


def flight_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    month: date = FORECAST_MONTH,
) -> DataFrame:
    """Return forecast and actual flights per airport for the month starting on ``month``.

    Writes the table ``forecast_predictions`` and the report ``forecast_errors``.
    """
    days = filter_plausible_days(read_landed(spark, data_dir, "flight_days"))
    return _publish(
        warehouse or Warehouse.scratch(spark), "forecast", forecast_month(days, month)
    )


def recovery_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster companies by their 2020 recovery curves using k-means.

    Writes each cluster's centroid to the table ``recovery_curves``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    curves = recovery_curves(load_flight_totals(spark, data_dir))
    clustered, centroids = k_means(curves, "company_name", "curve", clusters)
    centroid_rows = [
        {"cluster_id": cluster_id, "month": month, "ratio": ratio}
        for cluster_id, curve in enumerate(centroids)
        for month, ratio in enumerate(curve, start=1)
    ]
    schema = "cluster_id int, month int, ratio double"
    warehouse.replace_table(
        "recovery_curves", literal_table(spark, centroid_rows, schema)
    )
    mean_ratio = array_mean("curve").alias("mean_ratio")
    return clustered.select("company_name", "cluster_id", mean_ratio, "distance")


def _decompose(
    days: DataFrame, is_held_out: Column, monthly_mean: Callable[[Column], Column]
) -> DataFrame:
    """Estimate each day's ``weekday_effect`` and its seasonally ``adjusted`` log flight count.

    All estimates derive from ``known``, which is null on held-out days to prevent data leakage.
    """
    aggregate_by_weekday = partial(
        _aggregate_by_date_part, F.dayofweek("flight_date"), 7
    )
    flights = F.expr("departures + arrivals")
    deviation = F.col("deviation")
    log_residual = F.ln("known") - F.col("month_level")
    smoothed_count = aggregate_by_weekday(F.count, deviation) + WEEKDAY_SHRINKAGE
    return (
        days.select(
            *DAY_KEYS,
            F.last_day("flight_date").alias("month"),
            flights.alias("actual_flights"),
            F.when(~is_held_out, flights).alias("known"),
        )
        .withColumns(
            {
                "month_mean": monthly_mean(F.col("known")),
                "month_level": monthly_mean(F.ln("known")),
            }
        )
        .withColumn(
            "deviation", F.when(F.abs(log_residual) < SPIKE_THRESHOLD, log_residual)
        )
        .withColumn(
            "weekday_effect",
            F.zeroifnull(aggregate_by_weekday(F.sum, deviation)) / smoothed_count,
        )
        .withColumn("adjusted", F.expr("month_level + deviation - weekday_effect"))
    )


def _aggregate_by_date_part(
    part: Column, parts: int, aggregate: Callable[[Column], Column], value: Column
) -> Column:
    """Aggregate ``value`` per series and date ``part``, an integer from 1 to ``parts``.

    Partitioning the window by part would re-sort all rows in the task and buffer them alongside
    the other sorts. Conditional aggregates over the whole series reuse the existing sort order.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    part_aggs = (
        aggregate(F.when(part == i, value)).over(series_window)
        for i in range(1, parts + 1)
    )
    return F.element_at(F.array(*part_aggs), part)


def _predictions(decomposed: DataFrame, level: Column, baseline: Column) -> DataFrame:
    # Round off floating-point noise from the windows' summation order so reruns are deterministic.
    predicted = six_decimals(
        F.expr("coalesce(exp(level + weekday_effect), baseline_flights)")
    )
    return (
        decomposed.withColumns({"level": level, "baseline_flights": baseline})
        .filter("known IS NULL AND baseline_flights IS NOT NULL")
        .select(
            *DAY_KEYS,
            "actual_flights",
            "baseline_flights",
            predicted.alias("predicted_flights"),
        )
    )


def _publish(
    warehouse: Warehouse, model_name: str, predictions: DataFrame
) -> DataFrame:
    stored = warehouse.replace_table(f"{model_name}_predictions", predictions)
    warehouse.report(f"{model_name}_errors", compute_prediction_errors(stored))
    return stored
