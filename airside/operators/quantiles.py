"""Exact and approximate box plot statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.operators.joins import lookup
from airside.operators.ordering import order_by_columns, with_exclusive_prefix_sums
from airside.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box, plus the tolerance.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-6

# A group with more distinct values than this is ranked across tasks rather than in a single task.
MAX_VALUES_PER_TASK = 200_000

# The rank error of an approximate quantile is at most the group size divided by this.
ESTIMATE_ACCURACY = 500


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute each group's exact quartiles, whiskers and outlier count.

    Quartiles are interpolated linearly. Rows with a null key or value are excluded.
    """
    counts = _value_counts(df, keys, value_col)
    quartiles = _compute_exact_quartiles(counts, keys, max_values_per_task).select(
        *columns(keys), *_quartile_columns()
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("value")
    fence_offset = IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    inlier = F.when(value.between(q1 - fence_offset, q3 + fence_offset), value)
    return (
        lookup(counts, quartiles, keys, spread_by="value")
        .groupBy(columns(keys))
        .agg(
            F.sum("rows").alias("value_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.sum(F.when(inlier.isNull(), F.col("rows")).otherwise(0)).alias(
                "outlier_count"
            ),
        )
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` and ``value_count``, excluding null keys and values."""
    quartiles = _compute_exact_quartiles(
        _value_counts(df, keys, value_col), keys, MAX_VALUES_PER_TASK
    )
    return quartiles.select(*columns(keys), *_quartile_columns(), "value_count").drop(
        "q1", "q3"
    )


def estimate_box_stats(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per group and ``measure``.

    This takes one pass and shuffles only sketches. Every estimate is one of the group's values.
    """
    probabilities = list(QUARTILES.values())
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(column(name)).alias("value_count"),
            F.min(column(name)).alias("min_value"),
            F.max(column(name)).alias("max_value"),
            F.percentile_approx(column(name), probabilities, ESTIMATE_ACCURACY).alias(
                "quartiles"
            ),
        )
        for name in measures
    ]
    return (
        df.groupBy(columns(keys))
        .agg(F.array(summaries).alias("_measures"))
        .select(*columns(keys), F.inline("_measures"))
        .filter("value_count > 0")
        .select("*", *_quartile_columns())
        .drop("quartiles")
    )


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    values = df.select(*columns(keys), column(value_col).alias("value")).dropna()
    return checkpoint(
        values.groupBy(*columns(keys), "value").agg(F.count("*").alias("rows"))
    )


def _quartile_columns() -> list[Column]:
    return [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]


def _compute_exact_quartiles(
    counts: DataFrame, keys: Sequence[str], max_values: int
) -> DataFrame:
    """Use Spark's in-memory percentile for small groups and distributed ranking for large ones."""
    group_sizes = counts.groupBy(columns(keys)).agg(
        F.count("*").alias("distinct_values"), F.sum("rows").alias("size")
    )
    large_groups = group_sizes.filter(F.col("distinct_values") > max_values)
    percentiles = F.percentile("value", list(QUARTILES.values()), F.col("rows"))
    aggs = [percentiles.alias("quartiles"), F.sum("rows").alias("value_count")]
    if large_groups.isEmpty():
        return counts.groupBy(columns(keys)).agg(*aggs)
    small_group_stats = (
        counts.join(large_groups, list(keys), "left_anti")
        .groupBy(columns(keys))
        .agg(*aggs)
    )
    return small_group_stats.unionByName(
        _compute_quartiles_by_rank(counts.join(large_groups, list(keys)), keys)
    )


def _compute_quartiles_by_rank(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col("value")))

    def interpolate_quantile(probability: float) -> Column:
        rank = probability * (F.col("size") - 1)
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank % 1)

    ordered = order_by_columns(
        counts.withColumnRenamed("rows", "below"), *keys, "value"
    )
    ranked = with_exclusive_prefix_sums(ordered, {"below": keys})
    quartiles = F.array(
        [interpolate_quantile(probability) for probability in QUARTILES.values()]
    )
    aggs = [quartiles.alias("quartiles"), F.max("size").alias("value_count")]
    return ranked.groupBy(columns(keys)).agg(*aggs)
