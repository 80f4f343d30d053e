"""Profile a table before cleaning: missing values, ranges and frequent values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.functions.text import null_if_missing
from airside.operators.ordering import order_by_columns, with_row_numbers
from airside.operators.projections import nan_to_null
from airside.storage import checkpoint

# An HLL sketch with 2 ** 14 registers estimates a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A top-k sketch's count error is at most 2.2 * rows / counters. Sketches use at least MIN_COUNTERS
# counters; MAX_COUNTERS is Spark's limit.
MIN_COUNTERS, MAX_COUNTERS = 10_000, 1_000_000

# Sketches use COUNTERS_PER_SHARE / min_share counters to keep the error small relative to min_share.
COUNTERS_PER_SHARE = 15

PROFILE_SCHEMA = """column_name string, col_idx int, data_type string, row_count bigint,
    non_null_count bigint, null_count bigint"""


class ProfileObserver:
    """Collects :func:`profile_table` metrics while ``rows`` is written, without an extra scan."""

    def __init__(self, df: DataFrame):
        self._types = df.dtypes
        self._observation = Observation()
        values = (
            (
                F.nanvl(column(name), F.lit(None))
                if dtype in ("float", "double")
                else column(name)
            )
            for name, dtype in self._types
        )
        counts = (
            F.count(value).alias(str(index)) for index, value in enumerate(values)
        )
        self.rows = df.observe(self._observation, F.count("*").alias("rows"), *counts)

    def profile(self) -> list[dict]:
        """Wait for the first action on ``rows`` and return a ``PROFILE_SCHEMA`` dict per column."""
        counts = self._observation.get
        return [
            {
                "column_name": name,
                "col_idx": index,
                "data_type": dtype.removesuffix("_ntz"),
                "row_count": counts["rows"],
                "non_null_count": counts[str(index)],
                "null_count": counts["rows"] - counts[str(index)],
            }
            for index, (name, dtype) in enumerate(self._types)
        ]


def find_profile_losses(
    before: Sequence[dict], after: Sequence[dict], max_loss: float
) -> list[str]:
    """Report counts that dropped by more than the fraction ``max_loss`` between two profiles.

    Checks the row count and the non-null count of each column in ``before``. A dropped column is
    treated as having lost all its values.
    """

    def extract_counts(profile: Sequence[dict]) -> dict[str, int]:
        non_null_counts = {
            f"values of {record['column_name']}": record["non_null_count"]
            for record in profile
        }
        return {"rows": profile[0]["row_count"], **non_null_counts}

    after_counts = extract_counts(after)
    return [
        f"{after_counts.get(metric, 0)} of {count} {metric}"
        for metric, count in extract_counts(before).items()
        if count - after_counts.get(metric, 0) > max_loss * count
    ]


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's index, data type, and null and non-null counts. NaN counts as null."""
    dtypes = dict(df.dtypes)
    row_count = F.count("*")

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "col_idx": F.lit(df.columns.index(name)),
            "data_type": F.lit(dtypes[name].removesuffix("_ntz")),
            "row_count": row_count,
            "non_null_count": F.count(column(name)),
        }

    counts_df = _aggregate_per_column(nan_to_null(df), df.columns, build_metrics)
    return counts_df.withColumn("null_count", F.expr("row_count - non_null_count"))


def global_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, minimum and maximum."""

    def build_metrics(name: str) -> dict[str, Column]:
        value = column(name)
        return {
            "value_count": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return _aggregate_per_column(df, measures, build_metrics)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count using a fixed-size HyperLogLog sketch."""

    def build_metrics(name: str) -> dict[str, Column]:
        value = column(name)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        sketch = F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
        estimate = F.hll_sketch_estimate(sketch)
        return {"non_null_count": F.count(value), "distinct_estimate": estimate}

    return _aggregate_per_column(nan_to_null(df), df.columns, build_metrics)


def estimate_frequent_values(
    df: DataFrame, names: Sequence[str], min_share: float
) -> DataFrame:
    """Find strings estimated to make up at least ``min_share`` of a column's non-null values.

    Each task builds one sketch per column, sized for ``min_share``. Only the sketches are shuffled.
    """
    if not COUNTERS_PER_SHARE / MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"min_share must be from {COUNTERS_PER_SHARE / MAX_COUNTERS:f} to 1"
        )
    num_counters = max(MIN_COUNTERS, round(COUNTERS_PER_SHARE / min_share))
    unpivoted_df = df.unpivot([], columns(names), "column_name", "cell_text").dropna()
    # Upper bound on the number of distinct values that can reach min_share.
    top_k = int(1 / min_share) + 1
    top_values_df = unpivoted_df.groupBy("column_name").agg(
        F.expr(f"approx_top_k(cell_text, {top_k}, {num_counters}) AS top"),
        F.count("*").alias("non_null_count"),
    )
    return top_values_df.select(
        "column_name",
        F.inline("top").alias("cell_text", "count_estimate"),
        "non_null_count",
    ).filter(F.col("count_estimate") >= min_share * F.col("non_null_count"))


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return each non-null value's ``row_count``, ``share`` and ``freq_rank``.

    Rank ties are broken by value.
    """
    value = column(name)
    counts_df = (
        df.filter(value.isNotNull()).groupBy(value).agg(F.count("*").alias("row_count"))
    )
    by_frequency = order_by_columns(counts_df, -F.col("row_count"), value)
    total_count = by_frequency.rows.agg(F.sum("row_count")).scalar()
    return with_row_numbers(by_frequency, {"_before": []}).select(
        value,
        "row_count",
        (F.col("row_count") / total_count).alias("share"),
        (F.col("_before") + 1).alias("freq_rank"),
    )


def nulls_by_group(
    df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return the groups containing nulls for each column, and count them as ``affected_groups``."""
    counts_df = df.groupBy(columns(keys)).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(column(name).isNull()).alias(name) for name in names),
    )
    unpivoted_df = counts_df.unpivot(
        columns([*keys, "row_count"]), columns(names), "column_name", "null_count"
    )
    affected_df = checkpoint(unpivoted_df.filter("null_count > 0"))
    totals_df = affected_df.groupBy("column_name").agg(
        F.count("*").alias("affected_groups")
    )
    # Safe to broadcast: the totals have at most one row per checked column.
    return affected_df.join(F.broadcast(totals_df), "column_name")


def cast_failures(
    df: DataFrame, validity_checks: Mapping[str, Column], id_column: str
) -> DataFrame:
    """Count occurrences of each string that fails its column's check, ignoring missing values."""
    invalid_values = (
        F.when(~is_valid, column(name)).alias(name)
        for name, is_valid in validity_checks.items()
    )
    return (
        df.select(column(id_column), *invalid_values)
        .unpivot(column(id_column), columns(validity_checks), "column_name", "bad_text")
        .filter(null_if_missing("bad_text").isNotNull())
        .groupBy("column_name", "bad_text")
        .agg(
            F.count("*").alias("row_count"),
            F.min(column(id_column)).alias("first_row_id"),
        )
    )


def _aggregate_per_column(
    df: DataFrame,
    names: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate the given columns in a single pass and return one row per column."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(value.alias(field) for field, value in build_metrics(name).items()),
        )
        for name in names
    ]
    return df.agg(F.array(metric_structs).alias("_columns")).select(
        F.inline("_columns")
    )
