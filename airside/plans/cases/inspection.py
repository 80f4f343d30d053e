"""Profile the data quality of the raw COVID case feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators import ordering, profiling
from airside.operators.duplicates import find_duplicate_rows
from airside.operators.filters import count_non_null
from airside.plans.cases.cleaning import (
    CONTENT_COLUMNS,
    MEASURES,
    MIN_NON_NULL_TOTALS,
    filter_country_rows,
    load_case_feed,
)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows in the feed, excluding the first occurrence of each."""
    duplicates = find_duplicate_rows(
        load_case_feed(spark, data_dir).drop("received_at"), CONTENT_COLUMNS, "row_id"
    )
    return duplicates.select(
        "row_id", "first_row_id", "copy_no", "location_name", "case_date"
    )


def nulls_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts per column and location, and the number of affected locations."""
    profiled_cols = ["continent", *MEASURES, "population"]
    null_counts = profiling.nulls_by_group(
        load_case_feed(spark, data_dir), ["location_name"], profiled_cols
    )
    return null_counts.selectExpr(
        "column_name",
        "location_name",
        "null_count",
        "row_count",
        "affected_groups AS affected_locations",
    )


def coverage_by_group(
    spark: SparkSession, data_dir: str, min_totals: int = MIN_NON_NULL_TOTALS
) -> DataFrame:
    """Count non-null case totals per country, add the maximum count and flag sparse countries."""
    country_df = filter_country_rows(load_case_feed(spark, data_dir))
    counts = count_non_null(country_df, ["location_name"], "total_cases")
    return counts.withColumns(
        {
            "max_count": counts.agg(F.max("value_count")).scalar(),
            "is_sparse": F.col("value_count") < min_totals,
        }
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill totals and stringency in file order, flagging values from another location.

    ``crossed`` shows where an unpartitioned fill leaks values; the cleaning job fills per country.
    """
    fill_cols = ["total_cases", "stringency_index"]
    with_source_location = load_case_feed(spark, data_dir).selectExpr(
        "row_id",
        "location_name",
        *(
            f"if({n} IS NULL, NULL, struct({n} AS value, location_name)) AS {n}"
            for n in fill_cols
        ),
    )
    is_cross_location = F.expr(
        " OR ".join(f"{name}.location_name != location_name" for name in fill_cols)
    )
    return ordering.forward_fill(
        ordering.order_by_id(with_source_location, "row_id"), fill_cols
    ).select(
        "row_id",
        "location_name",
        *(F.col(f"{name}.value").alias(name) for name in fill_cols),
        is_cross_location.eqNullSafe(True).alias("crossed"),
    )
