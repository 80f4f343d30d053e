"""End-to-end pipeline from downloaded COVID files to a cleaned table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.operators.filters import count_non_null
from airside.plans.cases.cleaning import (
    MIN_NON_NULL_TOTALS,
    case_date,
    filter_country_rows,
    fill_missing_values,
    deduplicate_daily_cases,
)
from airside.plans.deliveries.readers import (
    CASE_HEADINGS,
    validate_case_records,
    load_files,
    get_rejected_records,
)
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint


def covid_files_clean(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_totals: int = MIN_NON_NULL_TOTALS,
) -> DataFrame:
    """Clean the COVID files as a single feed in arrival order, and flag sparse countries.

    Countries with fewer than ``min_totals`` non-null totals go to the ``sparse_countries`` report.
    The rest are staged as ``covid_from_files``; the source snapshot and quarantine share that name.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "covid_from_files"
    validated = checkpoint(validate_case_records(load_files(spark, data_dir, "covid")))
    accepted = validated.filter("reason IS NULL")
    reason = F.when(F.isnull("location_name"), "no_location").when(
        case_date().isNull(), "bad_date"
    )
    rejected = validated.unionByName(
        filter_country_rows(accepted).withColumn("reason", reason)
    )

    country_rows = filter_country_rows(accepted.dropna(subset="location_name")).select(
        F.struct("landed_at", "file_id", "record_no").alias("row_id"), *CASE_HEADINGS
    )
    non_null_counts = count_non_null(country_rows, ["location_name"], "total_cases")
    daily_cases = deduplicate_daily_cases(country_rows).join(
        non_null_counts, "location_name"
    )
    cleaned = checkpoint(
        fill_missing_values(daily_cases, "row_id.file_id", "value_count").withColumn(
            "is_sparse", F.col("value_count") < min_totals
        )
    )
    run_concurrently(
        spark,
        partial(
            warehouse.snapshot,
            "source",
            name,
            accepted.select("file_id", *CASE_HEADINGS),
        ),
        partial(warehouse.report, "sparse_countries", cleaned.filter("is_sparse")),
        partial(
            warehouse.stage,
            name,
            cleaned.filter("NOT is_sparse"),
            get_rejected_records(rejected),
        ),
    )
    return cleaned
