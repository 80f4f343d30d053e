"""Report schema drift across delivered CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.names import column
from airside.functions.numbers import PLAIN_DECIMAL, PLAIN_INTEGER
from airside.functions.text import null_if_empty, null_if_missing
from airside.plans.deliveries.readers import load_files
from airside.sources.delivered_csv import field, parse_csv_records
from airside.sources.warehouse import Warehouse

EXPECTED_CASE_COLUMNS = (
    "location",
    "date",
    "new_cases",
    "new_tests",
    "stringency_index",
    "new_deaths",
)

# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
COLUMN_TYPES = ("empty", "integer", "decimal", "text")


def csv_type_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file without sampling."""
    files = load_files(spark, data_dir)
    value = F.col("value")
    matches_header = F.col("fits_header")
    type_idx = (
        F.when(value.isNull(), 0)
        .when(value.rlike(PLAIN_INTEGER), 1)
        .when(value.rlike(PLAIN_DECIMAL), 2)
        .otherwise(3)
    )
    return (
        parse_csv_records(files, keep_empty_files=True)
        .select("*", F.posexplode("header").alias("col_idx", "heading"))
        .withColumn(
            "value", F.when(matches_header, null_if_missing(F.get("fields", "col_idx")))
        )
        .groupBy("file_id", "col_idx", null_if_empty("heading").alias("column_name"))
        .agg(
            F.count(value).alias("non_null_count"),
            F.count_if(matches_header & value.isNull()).alias("null_count"),
            F.get(F.lit(list(COLUMN_TYPES)), F.max(type_idx)).alias("inferred_type"),
        )
    )


def select_existing(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    expected_cols: Sequence[str] = EXPECTED_CASE_COLUMNS,
) -> DataFrame:
    """Select the expected columns from each COVID file and report which are present or missing.

    Writes the selected columns of all files to the ``delivered_case_columns`` table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = load_files(spark, data_dir, "covid")
    fields = [field(name).alias(name) for name in expected_cols]
    selected = parse_csv_records(files).filter("fits_header").select("file_id", *fields)
    counts = (
        warehouse.replace_table("delivered_case_columns", selected)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            sum(F.count(column(name)) for name in expected_cols).alias("value_count"),
        )
    )
    expected = F.lit(list(expected_cols))
    missing = F.array_except(expected, "header")
    file_schemas = files.select(
        "file_id",
        null_if_empty(F.array_join(F.array_except(expected, missing), ",")).alias(
            "kept_columns"
        ),
        null_if_empty(F.array_join(missing, ",")).alias("absent_columns"),
    )
    return file_schemas.join(counts, "file_id", "left").fillna(0)
