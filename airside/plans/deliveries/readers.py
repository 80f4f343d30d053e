"""Parse each kind of delivered CSV file into typed rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.functions.dates import parse_date
from airside.functions.numbers import plain_decimal
from airside.functions.text import null_if_missing
from airside.operators import reshape
from airside.operators.projections import compute_once
from airside.plans.cases.cleaning import MEASURES
from airside.plans.companies.ratings import with_numeric_scores
from airside.plans.prices.cleaning import PRICE_COLUMNS
from airside.sources.delivered_csv import field, parse_csv_records, decode_with_header
from airside.sources.documents import repartition_for_decoding
from airside.sources.landing import filter_by_kind, read_landed
from airside.sources.warehouse import Warehouse

# Mappings from warehouse column names to the CSV headers used by upstream teams.
CASE_HEADINGS = {
    "location_name": "location",
    "continent": "continent",
    "case_date": "date",
    "total_cases": "total_cases",
    "new_cases": "new_cases",
    "stringency_index": "stringency_index",
    "population": "population",
}
PRICE_HEADINGS = {
    "ticker": "ticker",
    "price_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj _Close",
}
RATING_ATTRIBUTES = {
    "esg_score": "ESG_score",
    "percentile_text": "percentile",
    "risk_level": "level",
    "environment_score": "Environment_Risk_Score",
    "social_score": "Social_Risk_Score",
    "governance_score": "Governance_Risk_Score",
}

INDICATOR_YEARS = (2017, 2018, 2019, 2020)


def load_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read and decode the landed files with their headers, optionally filtered by ``kinds``."""
    files = repartition_for_decoding(read_landed(spark, data_dir, "landed_files"))
    return decode_with_header(filter_by_kind(files, *kinds) if kinds else files)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the raw records that failed validation, with their rejection ``reason``."""
    rejected = validated.filter("reason IS NOT NULL")
    return rejected.select("file_id", "file_name", "record_no", "record", "reason")


def validate_price_records(files: DataFrame) -> DataFrame:
    """Parse share price files into their declared types and set ``reason`` on invalid records."""
    casts = {"price_date": parse_date("price_date", "yyyy-MM-dd")}
    casts |= {name: plain_decimal(name) for name in PRICE_COLUMNS}
    errors = [
        F.expr(f"if({n} IS NOT NULL AND typed.{n} IS NULL, 'bad_{n}', NULL)")
        for n in casts
    ]
    reason = F.coalesce(F.when(~F.col("fits_header"), "wrong_field_count"), *errors)
    return (
        parse_csv_records(files)
        .withColumns({name: field(heading) for name, heading in PRICE_HEADINGS.items()})
        .transform(
            compute_once,
            "typed",
            F.struct([v.alias(name) for name, v in casts.items()]),
        )
        .withColumn("reason", reason)
        .drop(*casts)
        .select("*", "typed.*")
    )


def get_valid_price_records(validated: DataFrame) -> DataFrame:
    """Return the share price records that passed validation."""
    return validated.filter("reason IS NULL").select("file_id", *PRICE_HEADINGS)


def validate_case_records(files: DataFrame) -> DataFrame:
    """Parse the seven required columns of COVID files and set ``reason`` on invalid records.

    A file-level error applies to all of the file's records, or to one null record if it has none.
    """
    missing = F.array_except(F.lit(list(CASE_HEADINGS.values())), "header")
    file_error = F.when(F.size("header") == 0, "empty_file").when(
        F.size(missing) > 0,
        F.concat(F.lit("missing_columns: "), F.array_join(missing, ", ")),
    )
    reason = F.expr(
        "coalesce(reason, if(fits_header, NULL, 'wrong_field_count')) AS reason"
    )
    fields = (field(heading).alias(name) for name, heading in CASE_HEADINGS.items())
    return (
        parse_csv_records(files.withColumn("reason", file_error), keep_empty_files=True)
        .filter("record IS NOT NULL OR reason IS NOT NULL")
        .select(
            "file_id", "file_name", "landed_at", "record_no", "record", reason, *fields
        )
        .withColumns({name: plain_decimal(name) for name in MEASURES})
    )


def csv_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the delivered share price files with an explicit schema.

    Every record is either returned or quarantined as ``delivered_prices``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    validated = validate_price_records(load_files(spark, data_dir, "share_price"))
    warehouse.quarantine("delivered_prices", get_rejected_records(validated))
    return get_valid_price_records(validated)


def covid_source_select(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Select the seven columns that the warehouse requires from the COVID files.

    Writes the ``covid`` source snapshot. Empty files, files missing a required column and
    records whose field count does not match the header are quarantined as ``covid_files``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    validated = validate_case_records(load_files(spark, data_dir, "covid"))
    accepted = validated.filter("reason IS NULL").select("file_id", *CASE_HEADINGS)
    run_concurrently(
        spark,
        partial(warehouse.snapshot, "source", "covid", accepted),
        partial(warehouse.quarantine, "covid_files", get_rejected_records(validated)),
    )
    return accepted


def melt_indicator_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = INDICATOR_YEARS
) -> DataFrame:
    """Unpivot environment files, whose year columns may vary, to one row per record and year."""
    wide = (
        parse_csv_records(load_files(spark, data_dir, "airport_env_ind"))
        .filter("fits_header")
        .select(
            "file_id",
            field("Airport").alias("company_name"),
            field("indicator").alias("indicator"),
            field("unit").alias("unit"),
            *(field(str(year)).alias(str(year)) for year in years),
        )
    )
    unpivoted = wide.unpivot(wide.columns[:4], None, "report_year", "amount")
    return unpivoted.withColumns(
        {
            "report_year": F.col("report_year").cast("int"),
            "amount": plain_decimal("amount"),
        }
    )


def transpose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose rating files from one column per company to one row per file and company."""
    rating_files = load_files(spark, data_dir, "rating_matrix")
    valid_files = rating_files.filter(F.array_contains("header", "attribute"))
    company_cols = F.expr("""
        filter(
            transform(header, (company_name, col_idx) -> struct(company_name, col_idx)),
            named -> named.company_name != ''
                AND named.col_idx >= array_position(header, 'attribute')
                AND named.col_idx = array_position(header, named.company_name) - 1)
        """)
    cells = (
        parse_csv_records(
            valid_files.withColumn("companies", company_cols), keep_empty_files=True
        )
        .withColumn("attribute", F.when(F.col("fits_header"), field("attribute")))
        .select("*", F.inline("companies"))
        .withColumn("value", null_if_missing(F.get("fields", "col_idx")))
    )
    return with_numeric_scores(
        reshape.transpose_records(
            cells,
            ["file_id", "company_name"],
            "attribute",
            "value",
            RATING_ATTRIBUTES,
            "record_no",
        )
    )
