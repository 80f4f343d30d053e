"""Build the directory of listed companies from search and profile pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.functions.text import split_once, strip_literal
from airside.operators.duplicates import get_latest_per_key
from airside.operators.faults import inject_duplicates, inject_nulls, evaluate_recovery
from airside.operators.joins import lookup, lookup_override
from airside.plans.focus import FOCUS
from airside.sources.landing import filter_by_kind, read_landed
from airside.sources.lineage import stages
from airside.sources.warehouse import Warehouse
from airside.sources.web_pages import (
    FieldSelector,
    get_cell,
    read_records,
    read_tables,
    find_table_by_class,
)
from airside.storage import checkpoint

RESULT_TABLE_CLASS = "search-table-data"
SYMBOL_HEADING = "Symbol"

# HTML selector for each field on a profile page.
PROFILE_FIELDS = {
    "company_name": FieldSelector("h1", "lbl quote-name"),
    "ticker": FieldSelector("p", "lbl quote-code"),
    "profile": FieldSelector("p", "lbl profile-body"),
    "industry": FieldSelector("p", "lbl about-value", 0),
    "address1": FieldSelector("p", "lbl about-value", 1),
    "address2": FieldSelector("p", "lbl about-value", 2),
    "country": FieldSelector("p", "lbl about-value", 3),
    "phone": FieldSelector("p", "lbl about-value about-phone"),
    "website": FieldSelector("a", "lbl about-value website"),
}

# Sort keys that order the fetches of a subject from oldest to latest.
FETCH_ORDER = ("fetched_at", "page_id")

DIRECTORY_COLUMNS = (
    "company_name",
    "ticker",
    "profile",
    "industry",
    "address1",
    "address2",
    "address3",
    "country",
    "phone_prefix",
    "phone",
    "website",
)


def extract_search_results(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``symbol`` for every row of the search result tables."""
    header = F.get("rows", 0)
    return (
        read_tables(filter_by_kind(pages, "search").select("page_id", "html"))
        .withColumn("rows", find_table_by_class(RESULT_TABLE_CLASS)["cells"])
        .withColumn(
            "symbol_idx", F.array_position(header, SYMBOL_HEADING).cast("int") - 1
        )
        .select("page_id", "symbol_idx", F.posexplode("rows").alias("row_idx", "cells"))
        .filter("row_idx > 0")
        .select("page_id", get_cell("cells", F.col("symbol_idx")).alias("symbol"))
        .filter("symbol IS NOT NULL")
    )


def extract_profile_records(pages: DataFrame) -> DataFrame:
    """Return one record per complete profile page. Supports streaming DataFrames."""
    profiles = filter_by_kind(pages, "profile").selectExpr(
        *FETCH_ORDER, "subject AS symbol", "html"
    )
    return read_records(profiles, PROFILE_FIELDS)


def get_latest_listed_records(pages: DataFrame) -> DataFrame:
    """Return the latest profile record for each symbol in the search results."""
    latest = get_latest_per_key(extract_profile_records(pages), ["symbol"], FETCH_ORDER)
    return latest.join(
        extract_search_results(pages).select("symbol").distinct(), "symbol", "left_semi"
    )


def apply_corrections(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Correct names and countries, split phone numbers and drop excluded companies.

    Exclusions and country overrides match on the corrected name. ``records`` is scanned twice.
    """
    prefix, number = split_once("phone", ".")
    name_map = fixes.selectExpr(
        "company_name", "coalesce(new_name, company_name) AS right_name"
    )
    rules = fixes.selectExpr(
        "company_name AS right_name", "new_country AS country", "is_dropped"
    )
    corrections = lookup(name_map, rules, ["right_name"], spread_by="company_name")
    return (
        records.withColumn("record", F.hash("*"))
        .transform(
            lookup_override,
            corrections,
            ["company_name"],
            "country",
            "address3",
            "record",
        )
        .withColumns(
            {
                "company_name": F.coalesce("right_name", "company_name"),
                "phone_prefix": prefix,
                "phone": strip_literal(number, "."),
            }
        )
        .filter("is_dropped IS NOT TRUE")
        .select(*DIRECTORY_COLUMNS)
    )


def clean_directory(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the corrections and deduplicate the result."""
    return apply_corrections(records, fixes).distinct()


def inject_record_defects(
    records: DataFrame, duplicate_country: str, null_ticker_country: str
) -> DataFrame:
    """Duplicate one country's records and set the ticker to null in another's."""
    return (
        records.drop(*FETCH_ORDER)
        .transform(inject_duplicates, F.col("country") == duplicate_country)
        .transform(inject_nulls, "ticker", F.col("country") == null_ticker_country)
    )


def load_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directory from the landed pages and corrections."""
    records = checkpoint(
        get_latest_listed_records(read_landed(spark, data_dir, "landed_pages"))
    )
    return clean_directory(records, read_landed(spark, data_dir, "company_fixes"))


def search_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count, page count and first page ID for each symbol in the search results."""
    hits = extract_search_results(read_landed(spark, data_dir, "landed_pages"))
    return hits.groupBy("symbol").agg(
        F.count("*").alias("hit_count"),
        F.count_distinct("page_id").alias("page_count"),
        F.min("page_id").alias("first_page_id"),
    )


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a company record from every profile page that has all nine fields."""
    return extract_profile_records(read_landed(spark, data_dir, "landed_pages")).drop(
        "fetched_at"
    )


@stages("airport", sources=["landed_pages", "company_fixes"])
def company_directory(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the cleaned directory of the companies in the search results.

    Writes the raw extracted records to a source snapshot and stages the ``airport`` table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = checkpoint(
        get_latest_listed_records(read_landed(spark, data_dir, "landed_pages"))
    )
    warehouse.snapshot("source", "airport", records)
    fixes = read_landed(spark, data_dir, "company_fixes")
    return warehouse.stage("airport", clean_directory(records, fixes))


def directory_dirty(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    duplicate_country: str = FOCUS[0].country,
    null_ticker_country: str = FOCUS[1].country,
) -> DataFrame:
    """Inject known defects into the extracted records and write a dirty snapshot to test cleaning.

    Duplicates one country's records and sets the ticker to null in another's.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = get_latest_listed_records(read_landed(spark, data_dir, "landed_pages"))
    dirty = checkpoint(
        inject_record_defects(records, duplicate_country, null_ticker_country)
    )
    warehouse.snapshot("dirty", "airport", dirty)
    return dirty


def directory_dirty_clean(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    duplicate_country: str = FOCUS[0].country,
    null_ticker_country: str = FOCUS[1].country,
) -> DataFrame:
    """Inject defects, clean the records and classify each as intact, damaged or lost.

    Writes the source and dirty snapshots, and stages the cleaned records as ``airport_recleaned``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = checkpoint(
        get_latest_listed_records(read_landed(spark, data_dir, "landed_pages"))
    )
    dirty = inject_record_defects(records, duplicate_country, null_ticker_country)
    fixes = read_landed(spark, data_dir, "company_fixes")
    cleaned = apply_corrections(dirty.select(*PROFILE_FIELDS), fixes)
    comparison = checkpoint(
        evaluate_recovery(apply_corrections(records, fixes), cleaned)
    )
    staged = comparison.filter("status != 'lost'").select(*DIRECTORY_COLUMNS)
    run_concurrently(
        spark,
        partial(warehouse.snapshot, "source", "airport", records),
        partial(warehouse.snapshot, "dirty", "airport", dirty),
        partial(warehouse.stage, "airport_recleaned", staged),
    )
    return comparison
