"""Standalone extraction steps for landed HTML pages and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions import dates
from airside.functions.text import null_if_empty, strip_thousands
from airside.operators import projections
from airside.plans.companies.directory import PROFILE_FIELDS, RESULT_TABLE_CLASS
from airside.plans.companies.environment import AIRBORNE_SELECTOR
from airside.plans.companies.ratings import RATING_FIELDS
from airside.plans.traffic.amounts import (
    CATEGORIES,
    YEAR_RANGES,
    extract_category_rows,
    validate_workbooks,
    load_traffic,
)
from airside.sources import literals, web_pages
from airside.sources.landing import filter_by_kind, read_landed
from airside.sources.workbooks import explode_range_cells, read_ranges


def html_table_select(
    spark: SparkSession, data_dir: str, class_name: str = RESULT_TABLE_CLASS
) -> DataFrame:
    """Extract cells and their headers from each search page's first table with the given CSS class.

    Short rows are padded with nulls to the header width; extra cells get a null header.
    """
    tables = web_pages.read_tables(_load_pages(spark, data_dir, "search"))
    return (
        tables.withColumn("rows", web_pages.find_table_by_class(class_name))
        .withColumn("headings", F.get("rows", 0)["cells"])
        .select("*", F.posexplode("rows.cells").alias("row_idx", "cells"))
        .filter("row_idx > 0")
        .select(
            "*",
            F.posexplode(F.arrays_zip("headings", "cells")).alias("col_idx", "pair"),
        )
        .withColumn("heading", F.col("pair.headings"))
        .withColumn("cell_text", strip_thousands(null_if_empty(F.col("pair.cells"))))
        .select("page_id", "row_idx", "col_idx", "heading", "cell_text")
    )


def html_table_match(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "[Ee]missions",
    occurrence: int = 0,
) -> DataFrame:
    """Extract the body cells of each environment page's n-th table matching ``pattern``."""
    tables = web_pages.read_tables(
        _load_pages(spark, data_dir, "env_multi", "env_single")
    )
    table = web_pages.find_table_by_cell(lambda cell: cell.rlike(pattern), occurrence)
    rows = F.posexplode(web_pages.get_body_rows(table, skip=1)).alias(
        "row_idx", "cells"
    )
    return (
        tables.select("page_id", rows)
        .select(
            "page_id", "row_idx", F.posexplode("cells").alias("col_idx", "cell_text")
        )
        .withColumn("cell_text", strip_thousands(null_if_empty("cell_text")))
    )


def html_record_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name, ticker and website from every profile page that has all three fields."""
    fields = {
        name: PROFILE_FIELDS[name] for name in ("company_name", "ticker", "website")
    }
    return web_pages.read_records(_load_pages(spark, data_dir, "profile"), fields)


def html_repeated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each rating page's ESG scores. Peer scores come first and the company's own last."""
    selector = RATING_FIELDS["esg_score"].selector
    scores = F.col("elements")[0]
    return (
        web_pages.read_elements(_load_pages(spark, data_dir, "rating"), [selector])
        .select("*", F.posexplode(scores).alias("position", "score_text"))
        .withColumn("score_text", null_if_empty("score_text"))
        .withColumn("is_own", F.col("position") == F.size(scores) - 1)
        .drop("elements")
    )


def attach_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign units by row position in airborne emission tables with exactly one row per unit."""
    tables = web_pages.read_tables(_load_pages(spark, data_dir, "env_multi"))
    table = web_pages.find_table_by_cell(
        lambda cell: cell.contains(AIRBORNE_SELECTOR.topic)
    )
    indicators = (
        tables.withColumn("rows", web_pages.get_body_rows(table, skip=1))
        .filter(F.size("rows") == len(AIRBORNE_SELECTOR.units))
        .select("page_id", F.posexplode("rows").alias("row_idx", "cells"))
        .select("page_id", "row_idx", web_pages.get_cell("cells", 0).alias("indicator"))
    )
    return projections.attach_by_position(
        indicators,
        "unit",
        AIRBORNE_SELECTOR.units,
        position="row_idx",
        keys=["page_id"],
    )


def block_header_to_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each workbook category row with the airport from its block header."""
    workbooks = read_ranges(
        read_landed(spark, data_dir, "traffic_workbooks"), YEAR_RANGES
    )
    rows = extract_category_rows(workbooks)
    return rows.select("workbook_id", "report_year", "row_idx", "airport", "category")


def month_name_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month column headers of valid workbooks into month-start dates."""
    validated_df = validate_workbooks(read_landed(spark, data_dir, "traffic_workbooks"))
    headers = explode_range_cells(validated_df.filter("reason IS NULL")).filter(
        "row_idx = 0 AND col_idx > 0"
    )
    return headers.select(
        "workbook_id",
        "col_idx",
        F.col("cell_text").alias("month_name"),
        dates.month_name_to_date("cell_text", "report_year").alias("month_start"),
    )


def literal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the English category name to each monthly amount from an inline lookup table."""
    records = [
        {"category": label, "measure": name} for name, label in CATEGORIES.items()
    ]
    lookup_df = literals.literal_table(
        spark, records, "category string, measure string"
    )
    return load_traffic(spark, data_dir).join(
        F.broadcast(lookup_df), "category", "left"
    )


def _load_pages(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return filter_by_kind(read_landed(spark, data_dir, "landed_pages"), *kinds).select(
        "page_id", "html"
    )
