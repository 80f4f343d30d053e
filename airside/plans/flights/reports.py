"""Extract daily flights from printed traffic reports, which have one month's table per page."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.functions.dates import parse_date
from airside.functions.text import null_non_numeric
from airside.operators.duplicates import get_latest_per_key
from airside.operators.joins import lookup
from airside.operators.projections import keep_parsed
from airside.plans.flights.repair import DATE_FORMAT, DAY_KEYS, repair_days
from airside.sources import printed_pages
from airside.sources.landing import read_landed
from airside.sources.printed_pages import PAGE_KEY
from airside.sources.warehouse import Warehouse

MAX_COUNT_DIGITS = 9


def extract_report_lines(words: DataFrame, regions: DataFrame) -> DataFrame:
    """Parse each region's lines as date, arrivals and departures, dropping any with no valid date."""
    lines = printed_pages.extract_table_lines(
        printed_pages.filter_words_in_regions(words, regions), width=3
    )
    arrivals, departures = (
        null_non_numeric(F.get("cells", position), MAX_COUNT_DIGITS).cast("bigint")
        for position in (1, 2)
    )
    return keep_parsed(
        lines, "flight_date", parse_date(F.get("cells", 0), DATE_FORMAT)
    ).select(
        *PAGE_KEY,
        "line_no",
        "flight_date",
        arrivals.alias("arrivals"),
        departures.alias("departures")
    )


def unreadable_templates(reports: DataFrame) -> DataFrame:
    """Return the reports whose template is missing or malformed, with the ``reason``."""
    reason = F.expr(
        "if(template_json IS NULL, 'missing_template', 'malformed_template')"
    )
    is_invalid = printed_pages.parse_template("template_json").isNull()
    return reports.filter(is_invalid).withColumn("reason", reason)


def region_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reports' daily tables from the words inside each page's template region."""
    reports = read_landed(spark, data_dir, "flight_reports")
    regions = printed_pages.extract_page_regions(reports, "template_json")
    return extract_report_lines(read_landed(spark, data_dir, "report_words"), regions)


def daily_flights(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a repaired, gap-free daily time series per airport from printed reports.

    Overlapping days are deduplicated by latest publication. Stages the table ``daily_flights`` and
    lists reports with a missing or malformed template in the report ``unreadable_templates``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = read_landed(spark, data_dir, "flight_reports")
    words = read_landed(spark, data_dir, "report_words")
    lines = region_table_extract(spark, data_dir).transform(
        lookup,
        reports.drop("template_json"),
        ["report_id"],
        "flight_date",
        "inner",
        words,
    )
    days = get_latest_per_key(lines, DAY_KEYS, ["published_at", *PAGE_KEY, "line_no"])
    staged, _ = run_concurrently(
        spark,
        partial(warehouse.stage, "daily_flights", repair_days(days)),
        partial(
            warehouse.report, "unreadable_templates", unreadable_templates(reports)
        ),
    )
    return staged
