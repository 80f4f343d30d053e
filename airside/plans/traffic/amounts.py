"""Extract monthly amounts from traffic workbooks.

The first sheet has one range per year: a header row of month names, then four blocks, each with
an airport row and five category rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.dates import month_name_to_date, month_number
from airside.functions.text import null_if_empty
from airside.operators.duplicates import get_latest_per_key
from airside.operators.reshape import block_header_to_column
from airside.sources.landing import read_landed
from airside.sources.lineage import stages
from airside.sources.warehouse import Warehouse
from airside.sources.workbooks import (
    SheetRanges,
    explode_range_cells,
    explode_range_rows,
    read_ranges,
)
from airside.storage import checkpoint

# Header row of each year's range; a range spans 25 rows and columns A to M.
YEAR_RANGES = SheetRanges(
    "report_year", {2021: 6, 2020: 35, 2019: 64, 2018: 93}, 25, 13
)
BLOCK_ROWS = 6

# Maps English category names to the German labels used in the workbooks.
CATEGORIES = {
    "passengers": "Fluggäste gesamt",
    "local_passengers": "Direktreisende",
    "transfer_passengers": "Umsteiger",
    "flights": "Flugbewegungen (an + ab)",
    "cargo": "Fracht & Post (t)",
}
GROUP_MARKER = "Gruppe"

AMOUNT_KEY = ("company_name", "airport", "category", "month_start")


def is_group_total() -> Column:
    """Return a predicate matching company-wide totals rather than individual airport rows."""
    return F.col("airport").contains(GROUP_MARKER)


def validate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Read each workbook's year ranges and add a rejection ``reason`` (null if valid)."""

    def has_month_names(year_range: Column) -> Column:
        headers = F.slice(year_range["rows"][0]["texts"], 2, 12)
        return F.forall(
            headers, lambda header: (month_number(header) > 0).eqNullSafe(True)
        )

    reason = F.when(F.isnull("ranges"), "unreadable").when(
        ~F.forall("ranges", has_month_names), "unknown_month_name"
    )
    return read_ranges(workbooks, YEAR_RANGES).withColumn("reason", reason)


def get_rejected_workbooks(validated_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation."""
    return validated_df.filter("reason IS NOT NULL").drop("ranges")


def extract_category_rows(workbooks: DataFrame) -> DataFrame:
    """Extract the workbooks' category rows, each with the ``airport`` from its block header."""
    label = null_if_empty(F.trim(F.get("texts", 0)))
    rows = (
        explode_range_rows(workbooks)
        .filter("row_idx > 0")
        .withColumns({"category": label, "body_idx": F.col("row_idx") - 1})
    )
    range_keys = ["company_name", "workbook_id", "report_year"]
    return block_header_to_column(
        rows, range_keys, "body_idx", "category", BLOCK_ROWS, "airport"
    )


def extract_workbook_amounts(valid_workbooks: DataFrame) -> DataFrame:
    """Return one row per numeric cell in the valid workbooks."""
    month_start = month_name_to_date(F.get("headings", "col_idx"), "report_year")
    return (
        extract_category_rows(valid_workbooks)
        .select("*", F.posexplode("numbers").alias("col_idx", "amount"))
        .filter("col_idx > 0 AND amount IS NOT NULL")
        .withColumn("month_start", F.when(F.col("col_idx") > 0, month_start))
        .select(*AMOUNT_KEY, "amount", "workbook_id", "published_at")
    )


def get_current_amounts(validated_df: DataFrame) -> DataFrame:
    """Return the distinct amounts from each company's latest valid workbook."""
    valid_workbooks = validated_df.filter("reason IS NULL")
    latest = get_latest_per_key(
        valid_workbooks, ["company_name"], ["published_at", "workbook_id"]
    )
    return extract_workbook_amounts(latest).select(*AMOUNT_KEY, "amount").distinct()


def load_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current monthly amounts from the landed workbooks."""
    return get_current_amounts(
        validate_workbooks(read_landed(spark, data_dir, "traffic_workbooks"))
    )


@stages("monthly_traffic", sources=["traffic_workbooks"])
def monthly_traffic(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpivot each company's latest workbook into a single long-format table of monthly amounts.

    Stages the table ``monthly_traffic``. Workbooks that cannot be opened or have an unknown month
    name are quarantined, and the previous valid edition is used as a fallback.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    validated_df = checkpoint(
        validate_workbooks(read_landed(spark, data_dir, "traffic_workbooks"))
    )
    return warehouse.stage(
        "monthly_traffic",
        get_current_amounts(validated_df),
        get_rejected_workbooks(validated_df),
    )


def xlsx_range_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    ranges: SheetRanges = YEAR_RANGES,
) -> DataFrame:
    """Return the raw, non-empty cells in the year ranges of every workbook.

    Workbooks that cannot be opened are listed in the ``unreadable_workbooks`` report.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    workbooks = checkpoint(
        read_ranges(read_landed(spark, data_dir, "traffic_workbooks"), ranges)
    )
    warehouse.report(
        "unreadable_workbooks", workbooks.filter("ranges IS NULL").drop("ranges")
    )
    return explode_range_cells(workbooks.select("workbook_id", "ranges"))
