"""Detect table regions on report pages that have no bounding box in the template."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.dates import parse_date
from airside.operators.joins import lookup
from airside.plans.flights.repair import DATE_FORMAT
from airside.plans.flights.reports import unreadable_templates
from airside.sources.landing import read_landed
from airside.sources.printed_pages import (
    PAGE_KEY,
    group_words_into_lines,
    extract_page_regions,
)
from airside.storage import checkpoint

# A numeric cell contains one or two counts, or a "not available" placeholder.
NUMERIC_CELL_PATTERN = r"\A *(?:(?:[0-9]+|-|k\.A\.) *)++\z"

# Digit width in points. Numbers are right-aligned, so their right edge is also the column's.
DIGIT_WIDTH = 5.0

# Padding in points between the table's words and the proposed bounding box.
MARGIN = 3.0


def detect_table_regions(words: DataFrame) -> DataFrame:
    """Infer the bounding box of each page's daily table from its words alone.

    The left and right edges are medians, which makes them robust to margin notes. They use lines
    where numbers directly follow a date, falling back to lines that end in their only date. Table
    lines are those with a date followed only by numbers between the edges. This excludes chart
    axes, which have several dates, and footers, where text follows the date.
    """

    def page_median(edge: Column) -> Column:
        page_window = Window.partitionBy(*PAGE_KEY)
        numeric_line_edge = F.when(F.length("run") > 1, edge)
        medians = (
            F.percentile_approx(col, 0.5).over(page_window)
            for col in (numeric_line_edge, edge)
        )
        return F.coalesce(*medians)

    last_word = F.expr("get(words, start + length(run) - 1)")
    right_edge = last_word["x"] + DIGIT_WIDTH * F.length(last_word["word"])
    words_in_bounds = F.expr("filter(words, placed -> placed.x BETWEEN x1 AND x2)")
    return (
        group_words_into_lines(words)
        .withColumn("kinds", _classify_words(F.col("words")))
        .withColumn("run", F.expr("regexp_substr(kinds, 'DF+')"))
        .withColumn(
            "run", F.expr("coalesce(run, if(kinds RLIKE '^[^D]*D$', 'D', NULL))")
        )
        .withColumn("start", F.expr("instr(kinds, run) - 1"))
        .withColumns(
            {
                "x1": page_median(F.expr("get(words, start).x")) - MARGIN,
                # The median picks the lower of two middle values; negate to get the outer one here too.
                "x2": MARGIN - page_median(-right_edge),
            }
        )
        .filter(_classify_words(words_in_bounds).rlike("^DF*$"))
        .groupBy(*PAGE_KEY, "x1", "x2")
        .agg(
            (F.min("top") - MARGIN).alias("y1"),
            (F.max("bottom") + MARGIN).alias("y2"),
            F.count("*").alias("line_count"),
        )
    )


def report_region_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a table bounding box for each page whose template entry is missing or malformed.

    Returns the template entry columns, plus the table's ``line_count`` and the ``reason`` detection
    was needed. Pages without a table have null coordinates and are flagged in ``outcome``.
    """
    reports = read_landed(spark, data_dir, "flight_reports")
    words = read_landed(spark, data_dir, "report_words")
    regions = extract_page_regions(reports, "template_json")
    unmatched_words = checkpoint(
        lookup(words, regions, PAGE_KEY, spread_by="y", how="left_anti")
    )
    pages = unmatched_words.select(*PAGE_KEY).distinct()
    reasons = unreadable_templates(reports).select("report_id", "reason")
    return (
        lookup(pages, reasons, ["report_id"], spread_by="page_no")
        .join(detect_table_regions(unmatched_words.dropna()), list(PAGE_KEY), "left")
        .selectExpr(
            "* EXCEPT (reason, line_count)",
            "coalesce(line_count, 0) AS line_count",
            "x2 - x1 AS width",
            "y2 - y1 AS height",
            "coalesce(reason, 'page_not_in_template') AS reason",
            "if(line_count IS NULL, 'no_dated_line', 'proposed') AS outcome",
        )
    )


def _classify_words(words: Column) -> Column:
    """Encode a line's words as a string of type codes: D (date), F (numeric) or T (other text).

    A word containing a date followed by numbers is classified as D.
    """

    def classify_word(word_struct: Column) -> Column:
        first_token = F.substring_index(F.trim(word_struct["word"]), " ", 1)
        is_date = parse_date(first_token, DATE_FORMAT).isNotNull()
        return (
            F.when(is_date, "D")
            .when(word_struct["word"].rlike(NUMERIC_CELL_PATTERN), "F")
            .otherwise("T")
        )

    return F.array_join(F.transform(words, classify_word), "")
