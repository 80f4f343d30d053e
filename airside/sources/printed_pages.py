"""Reconstruct tables from the coordinates of words on printed pages.

Words have ``report_id``, ``page_no``, ``x``, ``y`` and ``word`` columns. Coordinates are in points
from the top left.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column
from airside.functions.text import split_merged_cells
from airside.operators.joins import lookup

PAGE_KEY = ("report_id", "page_no")

# A word more than this many points below the previous word starts a new line.
LINE_GAP = 3

_TEMPLATE_SCHEMA = (
    "array<struct<page double, x1 double, x2 double, y1 double, y2 double>>"
)


def parse_template(text: ColumnOrName) -> Column:
    """Parse a JSON array of page rectangles, returning null for any other input."""
    text = column(text)
    # On its own, from_json also accepts a single object and ignores content after the array.
    is_array = (
        text.rlike(r"(?s)\A\s*\[.*\]\s*\z") & F.json_array_length(text).isNotNull()
    )
    return F.when(
        is_array, F.from_json(text, _TEMPLATE_SCHEMA, {"allowSingleQuotes": "false"})
    )


def extract_page_regions(reports: DataFrame, template_col: str) -> DataFrame:
    """Collect the distinct ``rectangles`` that each report's template defines for each page."""
    return (
        reports.select(
            "report_id", F.explode(parse_template(template_col)).alias("rectangle")
        )
        .filter("rectangle.page = rint(rectangle.page)")
        .groupBy("report_id", F.col("rectangle.page").try_cast("int").alias("page_no"))
        .agg(F.collect_set("rectangle").alias("rectangles"))
    )


def filter_words_in_regions(words: DataFrame, regions: DataFrame) -> DataFrame:
    """Keep the non-null words inside any rectangle of their page. Bounds are inclusive."""
    return (
        lookup(
            words.filter("word IS NOT NULL"),
            regions,
            PAGE_KEY,
            spread_by="y",
            how="inner",
        )
        .filter(
            "exists(rectangles, r -> x BETWEEN r.x1 AND r.x2 AND y BETWEEN r.y1 AND r.y2)"
        )
        .drop("rectangles")
    )


def group_words_into_lines(words: DataFrame, width: int | None = None) -> DataFrame:
    """Return one row per line: zero-based ``line_no``, ``top``, ``bottom`` and its ``words``.

    Identical words at the same position are deduplicated. Words are pre-aggregated into ``y`` bins
    of height ``LINE_GAP``, which cannot contain a line break. When only the first ``width`` words
    are needed, each bin can therefore be truncated before a page's bins are combined.
    """

    def sort_and_truncate(word_structs: Column) -> Column:
        sorted_words = F.sort_array(word_structs)
        return (
            sorted_words if width is None else F.slice(sorted_words, 1, width)
        ).alias("words")

    word_struct = F.expr("if(trim(word) != '', struct(x, y, word), NULL)")
    binned_df = words.groupBy(*PAGE_KEY, F.floor(F.col("y") / LINE_GAP)).agg(
        F.min("y").alias("top"),
        F.max("y").alias("bottom"),
        sort_and_truncate(F.collect_set(word_struct)),
    )
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("top")
    return (
        binned_df.withColumn(
            "starts_line", F.col("top") - F.lag("bottom").over(page_window) > LINE_GAP
        )
        .withColumn("line_no", F.count_if("starts_line").over(page_window).cast("int"))
        .groupBy(*PAGE_KEY, "line_no")
        .agg(
            F.min("top").alias("top"),
            F.max("bottom").alias("bottom"),
            sort_and_truncate(F.flatten(F.collect_list("words"))),
        )
    )


def extract_table_lines(words: DataFrame, width: int) -> DataFrame:
    """Return one row per line, with the ``cells`` of the table's first ``width`` columns.

    A word containing two space-separated values is split into two cells.
    """
    cells = F.slice(split_merged_cells(F.col("words.word")), 1, width)
    return group_words_into_lines(words, width).select(
        *PAGE_KEY, "line_no", cells.alias("cells")
    )
