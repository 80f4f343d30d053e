"""Read tagged cell ranges from a DataFrame of XLSX workbooks."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.sources.documents import decode_documents
from airside.sources.sheet_xml import read_first_sheet


@dataclass(frozen=True)
class SheetRanges:
    """Equally sized cell ranges that start in column A of a workbook's first sheet.

    ``first_rows`` maps each range's tag to its first sheet row (1-based). The tag is returned in
    the column named by ``tag_name``.
    """

    tag_name: str
    first_rows: Mapping[int | str, int]
    height: int
    width: int


def read_ranges(workbooks: DataFrame, ranges: SheetRanges) -> DataFrame:
    """Replace ``file_bytes`` with the parsed ``ranges``, or null if the workbook is unreadable.

    Each range contains its tag and ``rows``, including rows missing from the sheet. Each row holds
    ``texts`` and ``numbers`` indexed by column, so its size depends on the ranges, not the workbook.
    """
    last_row = max(ranges.first_rows.values()) + ranges.height - 1
    sheets = decode_documents(
        workbooks,
        "file_bytes",
        partial(read_first_sheet, height=last_row, width=ranges.width),
        "sheet array<struct<texts array<string>, numbers array<double>>>",
    )
    range_structs = [
        F.struct(
            F.lit(tag).alias(ranges.tag_name),
            F.slice("sheet", first_row, ranges.height).alias("rows"),
        )
        for tag, first_row in ranges.first_rows.items()
    ]
    return sheets.withColumn(
        "ranges", F.when(F.isnotnull("sheet"), F.array(range_structs))
    ).drop("sheet")


def explode_range_rows(workbooks: DataFrame) -> DataFrame:
    """Explode ``ranges`` into one row per sheet row: tag, ``row_idx``, ``texts`` and ``numbers``.

    Every row also gets ``headings``, the text values of the range's first row.
    """
    return (
        workbooks.select("*", F.inline("ranges"))
        .withColumn("headings", F.col("rows")[0]["texts"])
        .select("*", F.posexplode("rows").alias("row_idx", "row"))
        .select("*", "row.*")
        .drop("ranges", "rows", "row")
    )


def explode_range_cells(workbooks: DataFrame) -> DataFrame:
    """Explode ``ranges`` into one row per non-empty cell, as ``cell_text`` or ``cell_number``."""
    return (
        explode_range_rows(workbooks)
        .select("*", F.posexplode("texts").alias("col_idx", "cell_text"))
        .withColumn("cell_number", F.get("numbers", "col_idx"))
        .filter("cell_text IS NOT NULL OR cell_number IS NOT NULL")
        .drop("headings", "texts", "numbers")
    )
