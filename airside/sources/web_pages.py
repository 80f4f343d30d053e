"""Extract tables and records from a DataFrame of web pages.

Each page is parsed once into arrays. Selecting a table or element is then a row-level expression
that needs no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column
from airside.functions.text import null_if_empty
from airside.sources import markup
from airside.sources.documents import decode_documents

_TABLES_SCHEMA = """
    tables array<struct<
        classes array<string>,
        path string,
        rows array<struct<is_header boolean, cells array<string>>>>>"""


class FieldSelector(NamedTuple):
    """Selects the n-th element (0-based; -1 is the last) by tag and exact class attribute."""

    tag: str
    css_class: str
    occurrence: int = 0

    @property
    def selector(self) -> tuple[str, str]:
        return self.tag, self.css_class


def read_tables(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the parsed ``tables``, repeating cells that span rows or columns."""
    return decode_documents(pages, "html", markup.find_tables, _TABLES_SCHEMA)


def find_table_by_class(class_name: str) -> Column:
    """Return the rows of a page's first table with the given CSS class."""
    return _find_table(lambda table: F.array_contains(table["classes"], class_name))


def find_table_by_path(*tags: str) -> Column:
    """Return the rows of a page's first table whose ancestor path ends with ``tags``."""
    return _find_table(lambda table: table["path"].endswith("/" + "/".join(tags)))


def find_table_by_cell(
    predicate: Callable[[Column], Column], occurrence: Column | int = 0
) -> Column:
    """Return the rows of a page's n-th table (0-based) that has a cell matching ``predicate``."""

    def has_matching_cell(table: Column) -> Column:
        return F.exists(F.flatten(table["rows"]["cells"]), predicate)

    return _find_table(has_matching_cell, occurrence)


def get_body_rows(rows: Column, skip: int = 0) -> Column:
    """Return the cells of a table's non-header rows, omitting the first ``skip`` of those rows."""
    body_rows = F.filter(rows, lambda row: ~row["is_header"])["cells"]
    return F.filter(body_rows, lambda _, index: index >= skip) if skip else body_rows


def get_cell(cells: ColumnOrName, index: Column | int) -> Column:
    """Return the cell at a 0-based index, or null if it is empty or missing."""
    return null_if_empty(F.get(column(cells), index))


def explode_table_cells(pages: DataFrame, id_column: str) -> DataFrame:
    """Explode all tables into one row per grid position covered by a cell."""
    return (
        read_tables(pages.select(id_column, "html"))
        .select(id_column, F.posexplode("tables").alias("table_idx", "table"))
        .select(
            id_column, "table_idx", F.posexplode("table.rows").alias("row_idx", "row")
        )
        .select("*", F.posexplode("row.cells").alias("col_idx", "cell_text"))
        .filter("cell_text IS NOT NULL")
        .withColumn("cell_text", null_if_empty("cell_text"))
        .select(
            id_column, "table_idx", "row_idx", "col_idx", "row.is_header", "cell_text"
        )
    )


def read_elements(pages: DataFrame, selectors: Sequence[tuple[str, str]]) -> DataFrame:
    """Replace ``html`` with ``elements``: the text of all matches per (tag, class) selector."""
    extract_texts = partial(markup.find_texts, selectors=selectors)
    return decode_documents(
        pages, "html", extract_texts, "elements array<array<string>>"
    )


def read_fields(pages: DataFrame, fields: Mapping[str, FieldSelector]) -> DataFrame:
    """Replace ``html`` with one column per field: the element's text, or null if it is missing."""
    selectors = list(dict.fromkeys(field.selector for field in fields.values()))
    elements = F.col("elements")

    def get_field_text(field: FieldSelector) -> Column:
        ordinal = field.occurrence if field.occurrence < 0 else field.occurrence + 1
        return F.try_element_at(
            F.get(elements, selectors.index(field.selector)), F.lit(ordinal)
        )

    field_columns = {name: get_field_text(field) for name, field in fields.items()}
    return read_elements(pages, selectors).withColumns(field_columns).drop("elements")


def read_records(pages: DataFrame, fields: Mapping[str, FieldSelector]) -> DataFrame:
    """Extract the fields, dropping pages with a missing element. Empty strings become null."""
    complete_records = read_fields(pages, fields).dropna(subset=list(fields))
    return complete_records.replace("", None, subset=list(fields))


def _find_table(
    predicate: Callable[[Column], Column], occurrence: Column | int = 0
) -> Column:
    return F.get(F.filter("tables", predicate), occurrence)["rows"]
