"""Dynamic-schema tables, which store any number of source columns in one fixed physical schema.

Each row stores its non-null values in ``cells``, a map keyed by column heading. A new heading
therefore changes neither the schema nor existing rows, and a very wide file adds no overhead to
other files. A companion table, ``<name>_headings``, lists the headings of each file, including
those of all-null columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.functions.text import null_if_missing
from airside.operators.aggregates import total
from airside.operators.joins import union_by_name
from airside.operators.projections import compute_once
from airside.sources.warehouse import Warehouse


def with_headings(files: DataFrame) -> DataFrame:
    """Add ``headings``: each distinct name in a file's ``header``, with its first ``position``."""
    sorted_headings = F.expr(
        "sort_array(transform(header, (name, position) -> struct(name, position)))"
    )
    distinct_headings = F.expr(
        "filter(headings, (it, at) -> it.name != '' AND NOT it.name <=> get(headings, at - 1).name)"
    )
    return compute_once(
        compute_once(files, "headings", sorted_headings), "headings", distinct_headings
    )


@dataclass(frozen=True)
class DynamicSchemaTable:
    """A warehouse table with the columns ``source_file_id``, ``record_no`` and ``cells``."""

    warehouse: Warehouse
    name: str

    def replace(self, files: DataFrame, records: DataFrame) -> None:
        """Replace the table with the files' records. Apply :func:`with_headings` to both first."""
        source_file_id = F.col("file_id").alias("source_file_id")
        values = F.transform(
            "headings",
            lambda heading: null_if_missing(F.get("fields", heading["position"])),
        )
        values_by_heading = F.map_from_arrays("headings.name", values)
        cells = F.map_filter(values_by_heading, lambda _, value: value.isNotNull())
        table_df = records.select(
            source_file_id, F.col("record_no").cast("bigint"), cells.alias("cells")
        )
        exploded_headings = F.inline("headings").alias("heading", "position")
        headings_df = files.select(source_file_id, "landed_at", exploded_headings)
        run_concurrently(
            self.warehouse.spark,
            partial(self.warehouse.replace_table, self.name, table_df),
            partial(self.warehouse.replace_table, f"{self.name}_headings", headings_df),
        )

    def headings(self) -> DataFrame:
        """Return one row per file and ``heading``, with its ``position`` and landing time."""
        return self.warehouse.read(f"{self.name}_headings")

    def read(self, headings: Sequence[str] | Mapping[str, str]) -> DataFrame:
        """Return ``source_file_id``, ``record_no`` and a string column for each requested heading.

        Headings must match exactly. Pass a mapping to alias the columns, as in
        ``{"adj_close": "Adj _Close"}``. A column is null for files that lack its heading, and a
        heading that appears in no file raises ``KeyError``.
        """
        column_mapping = (
            dict(headings)
            if isinstance(headings, Mapping)
            else dict(zip(headings, headings))
        )
        matched_df = (
            self.headings()
            .filter(F.col("heading").isin(*column_mapping.values()))
            .select("heading")
        )
        if missing := set(column_mapping.values()) - {
            heading for (heading,) in matched_df.distinct().collect()
        }:
            raise KeyError(f"No file of {self.name} had the headings {sorted(missing)}")
        value_cols = (
            F.try_element_at("cells", F.lit(heading)).alias(name)
            for name, heading in column_mapping.items()
        )
        return self.warehouse.read(self.name).select(
            "source_file_id", "record_no", *value_cols
        )

    def profile(self) -> DataFrame:
        """Return the row, non-null and distinct counts and the maximum value length per heading."""
        table_df = self.warehouse.read(self.name)
        cells_df = table_df.select(F.explode("cells").alias("heading", "text"))
        value_counts_df = cells_df.groupBy("heading", "text").agg(
            F.count("*").alias("rows")
        )
        return (
            union_by_name(
                value_counts_df, self.headings().select("heading"), widen=True
            )
            .groupBy(F.col("heading").alias("column_name"))
            .agg(
                F.lit(self.warehouse.row_count(self.name))
                .cast("bigint")
                .alias("row_count"),
                total("rows").alias("non_null_count"),
                F.expr("count(text) AS distinct_count"),
                F.expr("max(length(text)) AS max_length"),
            )
        )

    def history(self) -> DataFrame:
        """Return each heading's file count, first and last landing times, and position range."""
        return (
            self.headings()
            .groupBy(F.col("heading").alias("column_name"))
            .agg(
                F.count("*").alias("file_count"),
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at"),
                F.min("position").alias("min_position"),
                F.max("position").alias("max_position"),
            )
        )
