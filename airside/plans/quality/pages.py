"""Inspect the landed web pages used as input by the extraction jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.joins import union_by_name
from airside.plans.companies.directory import PROFILE_FIELDS
from airside.plans.companies.ratings import RATING_FIELDS
from airside.sources.landing import filter_by_kind, read_landed
from airside.sources.web_pages import read_fields, explode_table_cells

RECORD_FIELDS = {"profile": PROFILE_FIELDS, "rating": RATING_FIELDS}


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every table on the landed pages into text cells, expanding row and column spans."""
    return explode_table_cells(read_landed(spark, data_dir, "landed_pages"), "page_id")


def incomplete_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and rating pages skipped during extraction, with their missing fields.

    Many pages missing the same field indicate that the site layout has changed.
    """
    pages_df = read_landed(spark, data_dir, "landed_pages").drop("fetched_at")

    def find_missing_fields(kind: str) -> DataFrame:
        fields = RECORD_FIELDS[kind]
        missing_fields = F.concat_ws(
            ",", *(F.when(F.isnull(name), name) for name in fields)
        )
        return read_fields(filter_by_kind(pages_df, kind), fields).select(
            "page_id", "page_kind", "subject", missing_fields.alias("absent_fields")
        )

    return union_by_name(*map(find_missing_fields, RECORD_FIELDS)).filter(
        "absent_fields != ''"
    )
