"""Merge the editions of each company's workbook into one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.joins import lookup
from airside.plans.traffic.amounts import (
    AMOUNT_KEY,
    validate_workbooks,
    get_rejected_workbooks,
    extract_workbook_amounts,
)
from airside.sources.landing import read_landed
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint


def merge_editions(warehouse: Warehouse, workbooks: DataFrame) -> DataFrame:
    """Upsert workbook amounts into the ``merged_traffic`` table and return its contents.

    Each edition is appended once to the ``traffic_editions`` log, and the affected companies' rows
    are recomputed from that log. The merge is therefore idempotent and order-independent.
    """
    validated = checkpoint(validate_workbooks(workbooks))
    warehouse.quarantine("merged_traffic", get_rejected_workbooks(validated))
    accepted = validated.filter("reason IS NULL")
    amounts = (
        extract_workbook_amounts(accepted)
        .dropna(subset=["airport", "category"])
        .groupBy(*AMOUNT_KEY, "workbook_id", "published_at")
        .agg(F.min("amount").alias("amount"))
    )
    edition_log = warehouse.batch_table("traffic_editions", amounts.schema)
    logged_ids = edition_log.read().select("workbook_id").distinct()
    edition_log.append(amounts.join(logged_ids, "workbook_id", "left_anti"))

    companies = accepted.select("company_name").distinct()
    merged = _aggregate_editions(
        lookup(
            edition_log.read(),
            companies,
            ["company_name"],
            spread_by="month_start",
            how="left_semi",
        )
    )
    table = warehouse.keyed_table("merged_traffic", merged.schema, AMOUNT_KEY)
    table.upsert(merged)
    return table.read()


def traffic_edition_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all workbook editions and flag restated amounts."""
    workbooks = read_landed(spark, data_dir, "traffic_workbooks")
    return merge_editions(warehouse or Warehouse.scratch(spark), workbooks)


def _aggregate_editions(amounts: DataFrame) -> DataFrame:
    edition_order = F.struct("published_at", "workbook_id")
    return amounts.groupBy(*AMOUNT_KEY).agg(
        F.max_by("amount", edition_order).alias("amount"),
        F.max_by("workbook_id", edition_order).alias("workbook_id"),
        F.min_by("amount", edition_order).alias("first_amount"),
        F.count("*").alias("edition_count"),
        (F.min("amount") != F.max("amount")).alias("restated"),
    )
