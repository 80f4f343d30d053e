"""Evaluate the flight repair against ground truth by injecting known defects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.operators.duplicates import get_latest_per_key
from airside.operators.faults import (
    is_every_nth_row,
    inject_gaps,
    inject_nulls,
    inject_spikes,
)
from airside.operators.ordering import order_by_id, with_row_numbers
from airside.plans.flights.repair import COUNT_COLUMNS, repair_days
from airside.plans.flights.reports import region_table_extract
from airside.sources.printed_pages import PAGE_KEY
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint

REPORT_DAY_KEYS = ("report_id", "flight_date")


def inject_report_defects(lines: DataFrame) -> DataFrame:
    """Drop every tenth line per page, then add spikes and nulls at fixed intervals per report."""
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("line_no")
    numbered = lines.withColumn("page_pos", F.row_number().over(page_window) - 1)
    remaining = inject_gaps(numbered, is_every_nth_row(10, "page_pos"))
    ordered = order_by_id(remaining, "page_no", "line_no", spread_like=lines)
    return (
        with_row_numbers(ordered, {"row_pos": ["report_id"]})
        .transform(inject_spikes, "departures", 10, is_every_nth_row(60, "row_pos"))
        .transform(inject_spikes, "arrivals", -5, is_every_nth_row(55, "row_pos"))
        .transform(inject_nulls, "departures", is_every_nth_row(65, "row_pos"))
        .select("report_id", "row_pos", "flight_date", *COUNT_COLUMNS)
    )


def flights_dirty(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Inject known gaps, spikes and nulls into the reported flights and write a dirty snapshot."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dirty = inject_report_defects(checkpoint(region_table_extract(spark, data_dir)))
    warehouse.snapshot("dirty", "daily_flights", dirty)
    return dirty


def repair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject and repair defects, then measure each report's error against its original flights."""
    lines = checkpoint(region_table_extract(spark, data_dir))
    originals = (
        get_latest_per_key(lines, REPORT_DAY_KEYS, ["page_no", "line_no"])
        .selectExpr(*REPORT_DAY_KEYS, "departures + arrivals AS original")
        .filter("original IS NOT NULL")
    )
    dirty_days = get_latest_per_key(
        inject_report_defects(lines), REPORT_DAY_KEYS, ["row_pos"]
    )
    repaired = repair_days(dirty_days, ["report_id"])
    error = F.abs(F.col("flights") - F.col("original"))
    return (
        originals.join(repaired.hint("merge"), list(REPORT_DAY_KEYS), "left")
        .groupBy("report_id")
        .agg(
            F.count("*").alias("original_days"),
            F.count(error).alias("compared_days"),
            F.count_if(error.isNull()).alias("lost_days"),
            F.count_if(error == 0).alias("exact_days"),
            F.avg(error).alias("mean_abs_error"),
            F.max(error).alias("max_abs_error"),
        )
    )
