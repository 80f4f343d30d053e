"""Standalone steps that inject faults into the case feed, for testing cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators import faults
from airside.operators.ordering import order_by_id, with_row_numbers
from airside.plans.cases.cleaning import load_case_feed


def inject_duplicates(spark: SparkSession, data_dir: str, step: int = 7) -> DataFrame:
    """Duplicate every n-th row of each location."""
    return faults.inject_duplicates(
        _load_numbered_feed(spark, data_dir), faults.is_every_nth_row(step, "row_pos")
    )


def inject_gaps(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    """Drop every n-th row of each location."""
    return faults.inject_gaps(
        _load_numbered_feed(spark, data_dir), faults.is_every_nth_row(step, "row_pos")
    )


def inject_spikes(
    spark: SparkSession, data_dir: str, step: int = 60, factor: float = 10
) -> DataFrame:
    """Multiply ``new_cases`` by ``factor`` in every n-th row of each location."""
    feed = _load_numbered_feed(spark, data_dir)
    return faults.inject_spikes(
        feed, "new_cases", factor, faults.is_every_nth_row(step, "row_pos")
    )


def inject_nulls(spark: SparkSession, data_dir: str, step: int = 65) -> DataFrame:
    """Set ``total_cases`` to null in every n-th row of each location."""
    feed = _load_numbered_feed(spark, data_dir)
    return faults.inject_nulls(
        feed, "total_cases", faults.is_every_nth_row(step, "row_pos")
    )


def _load_numbered_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = load_case_feed(spark, data_dir).drop("received_at")
    return with_row_numbers(order_by_id(feed, "row_id"), {"row_pos": ["location_name"]})
