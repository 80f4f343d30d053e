"""Resumable entry points that orchestrate multiple jobs."""

import uuid
from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.operators.joins import union_by_name
from airside.plans.cases.cleaning import MIN_NON_NULL_TOTALS
from airside.plans.cases.summaries import focus_cases
from airside.plans.companies.directory import company_directory
from airside.plans.flights.reports import daily_flights
from airside.plans.flights.totals import total_flights
from airside.plans.focus import FOCUS, case_columns
from airside.plans.marts.summary import STAGING_JOBS, SUMMARY
from airside.plans.prices.cleaning import PRICE_LIMIT
from airside.plans.prices.summaries import monthly_prices
from airside.plans.traffic.amounts import monthly_traffic
from airside.sources.lineage import (
    DerivedTable,
    find_outdated_stages,
    rebuild_outdated_stages,
)
from airside.sources.warehouse import Warehouse


class OutputSpec(NamedTuple):
    """An output table's builder, and the date and measure columns used for its run statistics."""

    build: Callable[..., DataFrame] | DerivedTable
    date: str | None = None
    measures: tuple[str, ...] = ()

    def date_range(self) -> tuple[Column, Column]:
        """Return aggregates for the table's first and last date, null if it has no dates."""
        date = F.col(self.date) if self.date else F.lit(None).cast("date")
        return F.min(date).alias("first_date"), F.max(date).alias("last_date")

    def total(self) -> Column:
        """Return an aggregate for the sum of all measures, null if there are no values."""
        total = F.lit(None).cast("double")
        for subtotal in map(F.sum, self.measures):
            total = F.coalesce(total + subtotal, total, subtotal)
        return total


INGESTED_TABLES = {
    "airport": OutputSpec(company_directory),
    "daily_flights": OutputSpec(daily_flights, "flight_date", ("flights",)),
    "monthly_traffic": OutputSpec(monthly_traffic, "month_start", ("amount",)),
}

MARTS = {
    output.build.table: output
    for output in (
        OutputSpec(SUMMARY, None, ("mean_share_price",)),
        OutputSpec(
            DerivedTable("agg_share_price", monthly_prices, reads=["share_prices"]),
            "month_end",
            ("share_price",),
        ),
        OutputSpec(
            DerivedTable("agg_covid", focus_cases, reads=["covid"]),
            "case_date",
            tuple(case_columns(FOCUS)),
        ),
        OutputSpec(
            DerivedTable(
                "agg_flights",
                total_flights,
                reads=["repaired_flights", "monthly_traffic"],
            ),
            "month_end",
            ("flights",),
        ),
    )
}


def ingest(
    warehouse: Warehouse, data_dir: str, run_id: str, limit: int | None = None
) -> list[str]:
    """Stage the company directory, flights from the reports and traffic from the workbooks.

    Skips tables this run has already staged and stops after ``limit`` tables. Returns the names of
    the newly staged tables.
    """
    steps = {
        name: partial(output.build, warehouse.spark, data_dir, warehouse)
        for name, output in INGESTED_TABLES.items()
    }
    return warehouse.run_steps(run_id, steps, limit)


def refresh_marts(
    warehouse: Warehouse, data_dir: str, run_id: str, limit: int | None = None
) -> list[str]:
    """Stage all cleaned sources, then rebuild the marts from the staged tables.

    Skips tables this run has already written and stops after ``limit`` marts. Returns the names of
    the newly built marts.
    """
    staging_steps = {
        job.table: partial(job, warehouse.spark, data_dir, warehouse)
        for job in STAGING_JOBS
    }
    warehouse.run_steps(run_id, staging_steps)
    mart_steps = {
        name: partial(output.build.rebuild, warehouse) for name, output in MARTS.items()
    }
    return warehouse.run_steps(run_id, mart_steps, limit)


def catch_up(warehouse: Warehouse, data_dir: str, **parameters: Any) -> dict[str, str]:
    """Rebuild outdated staged tables, then outdated marts, and return each rebuild reason."""
    staging_reasons = rebuild_outdated_stages(
        STAGING_JOBS, warehouse, data_dir, **parameters
    )
    mart_steps = (
        partial(output.build.catch_up, warehouse) for output in MARTS.values()
    )
    mart_reasons = zip(MARTS, run_concurrently(warehouse.spark, *mart_steps))
    return staging_reasons | {name: reason for name, reason in mart_reasons if reason}


def get_pending_rebuilds(
    warehouse: Warehouse, data_dir: str, **parameters: Any
) -> dict[str, str]:
    """Dry-run :func:`catch_up`: return its result without reading rows or writing anything."""
    staging_reasons = find_outdated_stages(
        STAGING_JOBS, warehouse, data_dir, **parameters
    )
    mart_reasons = (
        (name, MARTS[name].build.why_outdated(warehouse, staging_reasons))
        for name in MARTS
    )
    return staging_reasons | {name: reason for name, reason in mart_reasons if reason}


def ingest_run_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the three document ingestion jobs, then read their tables back and return statistics.

    Pass the ``run_id`` of a failed run to resume it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest(warehouse, data_dir, run_id or uuid.uuid4().hex)
    table_stats = (
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(step_no).alias("step_no"),
            F.count("*").alias("row_count"),
            F.count_distinct("company_name").alias("company_count"),
            *output.date_range(),
            output.total().alias("total"),
        )
        for step_no, (name, output) in enumerate(INGESTED_TABLES.items(), start=1)
    )
    return union_by_name(*table_stats)


def mart_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the staged tables and the four marts, then read the marts back and return statistics.

    Pass the ``run_id`` of a failed run to resume it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_marts(warehouse, data_dir, run_id or uuid.uuid4().hex)
    table_stats = (
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *output.date_range(),
            F.zeroifnull(output.total()).alias("total"),
        )
        for name, output in MARTS.items()
    )
    return union_by_name(*table_stats)


def warehouse_catch_up(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: float = PRICE_LIMIT,
    min_totals: int = MIN_NON_NULL_TOTALS,
) -> DataFrame:
    """Rebuild only the staged tables and marts whose files, parameters or code have changed.

    Changes are detected automatically, and a failed run can simply be rerun. Each table is read
    back for the ``catch_up`` report, which lists whether it was rebuilt and why, its row count
    and, for marts, the sum of its measures.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    reasons = catch_up(warehouse, data_dir, limit=limit, min_totals=min_totals)

    def compute_table_stats(name: str) -> DataFrame:
        total = (
            F.zeroifnull(MARTS[name].total())
            if name in MARTS
            else F.lit(None).cast("double")
        )
        return warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(bool(reasons.get(name))).alias("rebuilt"),
            F.count("*").alias("row_count"),
            total.alias("total"),
            F.lit(reasons.get(name)).cast("string").alias("reason"),
        )

    table_names = [*(job.table for job in STAGING_JOBS), *MARTS]
    table_stats = run_concurrently(
        spark, *(partial(compute_table_stats, name) for name in table_names)
    )
    return warehouse.report("catch_up", union_by_name(*table_stats))
