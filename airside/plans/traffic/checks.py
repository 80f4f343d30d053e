"""Pivot, reconcile and inject data quality faults into the monthly traffic amounts.

Each company's amounts come from a single workbook, so there are at most 960 rows per company.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.operators import reshape
from airside.operators.faults import (
    is_every_nth_row,
    inject_duplicates,
    inject_nulls,
    inject_spikes,
    evaluate_recovery,
)
from airside.plans.traffic.amounts import (
    AMOUNT_KEY,
    CATEGORIES,
    is_group_total,
    load_traffic,
)
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint

GROUP_TOTAL_TOLERANCE = 0.001
DUPLICATED_MONTH = date(2020, 4, 1)


def pivot_series(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Pivot the amounts into one column per category, without summing them.

    A category with multiple amounts for the same airport and month is set to null and counted as a
    conflict. Its rows are quarantined as ``conflicting_traffic``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    has_valid_key = F.isnotnull("airport") & F.col("category").isin(
        *CATEGORIES.values()
    )
    amounts = checkpoint(
        load_traffic(spark, data_dir)
        .filter(has_valid_key)
        .withColumn("amount_count", F.count("*").over(Window.partitionBy(*AMOUNT_KEY)))
    )
    conflicts = amounts.filter("amount_count > 1").withColumn(
        "reason", F.lit("several_amounts")
    )
    warehouse.quarantine("conflicting_traffic", conflicts)
    keys = ["company_name", "airport", "month_start"]
    return reshape.pivot_series(
        amounts, keys, "category", "amount", CATEGORIES, strict=False
    )


def traffic_group_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a company's total differs from the sum of its airports."""
    amount = F.col("amount")
    is_group = is_group_total()
    return (
        load_traffic(spark, data_dir)
        .dropna(subset=["airport", "category"])
        .groupBy("company_name", "category", "month_start")
        .agg(
            F.sum(F.when(is_group, amount)).alias("group_amount"),
            F.sum(F.when(~is_group, amount)).alias("member_amount"),
            F.count_if(~is_group).alias("member_count"),
        )
        .filter(F.expr("abs(group_amount - member_amount)") > GROUP_TOTAL_TOLERANCE)
    )


def inject_dirty_amounts(
    amounts: DataFrame, duplicate_where: Column | None = None
) -> DataFrame:
    """Duplicate the selected rows (April 2020 by default), then inject spikes and nulls."""
    if duplicate_where is None:
        duplicate_where = F.col("month_start") == DUPLICATED_MONTH
    company_window = Window.partitionBy("company_name").orderBy(
        "is_copy", "month_start", "airport", "category", "amount"
    )
    return (
        inject_duplicates(amounts, duplicate_where)
        .withColumn("row_pos", F.row_number().over(company_window).cast("bigint") - 1)
        .transform(inject_spikes, "amount", 5, is_every_nth_row(40, "row_pos"))
        .transform(inject_nulls, "amount", is_every_nth_row(24, "row_pos"))
        .selectExpr("company_name", "row_pos", "* EXCEPT (company_name, row_pos)")
    )


def traffic_dirty(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    duplicate_where: Column | None = None,
) -> DataFrame:
    """Inject known duplicates, spikes and nulls into the amounts and write a dirty snapshot.

    ``duplicate_where`` selects the rows to duplicate (April 2020 by default).
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    dirty = checkpoint(
        inject_dirty_amounts(load_traffic(spark, data_dir), duplicate_where)
    )
    warehouse.snapshot("dirty", "monthly_traffic", dirty)
    return dirty


def traffic_dirty_clean(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    duplicate_where: Column | None = None,
) -> DataFrame:
    """Inject faults, clean the result and classify each amount as intact, damaged or lost.

    Cleaning only drops duplicates and null amounts, so spikes remain. Writes the dirty snapshot and
    stages the cleaned amounts as ``traffic_recleaned``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    amounts = checkpoint(load_traffic(spark, data_dir))
    dirty = inject_dirty_amounts(amounts, duplicate_where)
    warehouse.snapshot("dirty", "monthly_traffic", dirty)
    recovery = checkpoint(
        evaluate_recovery(amounts, dirty.dropna(subset="amount"), ["amount"])
    )
    warehouse.stage(
        "traffic_recleaned", recovery.filter("status != 'lost'").select(amounts.columns)
    )
    return recovery
