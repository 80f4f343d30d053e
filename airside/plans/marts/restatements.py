"""Report changes to previously published mart metrics for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.joins import union_by_name
from airside.plans.cases.cleaning import MIN_NON_NULL_TOTALS
from airside.plans.marts.runs import MARTS, catch_up
from airside.plans.prices.cleaning import PRICE_LIMIT
from airside.sources.warehouse import Warehouse

TABLE = "mart_restatements"

# Entity key column of each mart. The cases mart has one measure per country instead.
ENTITY_KEYS = {
    "agg_airport_summary": "ticker",
    "agg_share_price": "ticker",
    "agg_flights": "company_name",
}

# Relative tolerance, well above the floating-point error from summing rows in a different order.
TOLERANCE = 1e-9

_KEYS = ["table_name", "entity", "figure_date"]


def find_restatements(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the metric values of two versions of a mart. Null values are treated as absent."""
    versions = union_by_name(
        _unpivot_measures(name, old, "old_value"),
        _unpivot_measures(name, new, "new_value"),
        widen=True,
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    exceeds_tolerance = F.abs(new_value - old_value) > TOLERANCE * F.least(
        F.abs(old_value), F.abs(new_value)
    )
    change_kind = (
        F.when(old_value.isNull(), "inserted")
        .when(new_value.isNull(), "deleted")
        .when((new_value != old_value) & exceeds_tolerance, "updated")
    )
    return (
        versions.groupBy(*_KEYS, "measure")
        .agg(F.max(old_value).alias("old_value"), F.max(new_value).alias("new_value"))
        .withColumn("change_kind", change_kind)
        .dropna(subset="change_kind")
    )


def mart_restatements(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: float = PRICE_LIMIT,
    min_totals: int = MIN_NON_NULL_TOTALS,
) -> DataFrame:
    """Rebuild outdated marts and report metrics inserted, updated or deleted since the last report.

    The metrics are monthly flights and prices, daily cases and each ticker's mean price. The first
    report includes all of them, and changes from refreshes between two reports are not lost. Only
    marts that were rebuilt are read. Replaces the ``mart_restatements`` table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    catch_up(warehouse, data_dir, limit=limit, min_totals=min_totals)
    reported_versions = warehouse.latest_note(TABLE, "versions") or {}
    current_versions = {name: warehouse.version(name) for name in MARTS}

    def get_changes(name: str) -> DataFrame:
        new = warehouse.read(name, version=current_versions[name])
        old = (
            warehouse.read(name, version=reported_versions[name])
            if name in reported_versions
            else new.limit(0)
        )
        restated = find_restatements(name, old, new)
        return (
            restated.limit(0)
            if reported_versions.get(name) == current_versions[name]
            else restated
        )

    stored = warehouse.replace_table(TABLE, union_by_name(*map(get_changes, MARTS)))
    warehouse.write_note(TABLE, "versions", current_versions)
    return stored


def _unpivot_measures(name: str, mart: DataFrame, value_column: str) -> DataFrame:
    entity_column = ENTITY_KEYS.get(name)
    date_column = MARTS[name].date
    measures = MARTS[name].measures
    keyed = mart.select(
        F.lit(name).alias("table_name"),
        (F.col(entity_column) if entity_column else F.lit(None))
        .cast("string")
        .alias("entity"),
        (F.col(date_column) if date_column else F.lit(None))
        .cast("date")
        .alias("figure_date"),
        *(F.col(measure).cast("double") for measure in measures),
    )
    return keyed.unpivot(_KEYS, list(measures), "measure", value_column).filter(
        F.isnotnull(value_column)
    )
