"""Incrementally refresh the repaired flights table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.joins import diff_snapshots, classify_changes, union_by_name
from airside.operators.spread import Spread
from airside.plans.flights.repair import (
    DAY_KEYS,
    SERIES_KEYS,
    repair_days,
    deduplicate_daily_flights,
)
from airside.sources.incremental import CommitMarkers
from airside.sources.landing import read_landed
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint

LAST_FULL_LOAD = date(2021, 11, 1)

_DAY_KEY_SCHEMA = "company_name string, airport string, flight_date date"
_MEASURES_SCHEMA = "departures bigint, arrivals bigint, flights bigint, imputed boolean"
_CHANGES_SCHEMA = (
    f"{_DAY_KEY_SCHEMA}, old struct<{_MEASURES_SCHEMA}>, new struct<{_MEASURES_SCHEMA}>"
)
_WATERMARKS_SCHEMA = (
    "company_name string, airport string, row_count bigint, last_row_id bigint"
)


class RepairedFlightsTable:
    """The ``current_flights`` table, with per-series watermarks tracking the processed feed.

    A refresh writes to three tables under one batch ID, in order: the watermarks of the affected
    series, the change log, and only then the flights. If a batch is left uncommitted, the next
    refresh completes it and includes its changes in the result.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed_table(
            "current_flights", f"{_DAY_KEY_SCHEMA}, {_MEASURES_SCHEMA}", DAY_KEYS
        )
        self._extents = warehouse.keyed_table(
            "feed_extents", _WATERMARKS_SCHEMA, SERIES_KEYS
        )
        self._changes = warehouse.batch_table("flight_changes", _CHANGES_SCHEMA)
        self._done = CommitMarkers(
            warehouse.spark, warehouse.path("runs", "flight_refreshes")
        )

    def load(self, feed: DataFrame) -> None:
        """Run the initial load, unless it has already been committed."""
        if self._done.count() == 0:
            self._extents.upsert(_extents(feed), batch=0)
            self._changes.append(self._changes.read([]), batch=0)
            self.table.upsert(repair_days(deduplicate_daily_flights(feed)), batch=0)
            self._done.mark(0)

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Reprocess the series that have new rows, then upsert and return the changed days.

        A new row shifts its series' outlier bounds and means, so any day in the series can change.
        """
        watermarks = _extents(feed)
        pending_ids = range(self._done.count(), self._extents.batch_count())
        batches = {
            batch_id: self._apply(batch_id, feed, watermarks)
            for batch_id in pending_ids
        }
        new_watermarks = checkpoint(
            watermarks.join(self._extents.read(), watermarks.columns, "left_anti")
        )
        if not new_watermarks.isEmpty():
            batches[pending_ids.stop] = self._apply(
                pending_ids.stop, feed, new_watermarks
            )
        for batch_id in batches:
            self._done.mark(batch_id)
        return classify_changes(
            _compute_net_changes([*batches.values()] or [self._changes.read([])])
        ).selectExpr(
            *DAY_KEYS,
            "change_kind",
            "old.flights AS old_flights",
            "new.flights AS new_flights",
        )

    def _apply(
        self, batch_id: int, feed: DataFrame, watermarks: DataFrame
    ) -> DataFrame:
        """Write a batch idempotently, reusing any output already written by a failed attempt."""
        watermarks = self._extents.upsert(watermarks, batch_id)
        existing = self.table.read().join(watermarks, list(SERIES_KEYS), "left_semi")
        repaired = repair_days(
            deduplicate_daily_flights(feed).join(
                watermarks, list(SERIES_KEYS), "left_semi"
            )
        )
        diff = diff_snapshots(
            existing, repaired, DAY_KEYS, Spread.of(feed, SERIES_KEYS)
        )
        changes = self._changes.append(diff, batch_id)
        self.table.upsert(
            changes.select(*DAY_KEYS, "new.*", "new"), batch_id, F.isnull("new")
        )
        return changes


def daily_flights_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = LAST_FULL_LOAD,
) -> DataFrame:
    """Incrementally refresh the repaired flights and return the changed days.

    An empty warehouse is first loaded with the rows received before ``since``. Each refresh
    appends its changes to the table ``flight_changes``.
    """
    flights_table = RepairedFlightsTable(warehouse or Warehouse.scratch(spark))
    feed = read_landed(spark, data_dir, "flight_days")
    flights_table.load(feed.filter(F.col("received_at") < since))
    return flights_table.refresh(feed)


def _extents(feed: DataFrame) -> DataFrame:
    return feed.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("row_count"), F.max("row_id").alias("last_row_id")
    )


def _compute_net_changes(batches: list[DataFrame]) -> DataFrame:
    """Return each day's state before the first and after the last batch that changed it."""
    if len(batches) == 1:
        return batches[0]
    changes = union_by_name(
        *(batch.withColumn("step", F.lit(step)) for step, batch in enumerate(batches))
    )
    return changes.groupBy(*DAY_KEYS).agg(
        F.min_by("old", "step").alias("old"), F.max_by("new", "step").alias("new")
    )
