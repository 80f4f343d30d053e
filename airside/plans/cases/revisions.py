"""Upsert new, late-arriving and revised COVID case records into a warehouse table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.joins import fits_broadcast
from airside.operators.projections import nan_to_null
from airside.plans.cases.cleaning import MEASURES, parse_case_dates
from airside.sources.incremental import KeyedTable
from airside.sources.landing import read_landed
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint

KEY_COLUMNS = ("location_name", "case_date")
LAST_FULL_LOAD = date(2021, 7, 1)

_MODIFIED_TIME_COLUMN = "file_modification_time"
_FILE_METADATA_COLUMNS = ("file_path", "file_size", _MODIFIED_TIME_COLUMN)
_VERSIONS = ("latest", "baseline")


def get_latest_and_baseline_rows(feed: DataFrame, since: date) -> DataFrame:
    """Return each key's ``latest`` row and its ``baseline``, the last received before ``since``."""
    record = F.struct("row_id", *MEASURES)
    is_before_cutoff = F.col("received_at") < since
    return (
        parse_case_dates(nan_to_null(feed))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(record).alias("latest"),
            F.max(F.when(is_before_cutoff, record)).alias("baseline"),
        )
    )


def merge_revisions(table: KeyedTable, revisions: DataFrame) -> DataFrame:
    """Upsert the revisions that are newer than the stored rows, and return them as merged.

    ``revisions`` is the output of :func:`get_latest_and_baseline_rows`.
    """

    def select_newer(name: str) -> Column:
        return F.greatest(name, f"stored.{name}").alias(name)

    stored = table.read().select(*KEY_COLUMNS, F.struct(*_VERSIONS).alias("stored"))
    changed = revisions.join(stored.hint("merge"), list(KEY_COLUMNS), "left").filter(
        ~F.struct(*map(select_newer, _VERSIONS)).eqNullSafe(F.col("stored"))
    )
    return table.upsert(changed.select(*KEY_COLUMNS, *map(select_newer, _VERSIONS)))


def case_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = LAST_FULL_LOAD,
) -> DataFrame:
    """Upsert the feed's new files into ``current_cases`` and compare each row with its baseline.

    An empty warehouse gets an initial load of the rows received before ``since``, which must not
    change between runs. Processed files are tracked, so files may arrive late or out of order.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_landed(spark, data_dir, "case_counts")
    initial_load = get_latest_and_baseline_rows(
        feed.filter(F.col("received_at") < since), since
    )
    table = warehouse.keyed_table("current_cases", initial_load.schema, KEY_COLUMNS)
    table.upsert(initial_load, batch=0)

    with_metadata = feed.select(
        "*", *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS)
    )
    files = with_metadata.select(*_FILE_METADATA_COLUMNS).distinct()
    processed_files = warehouse.keyed_table(
        "merged_case_files", files.schema, ["file_path"]
    )
    new_files = checkpoint(
        files.join(processed_files.read(), list(_FILE_METADATA_COLUMNS), "left_anti")
    )
    (min_modified_time,) = new_files.agg(
        F.min(F.unix_micros(_MODIFIED_TIME_COLUMN))
    ).first()
    if min_modified_time is not None:
        # The filter prunes older files from the scan, and the semi join keeps only the new ones.
        recent_rows = with_metadata.filter(
            F.unix_micros(_MODIFIED_TIME_COLUMN) >= min_modified_time
        )
        file_lookup = F.broadcast(new_files) if fits_broadcast(new_files) else new_files
        new_rows = recent_rows.join(
            file_lookup, list(_FILE_METADATA_COLUMNS), "left_semi"
        )
        merge_revisions(table, get_latest_and_baseline_rows(new_rows, since))
        processed_files.upsert(new_files)

    latest, baseline = (F.col(name).dropFields("row_id") for name in _VERSIONS)
    change_kind = F.when(F.isnull("baseline"), "inserted").when(
        latest != baseline, "updated"
    )
    return table.read().select(
        *KEY_COLUMNS,
        "latest.*",
        change_kind.otherwise("unchanged").alias("change_kind"),
    )
