"""Version history (SCD Type 2) of company profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.duplicates import get_latest_per_key
from airside.operators.versions import build_version_history
from airside.plans.companies.directory import PROFILE_FIELDS, extract_profile_records
from airside.sources.landing import read_landed
from airside.sources.warehouse import Warehouse


def profile_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build each symbol's profile history, with validity intervals and changed fields.

    Overwrites the ``airport_history`` table. Ties on fetch time are resolved by the highest
    ``page_id``, and incomplete pages are ignored.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = extract_profile_records(read_landed(spark, data_dir, "landed_pages"))
    fetches = get_latest_per_key(records, ["symbol", "fetched_at"], ["page_id"])
    versions = build_version_history(
        fetches, ["symbol"], "fetched_at", list(PROFILE_FIELDS)
    )
    renamed = versions.withColumnRenamed("rows", "fetch_count")
    history = renamed.withColumn("changed_fields", F.array_join("changed_fields", ","))
    return warehouse.replace_table("airport_history", history)
