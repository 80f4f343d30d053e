"""Streaming jobs that deduplicate scraped share prices and redelivered price files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.functions.text import MISSING_VALUE_MARKERS
from airside.operators.aggregates import total
from airside.plans.deliveries.readers import (
    get_valid_price_records,
    validate_price_records,
    get_rejected_records,
)
from airside.plans.prices.cleaning import QUOTE_COLUMNS, is_notice
from airside.sources.delivered_csv import decode_with_header
from airside.sources.landing import filter_by_kind, stream_landed
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint
from airside.streaming.sinks import append_stream, catch_up

_DELIVERIES_SCHEMA = (
    "digest string, file_name string, file_id bigint, deliveries bigint, is_new boolean"
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation merges them first. The batch timestamp is stored in the checkpoint, so a replayed
    batch emits the same rows.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def stream_price_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate scraped quotes and append them to the table ``live_quotes``.

    Duplicates can arrive arbitrarily late, so there is no watermark. Footers and dividend notices
    are routed to the quarantine table ``live_notices``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    scraped_rows = stream_landed(spark, data_dir, "price_rows")
    is_notice_row = is_notice()
    quotes = (
        scraped_rows.filter(~is_notice_row)
        .select("ticker", *QUOTE_COLUMNS)
        .replace(list(MISSING_VALUE_MARKERS), None, subset=list(QUOTE_COLUMNS))
    )
    table, _ = run_concurrently(
        spark,
        partial(append_stream, deduplicate_stream(quotes), warehouse, "live_quotes"),
        partial(
            append_stream,
            scraped_rows.filter(is_notice_row),
            warehouse,
            "live_notices",
            "quarantine",
        ),
    )
    return table.read()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each distinct share price file once and return load statistics per file name.

    Valid records go to the table ``live_delivered_prices``, and rejected records to the quarantine
    table of the same name. ``live_deliveries`` stores each file's digest to detect redeliveries.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = filter_by_kind(
        stream_landed(spark, data_dir, "landed_files"), "share_price"
    )
    validated = validate_price_records(decode_with_header(files))
    table_name = "live_delivered_prices"
    deliveries = warehouse.keyed_table(
        "live_deliveries", _DELIVERIES_SCHEMA, ["digest"]
    )
    accepted = warehouse.batch_table(
        table_name, get_valid_price_records(validated).schema
    )
    rejected = warehouse.batch_table(
        table_name, get_rejected_records(validated).schema, "quarantine"
    )
    output_columns = dict.fromkeys([*accepted.schema.names, *rejected.schema.names])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = _merge_previous_deliveries(
            _deduplicate_files(batch_df), deliveries.read()
        )
        new_deliveries = deliveries.upsert(delivery_counts, batch_id).filter("is_new")
        new_files = batch_df.join(new_deliveries, "file_id", "left_semi")
        new_records = checkpoint(
            validate_price_records(decode_with_header(new_files)).select(
                *output_columns
            )
        )
        accepted.append(get_valid_price_records(new_records), batch_id)
        rejected.append(get_rejected_records(new_records), batch_id)

    catch_up(files, warehouse, table_name, write_batch, deliveries)
    return _summarize_by_file_name(deliveries.read(), accepted.read(), rejected.read())


def _deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate and count deliveries by a digest of file name, character set and content."""
    digest = F.sha2(
        F.to_json(F.array("file_name", "file_charset", F.sha2("file_bytes", 256))), 256
    )
    return files.groupBy("file_name", digest.alias("digest")).agg(
        F.min("file_id").alias("file_id"), F.count("*").alias("deliveries")
    )


def _merge_previous_deliveries(
    files: DataFrame, previous_deliveries: DataFrame
) -> DataFrame:
    """Add each file's previous delivery count, keeping the ID it was first loaded under."""
    previous_counts = previous_deliveries.selectExpr(
        "digest", "file_id AS loaded_as", "deliveries AS times_seen"
    )
    return files.join(previous_counts, "digest", "left").selectExpr(
        "digest",
        "file_name",
        "coalesce(loaded_as, file_id) AS file_id",
        "deliveries + coalesce(times_seen, 0) AS deliveries",
        "times_seen IS NULL AS is_new",
    )


def _summarize_by_file_name(
    deliveries: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    accepted_stats = accepted.groupBy("file_id").agg(
        F.count("*").alias("accepted"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )
    rejected_stats = rejected.groupBy("file_id").agg(F.count("*").alias("rejected"))
    return (
        deliveries.join(accepted_stats, "file_id", "left")
        .join(rejected_stats, "file_id", "left")
        .groupBy("file_name")
        .agg(
            total("deliveries").alias("delivery_count"),
            F.count_distinct("digest").alias("file_count"),
            total("accepted").alias("accepted_count"),
            total("rejected").alias("rejected_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
