"""Streaming jobs for the daily flight feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.aggregates import group_sum
from airside.operators.gaps import find_series_gaps
from airside.plans.flights.repair import SERIES_KEYS, parse_flight_dates
from airside.plans.flights.totals import COMPANY_MONTH_KEYS
from airside.sources.landing import stream_landed
from airside.sources.warehouse import Warehouse
from airside.streaming.sinks import catch_up, upsert_stream

# The streaming state splits each month into parts of this many days. Larger parts mean fewer state
# rows, but beyond roughly this size the generated code becomes slow to compile.
DAYS_PER_PART = 8

MONTH_PART_KEY = (*SERIES_KEYS, "month_end", "part")
MONTH_METRICS = ("flights", "valid_days", "invalid_days")


def aggregate_month_parts(feed: DataFrame) -> DataFrame:
    """Aggregate the latest record for each day by airport and month part.

    Each part has one slot per day, so a correction overwrites its day however late it arrives.
    State rows have a fixed size, and partial aggregation merges duplicates before the shuffle.
    """
    # A day is invalid unless both counts are positive. Invalid days are stored as 0 flights.
    daily_flights = parse_flight_dates(feed).selectExpr(
        *SERIES_KEYS,
        "row_id",
        "last_day(flight_date) AS month_end",
        f"day(flight_date) DIV {DAYS_PER_PART} AS part",
        f"day(flight_date) % {DAYS_PER_PART} AS slot",
        "if(departures > 0 AND arrivals > 0, departures + arrivals, 0) AS flights",
    )
    slot_exprs = (
        f"max_by(flights, if(slot = {slot}, row_id, NULL))"
        for slot in range(DAYS_PER_PART)
    )
    return (
        daily_flights.groupBy(*MONTH_PART_KEY)
        .agg(F.expr(f"array({', '.join(slot_exprs)}) AS days"))
        .selectExpr(
            *MONTH_PART_KEY,
            "aggregate(days, 0L, (total, flights) -> total + coalesce(flights, 0)) AS flights",
            "bigint(size(filter(days, flights -> flights > 0))) AS valid_days",
            "bigint(size(filter(days, flights -> flights = 0))) AS invalid_days",
        )
    )


def stream_monthly_flights(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain reported flight totals per company and month in ``live_monthly_flights``.

    Spikes are not removed and gaps are not filled. Each micro-batch reads and re-aggregates only
    the months it affects.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    month_parts = aggregate_month_parts(stream_landed(spark, data_dir, "flight_days"))
    airport_table = warehouse.keyed_table(
        "live_month_parts", month_parts.schema, MONTH_PART_KEY, ["month_end"]
    )
    company_table = warehouse.keyed_table(
        "live_monthly_flights",
        month_parts.drop("airport", "part").schema,
        COMPANY_MONTH_KEYS,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = (
            airport_table.upsert(batch_df, batch_id)
            .select(*COMPANY_MONTH_KEYS)
            .distinct()
        )
        (months,) = changed_keys.agg(F.collect_set("month_end")).first()
        stored_parts = airport_table.read(where=F.col("month_end").isin(months))
        totals = group_sum(stored_parts, COMPANY_MONTH_KEYS, MONTH_METRICS)
        company_table.upsert(
            totals.join(changed_keys, list(COMPANY_MONTH_KEYS), "left_semi"), batch_id
        )

    catch_up(month_parts, warehouse, "live_monthly_flights", write_batch, airport_table)
    return company_table.read()


def stream_gap_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each airport's open gaps, which late-arriving rows can shorten, split or close.

    The table ``live_flight_gaps`` stores all gaps of a series in one row, so a micro-batch replaces
    them together.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    daily_flights = parse_flight_dates(stream_landed(spark, data_dir, "flight_days"))
    gaps = find_series_gaps(daily_flights, SERIES_KEYS, "flight_date")
    table = upsert_stream(gaps, warehouse, "live_flight_gaps", SERIES_KEYS)
    return table.read().select(*SERIES_KEYS, F.inline("gaps"))
