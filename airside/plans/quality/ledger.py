"""Stage the three feeds and reconcile their input and staged row counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.operators.aggregates import total
from airside.operators.joins import union_by_name
from airside.operators.outliers import flag_sigma_outliers
from airside.operators.spread import Spread
from airside.plans.cases import cleaning as cases
from airside.plans.flights import repair as flights
from airside.plans.prices import cleaning as prices
from airside.sources.landing import read_landed
from airside.sources.lineage import rebuild_outdated_stages
from airside.sources.warehouse import Warehouse
from airside.storage import checkpoint

FEED_JOBS = (flights.daily_flights_repair, prices.share_price_clean, cases.covid_clean)

# Possible outcomes for an input row, in ledger column order.
ROW_OUTCOMES = (
    "excluded_rows",
    "unreadable_rows",
    "repeated_rows",
    "implausible_rows",
    "kept_rows",
)
LEDGER_METRICS = (
    "input_rows",
    *ROW_OUTCOMES,
    "added_rows",
    "staged_rows",
    "null_cells",
)


class ReconciliationError(RuntimeError):
    """Raised when a job's staged row counts do not match those expected from its input."""


def flight_fates(feed: DataFrame) -> DataFrame:
    """Count each airport's rows by outcome, plus the rows added to fill date gaps."""
    has_date = F.isnotnull("day")
    is_valid = F.isnull("reason")

    def merge_duplicates(df: DataFrame) -> DataFrame:
        latest_counts = (
            F.when(has_date, F.max_by(name, "row_id")).alias(name)
            for name in flights.COUNT_COLUMNS
        )
        return df.groupBy(*flights.SERIES_KEYS, "day").agg(
            F.sum("rows").alias("rows"), F.max("row_id").alias("row_id"), *latest_counts
        )

    day = flights.flight_date().alias("day")
    row_count = F.lit(1).alias("rows")
    parsed_df = feed.select(
        *flights.SERIES_KEYS, day, row_count, "row_id", *flights.COUNT_COLUMNS
    )
    series_spread = Spread.of(feed, flights.SERIES_KEYS, labels=flights.SERIES_KEYS)
    daily_df = merge_duplicates(
        series_spread.gather(parsed_df, shrink=merge_duplicates)
    )
    valid_day = F.when(is_valid, F.col("day"))
    span_days = F.datediff(F.max(valid_day), F.min(valid_day)) + 1
    return (
        flag_sigma_outliers(daily_df, flights.SERIES_KEYS, flights.COUNT_COLUMNS)
        .groupBy(F.col("company_name").alias("entity"), "airport")
        .agg(
            F.sum("rows").alias("input_rows"),
            F.sum(F.when(~has_date, F.col("rows"))).alias("unreadable_rows"),
            F.sum(F.when(has_date, F.col("rows") - 1)).alias("repeated_rows"),
            F.count_if(has_date & ~is_valid).alias("implausible_rows"),
            F.count_if(is_valid).alias("kept_rows"),
            (span_days - F.count_if(is_valid)).alias("added_rows"),
        )
        .drop("airport")
    )


def price_fates(scraped: DataFrame) -> DataFrame:
    """Return per-row deltas from each cleaning step, which sum to each ticker's outcome counts."""
    validated_df = prices.validate_quotes(scraped)
    repaired_df = prices.repair_quotes(
        validated_df, tickers=Spread.of(scraped, ["ticker"])
    )
    return union_by_name(
        scraped.selectExpr("ticker", "1 AS input_rows", "1 AS excluded_rows"),
        validated_df.selectExpr(
            "ticker",
            "-1 AS excluded_rows",
            "int(reason IS NOT NULL) AS unreadable_rows",
            "int(reason IS NULL) AS repeated_rows",
        ),
        repaired_df.selectExpr("ticker", "-1 repeated_rows", "1 kept_rows"),
        widen=True,
    ).withColumnRenamed("ticker", "entity")


def case_fates(
    feed: DataFrame, min_totals: int = cases.MIN_NON_NULL_TOTALS
) -> DataFrame:
    """Count each location's rows by outcome. Exact duplicates are removed before date parsing."""

    def count_rows_per_day(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(*cases.CONTENT_COLUMNS).agg(F.count("*").alias("rows"))
        return distinct_df.groupBy("location_name", cases.case_date().alias("day")).agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("versions"),
            F.expr("sum(if(total_cases IS NULL, 0, rows)) AS totals"),
        )

    daily_df = Spread.of(feed, ["location_name"]).apply(count_rows_per_day, feed)
    locations_df = daily_df.groupBy(F.col("location_name").alias("entity")).agg(
        F.sum("rows").alias("input_rows"),
        F.sum("totals").alias("totals"),
        F.expr("sum(if(day IS NULL, versions, 0)) AS undated"),
        F.count("day").alias("days"),
    )
    is_excluded = F.col("entity").isin(*cases.AGGREGATE_LOCATIONS) | (
        F.col("totals") < min_totals
    )
    return locations_df.withColumn("is_excluded", is_excluded).selectExpr(
        "entity",
        "input_rows",
        "if(is_excluded, input_rows, 0) AS excluded_rows",
        "if(is_excluded, 0, undated) AS unreadable_rows",
        "if(is_excluded, 0, input_rows - undated - days) AS repeated_rows",
        "if(is_excluded, 0, days) AS kept_rows",
    )


def build_feed_ledger(
    feed_name: str,
    outcomes_df: DataFrame,
    staged_df: DataFrame,
    entity_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Combine each entity's outcome counts with its staged row count and null measure count."""
    null_count = sum(F.isnull(name).cast("int") for name in measures).alias(
        "null_cells"
    )
    staged_counts_df = staged_df.select(
        F.col(entity_column).alias("entity"), F.lit(1).alias("staged_rows"), null_count
    )
    counts_df = union_by_name(outcomes_df, staged_counts_df, widen=True)
    metric_exprs = (
        total(name if name in counts_df.columns else F.lit(0)).alias(name)
        for name in LEDGER_METRICS
    )
    return counts_df.groupBy(F.lit(feed_name).alias("table_name"), "entity").agg(
        *metric_exprs
    )


def assert_reconciled(ledger_df: DataFrame) -> None:
    """Raise unless each entity's outcome counts reconcile with its input and staged row counts."""
    mismatches_df = ledger_df.filter(
        f"input_rows != {' + '.join(ROW_OUTCOMES)} OR staged_rows != kept_rows + added_rows"
    )
    if examples := mismatches_df.take(3):
        raise ReconciliationError(
            f"The counts disagree with the staged tables, as in {examples}"
        )


def staging_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the three feeds and count the input, dropped, retained and added rows per entity.

    A dropped row is counted under the first rule that removes it. Outcomes are computed from the
    feeds alone, and ``staging_ledger`` is replaced only if they reconcile with the staged tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    flights_df, prices_df, cases_df = run_concurrently(
        spark, *(partial(job, spark, data_dir, warehouse) for job in FEED_JOBS)
    )
    flight_outcomes_df = flight_fates(read_landed(spark, data_dir, "flight_days"))
    price_outcomes_df = price_fates(read_landed(spark, data_dir, "price_rows"))
    case_outcomes_df = case_fates(cases.load_case_feed(spark, data_dir))
    ledger_df = checkpoint(
        union_by_name(
            build_feed_ledger(
                "flight_days",
                flight_outcomes_df,
                flights_df,
                "company_name",
                flights.COUNT_COLUMNS,
            ),
            build_feed_ledger(
                "price_rows",
                price_outcomes_df,
                prices_df,
                "ticker",
                prices.PRICE_COLUMNS,
            ),
            build_feed_ledger(
                "case_counts",
                case_outcomes_df,
                cases_df,
                "country",
                cases.FORWARD_FILL_COLUMNS,
            ),
        )
    )
    assert_reconciled(ledger_df)
    return warehouse.replace_table("staging_ledger", ledger_df)


def staged_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the row counts, column types and missing value counts of the three staged feeds.

    The statistics are collected at write time, so only outdated tables require a scan.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    rebuild_outdated_stages(FEED_JOBS, warehouse, data_dir)
    tables = (job.table for job in FEED_JOBS)
    return union_by_name(
        *(
            warehouse.profile(name).select(F.lit(name).alias("table_name"), "*")
            for name in tables
        )
    )
