"""Environmental indicators from the companies' sustainability pages."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.numbers import plain_decimal
from airside.functions.text import strip_literal
from airside.operators.aggregates import group_sum
from airside.operators.duplicates import get_latest_per_key
from airside.operators.joins import lookup
from airside.operators.projections import compute_once
from airside.operators.quantiles import compute_exact_medians
from airside.plans.companies.directory import FETCH_ORDER
from airside.sources.landing import filter_by_kind, read_landed
from airside.sources.lineage import stages
from airside.sources.literals import literal_table
from airside.sources.warehouse import Warehouse
from airside.sources.web_pages import (
    get_body_rows,
    get_cell,
    read_tables,
    find_table_by_cell,
)
from airside.storage import checkpoint


@dataclass(frozen=True)
class TableSelector:
    """Selector for an HTML table, along with its expected shape.

    Matches the table at zero-based index ``occurrence`` among those with a cell containing
    ``topic``. ``headings`` names its columns by position; None marks a spacer column. ``units``
    lists one unit per row for a table that has no unit column.
    """

    topic: str
    occurrence: int
    headings: Sequence[str | None]
    units: Sequence[str] | None = None


YEAR_COLUMNS = ("y2017", "y2018", "y2019", "y2020")
AIRBORNE_SELECTOR = TableSelector(
    "Airborne", 0, ["indicator", *YEAR_COLUMNS], ["kg", "g/TU"] * 4
)

# Tables to extract for each page kind.
LAYOUTS = {
    "env_multi": (
        TableSelector("Environmental aspect", 0, ["indicator", "unit", *YEAR_COLUMNS]),
        TableSelector("Emissions", 0, ["indicator", *YEAR_COLUMNS], ["tonne"] * 4),
        AIRBORNE_SELECTOR,
        TableSelector("Waste", 1, ["indicator", "unit", *YEAR_COLUMNS]),
        TableSelector("Water", 1, ["indicator", "unit", *YEAR_COLUMNS]),
    ),
    "env_single": (
        TableSelector(
            "emissions",
            0,
            ["indicator", None, "y2018", None, "y2019", None, "y2020"],
            ["tonne"] * 11 + ["MWh", "m3", "tonne", "%", "tonne"],
        ),
    ),
}

CO2_SCOPES = (
    "CO2 emissions, scope 1",
    "CO2 emissions, scope 2",
    "CO2 emissions, scope 3",
)
CO2_YEARS = (2018, 2019, 2020)

_LAYOUT_SCHEMA = """
    page_kind string,
    picks array<struct<topic string, occurrence int, headings array<string>, units array<string>>>
"""


def validate_pages(
    pages: DataFrame, layouts: Mapping[str, Sequence[TableSelector]] = LAYOUTS
) -> DataFrame:
    """Select each page's tables and set a rejection ``reason`` if any is missing or malformed."""
    layout_table = literal_table(
        pages.sparkSession,
        [
            {"page_kind": kind, "picks": list(map(asdict, selectors))}
            for kind, selectors in layouts.items()
        ],
        _LAYOUT_SCHEMA,
    )
    tables = read_tables(
        filter_by_kind(pages, *layouts).withColumnRenamed("subject", "company_name")
    )
    # Safe to broadcast: the layout table has only one row per page kind.
    with_layout = tables.join(F.broadcast(layout_table), "page_kind")
    selected = compute_once(
        with_layout, "picks", F.transform("picks", _select_table)
    ).drop("tables")
    return selected.withColumn(
        "reason", F.array_min(F.transform("picks", _rejection_reason))
    )


def extract_indicator_rows(validated: DataFrame) -> DataFrame:
    """Flatten the selected tables of each company's latest valid page into a common schema."""

    def get_value(heading: str) -> Column:
        return get_cell(
            "cells", F.array_position("pick.headings", heading).cast("int") - 1
        )

    latest = get_latest_per_key(
        validated.filter("reason IS NULL"), ["company_name"], FETCH_ORDER
    )
    return (
        latest.select("company_name", F.inline("picks"))
        .select("company_name", "pick", F.posexplode("rows").alias("row_idx", "cells"))
        .select(
            "company_name",
            "pick.topic",
            "row_idx",
            get_value("indicator").alias("indicator"),
            F.coalesce(F.get("pick.units", "row_idx"), get_value("unit")).alias("unit"),
            *(strip_literal(get_value(year), ",").alias(year) for year in YEAR_COLUMNS),
        )
    )


def filter_co2_scopes(indicators: DataFrame) -> DataFrame:
    """Filter the indicators to scope 1, 2 and 3 CO2 emissions."""
    return indicators.filter(F.col("indicator").isin(*CO2_SCOPES))


def aggregate_co2_totals(indicators: DataFrame) -> DataFrame:
    """Sum the three scopes per company and year, ignoring non-numeric cells."""
    amounts = {f"co2_{year}": plain_decimal(f"y{year}") for year in CO2_YEARS}
    return group_sum(
        filter_co2_scopes(indicators).withColumns(amounts),
        ["company_name"],
        list(amounts),
    )


def load_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the indicators from the landed pages."""
    return extract_indicator_rows(
        validate_pages(read_landed(spark, data_dir, "landed_pages"))
    )


@stages("airport_env_ind", sources=["landed_pages"])
def environment_indicators(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract the indicator tables from both page layouts, keeping the values as strings.

    Stages the ``airport_env_ind`` table. A page whose tables do not have the expected shape is
    quarantined, since its units would be attached to the wrong rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    validated = checkpoint(validate_pages(read_landed(spark, data_dir, "landed_pages")))
    rejected = validated.filter("reason IS NOT NULL").drop("picks")
    return warehouse.stage(
        "airport_env_ind", extract_indicator_rows(validated), rejected
    )


def co2_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sum each company's yearly CO2 emissions across all three scopes.

    Missing or unparseable values are excluded and written to the ``unreadable_co2`` report.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    emissions = checkpoint(filter_co2_scopes(load_indicators(spark, data_dir)))
    cells = emissions.unpivot(
        ["company_name", "indicator"],
        [f"y{year}" for year in CO2_YEARS],
        "year",
        "cell_text",
    )
    warehouse.report(
        "unreadable_co2", cells.filter(plain_decimal("cell_text").isNull())
    )
    return aggregate_co2_totals(emissions)


def environment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's yearly amount, year-over-year ratio and peer group median ratio.

    A peer group consists of all rows with the same indicator, unit and year.
    """

    def build_year_metrics(year_col: str, prev_year_col: str | None) -> Column:
        prev_amount = (
            plain_decimal(prev_year_col)
            if prev_year_col
            else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(int(year_col[1:])).alias("report_year"),
            plain_decimal(year_col).alias("amount"),
            (plain_decimal(year_col) / F.when(prev_amount > 0, prev_amount)).alias(
                "year_ratio"
            ),
        )

    yearly_metrics = F.inline(
        F.array(*map(build_year_metrics, YEAR_COLUMNS, [None, *YEAR_COLUMNS]))
    )
    id_cols = ["company_name", "topic", "row_idx", "report_year", "indicator", "unit"]
    amounts = checkpoint(
        load_indicators(spark, data_dir)
        .select("*", yearly_metrics)
        .dropna(subset=["indicator", "amount"])
        # Wrap the join key in a struct so that null units compare as equal.
        .select(*id_cols, "amount", "year_ratio", F.struct(id_cols[3:]).alias("peers"))
    )
    medians = compute_exact_medians(amounts, ["peers"], "year_ratio")
    return lookup(amounts, medians, ["peers"], spread_by="company_name").selectExpr(
        *id_cols,
        "amount",
        "year_ratio",
        "coalesce(value_count, 0) AS peer_count",
        "median AS peer_median",
    )


def _select_table(pick: Column) -> Column:
    """Return a struct of the selector and the data ``rows`` of the table it matches.

    Skips the first body row, which holds the column headings.
    """
    table = find_table_by_cell(
        lambda cell: cell.contains(pick["topic"]), pick["occurrence"]
    )
    return F.struct(pick.alias("pick"), get_body_rows(table, skip=1).alias("rows"))


def _rejection_reason(picked: Column) -> Column:
    selector, rows = picked["pick"], picked["rows"]
    error_code = (
        F.when(rows.isNull(), "missing_table")
        .when(F.array_size(rows) != F.array_size(selector["units"]), "wrong_row_count")
        .when(
            F.exists(rows, lambda row: F.size(row) != F.size(selector["headings"])),
            "wrong_width",
        )
    )
    return F.concat(error_code, F.lit(": "), selector["topic"])
