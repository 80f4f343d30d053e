"""Reference DuckDB SQL for the data quality checks, used as expected results in tests."""

from airside.plans.cases import sql as cases
from airside.plans.cases.sql import CASE_DATE, CASE_FEED, POPULATION_DIGITS
from airside.plans.flights import sql as flights
from airside.plans.flights.sql import parse_short_date
from airside.plans.prices import sql as prices
from airside.plans.prices.sql import (
    DECIMAL_PATTERN,
    PRICE_DATE,
    SCRAPED_CELLS,
    format_columns,
)


def _column_counts(table: str, query: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (ordinal_position - 1)::INT AS col_idx,
        replace(lower(data_type), 'varchar', 'string') AS data_type,
        (SELECT count(*) FROM {table}) AS row_count,
        coalesce(cells, 0) AS non_null_count, coalesce(distinct_cells, 0) AS distinct_count
    FROM information_schema.columns
    LEFT JOIN (
        SELECT column_name, count(*) AS cells, count(DISTINCT cell) AS distinct_cells
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ({query})) ON COLUMNS(*)
            INTO NAME column_name VALUE cell)
        GROUP BY ALL) USING (column_name)
    WHERE columns.table_name = '{table}'"""


EXACT_COLUMN_COUNTS = f"""
{_column_counts("flight_days", "FROM flight_days")}
UNION ALL {_column_counts("price_rows", "FROM price_rows")}
UNION ALL {_column_counts("case_counts", CASE_FEED)}"""

PROFILE_TABLE = f"""
SELECT * EXCLUDE (distinct_count), row_count - non_null_count AS null_count
FROM ({EXACT_COLUMN_COUNTS})"""

CAST_FAILURES = f"""
WITH invalid(table_name, column_name, bad_text, row_id) AS (
    SELECT 'flight_days', 'flight_date', flight_date, row_id FROM flight_days
    WHERE {parse_short_date("flight_date")} IS NULL
    UNION ALL
    SELECT 'price_rows', 'price_date', price_date, row_id FROM price_rows WHERE {PRICE_DATE} IS NULL
    UNION ALL
    SELECT 'price_rows', column_name, cell_text, row_id FROM ({SCRAPED_CELLS})
    WHERE cell_idx > 0 AND NOT regexp_full_match(cell_text, {DECIMAL_PATTERN})
    UNION ALL
    SELECT 'case_counts', 'case_date', case_date, row_id FROM case_counts WHERE {CASE_DATE} IS NULL
    UNION ALL
    SELECT 'case_counts', 'population', population, row_id FROM case_counts
    WHERE {POPULATION_DIGITS} IS NULL)
SELECT table_name, column_name, bad_text, count(*) AS row_count, min(row_id) AS first_row_id
FROM invalid WHERE bad_text NOT IN ('', 'NA') GROUP BY ALL"""


def _staged_profile(table: str, query: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, col_idx,
        replace(lower(column_type), 'varchar', 'string') AS data_type,
        row_count, non_null_count, row_count - non_null_count AS null_count
    FROM (SELECT *, (row_number() OVER () - 1)::INT AS col_idx FROM (DESCRIBE {query}))
    JOIN (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query}))
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null_count)
    USING (column_name)"""


STAGED_PROFILE = f"""
{_staged_profile("repaired_flights", flights.DAILY_FLIGHTS_REPAIR)}
UNION ALL {_staged_profile("share_prices", prices.SHARE_PRICE_CLEAN)}
UNION ALL {_staged_profile("covid", cases.COVID_CLEAN)}"""

ROW_OUTCOMES = f"""
SELECT 'flight_days' AS table_name, f.company_name AS entity,
    CASE WHEN reason IS NULL THEN 'kept' WHEN reason = 'bad_date' THEN 'unreadable'
        WHEN reason = 'superseded' THEN 'repeated' ELSE 'implausible' END AS fate
FROM flight_days f LEFT JOIN ({flights.SIGMA_FILTER_REJECTS}) USING (row_id)
UNION ALL
SELECT 'price_rows', ticker,
    CASE WHEN row_id NOT IN (SELECT row_id FROM ({prices.QUOTE_TEXTS})) THEN 'excluded'
        WHEN row_id NOT IN (SELECT row_id FROM ({prices.TYPED_QUOTES})) THEN 'unreadable'
        WHEN row_id NOT IN (SELECT row_id FROM ({prices.SHARE_PRICE_CLEAN})) THEN 'repeated'
        ELSE 'kept' END
FROM price_rows
UNION ALL
SELECT 'case_counts', location_name,
    CASE WHEN coalesce(is_sparse, true) THEN 'excluded' WHEN copy_no > 0 THEN 'repeated'
        WHEN day IS NULL THEN 'unreadable'
        WHEN row_id < max(row_id) FILTER (copy_no IS NULL) OVER (PARTITION BY location_name, day)
        THEN 'repeated' ELSE 'kept' END
FROM (SELECT row_id, location_name, {CASE_DATE} AS day FROM case_counts)
LEFT JOIN ({cases.COVERAGE_BY_GROUP}) USING (location_name)
LEFT JOIN (SELECT row_id, copy_no FROM ({cases.DUPLICATE_ROWS})) USING (row_id)"""

_OUTCOMES = "excluded, unreadable, repeated, implausible, kept"
_NULL_FLAG_TEMPLATE = "(# IS NULL)::INT"

STAGING_LEDGER = f"""
WITH staged(table_name, entity, is_added, nulls) AS (
    SELECT 'flight_days', company_name, imputed, {format_columns("departures, arrivals", _NULL_FLAG_TEMPLATE, " + ")}
    FROM ({flights.DAILY_FLIGHTS_REPAIR})
    UNION ALL SELECT 'price_rows', ticker, false, {format_columns(prices.PRICE_COLUMNS, _NULL_FLAG_TEMPLATE, " + ")}
    FROM ({prices.SHARE_PRICE_CLEAN})
    UNION ALL SELECT 'case_counts', country, false,
        {format_columns("total_cases, stringency_index, population", _NULL_FLAG_TEMPLATE, " + ")}
    FROM ({cases.COVID_CLEAN}))
SELECT table_name, entity, count(fate) AS input_rows,
    {format_columns(_OUTCOMES, "count(*) FILTER (fate = '#') AS #_rows")},
    count(*) FILTER (is_added) AS added_rows, count(is_added) AS staged_rows,
    coalesce(sum(nulls), 0)::BIGINT AS null_cells
FROM (FROM ({ROW_OUTCOMES}) UNION ALL BY NAME FROM staged) GROUP BY ALL"""
