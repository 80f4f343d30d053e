"""DuckDB reference queries that give tests the expected final output of the streaming jobs."""

from airside.plans.cases.sql import DATED_CASES, POPULATION_DIGITS
from airside.plans.flights.sql import FLIGHT_GAPS, REPORTED_DAYS
from airside.plans.prices.sql import QUOTE_TEXTS

STREAM_MONTHLY_FLIGHTS = f"""
SELECT company_name, last_day(flight_date) AS month_end,
    sum(if(is_valid, departures + arrivals, 0))::BIGINT AS flights,
    count(*) FILTER (is_valid) AS valid_days, count(*) FILTER (NOT is_valid) AS invalid_days
FROM (
    SELECT *, coalesce(departures > 0 AND arrivals > 0, false) AS is_valid FROM ({REPORTED_DAYS}))
GROUP BY ALL"""

STREAM_GAP_MONITOR = FLIGHT_GAPS

STREAM_PRICE_DEDUP = f"SELECT DISTINCT * EXCLUDE (row_id) FROM ({QUOTE_TEXTS})"

STREAM_CASE_LATEST = f"""
SELECT location_name, max(case_date) AS last_date, count(*) AS row_count,
    any_value(total_cases ORDER BY case_date DESC, row_id DESC) AS total_cases,
    any_value(stringency_index ORDER BY case_date DESC, row_id DESC) AS stringency_index,
    any_value({POPULATION_DIGITS} ORDER BY case_date DESC, row_id DESC)::DOUBLE AS population
FROM ({DATED_CASES}) GROUP BY location_name"""

STREAM_PROFILE_UPSERT = """
SELECT symbol, * EXCLUDE (symbol, fetched_at), count(*) OVER (PARTITION BY symbol) AS fetch_count
FROM staged_profiles JOIN (SELECT page_id, fetched_at FROM landed_pages) USING (page_id)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, page_id DESC) = 1"""
