"""Reference DuckDB SQL for the standalone steps, used as expected results in tests."""

from airside.plans.cases import sql as cases
from airside.plans.flights import sql as flights
from airside.plans.prices import sql as prices
from airside.plans.prices.sql import (
    PRICE_COLUMNS,
    OHLC_COLUMNS,
    TYPED_QUOTES,
    format_columns,
)

CASE_ROWS = f"SELECT * EXCLUDE (received_at) FROM ({cases.CASE_FEED})"
MANUAL_RATINGS = """
SELECT * EXCLUDE (entered_at) REPLACE (
    nullif(esg_score, 'NaN') AS esg_score, nullif(environment_score, 'NaN') AS environment_score,
    nullif(social_score, 'NaN') AS social_score,
    nullif(governance_score, 'NaN') AS governance_score)
FROM manual_ratings"""
COUNT_TOTALS = format_columns(
    "departures, arrivals", "coalesce(sum(#), 0)::BIGINT AS #"
)

SELECT_COLUMNS = f"SELECT {cases.CONTENT_COLUMNS} FROM ({CASE_ROWS})"
CONFORM_BY_POSITION = """
SELECT row_id, ticker, price_date AS day, open_price AS open, high_price AS high, low_price AS low,
    close_price AS close
FROM price_rows"""
DROP_COLUMNS = "SELECT * EXCLUDE (volume, scraped_at) FROM price_rows"
RENAME_COLUMNS = """
SELECT company_name, ticker AS watched_symbol, country AS watched_country FROM watchlist"""
TAG_CONSTANT = f"SELECT entry_id, company_name, esg_score, 'manual' AS origin FROM ({MANUAL_RATINGS})"

FILTER_COMPARE = f"""
SELECT * EXCLUDE (received_at) FROM ({flights.DATED_FLIGHTS})
WHERE flight_date >= '2020-03-01' AND departures > 0"""
FILTER_NOT_EQUAL = f"{CASE_ROWS} WHERE continent IS DISTINCT FROM 'Europe'"
FILTER_MEMBERSHIP = f"SELECT * EXCLUDE (received_at) FROM ({cases.COUNTRY_ROWS})"
DROP_NULL_ROWS = """
SELECT * EXCLUDE (received_at) FROM flight_days
WHERE departures IS NOT NULL AND arrivals IS NOT NULL"""
DROP_SPARSE_GROUPS = f"""
{CASE_ROWS} QUALIFY count(total_cases) OVER (PARTITION BY location_name) >= 400"""
DISTINCT_ROWS = f"SELECT min(row_id) AS row_id, {cases.CONTENT_COLUMNS} FROM ({CASE_ROWS}) GROUP BY ALL"

LEFT_JOIN = f"SELECT * FROM watchlist LEFT JOIN ({MANUAL_RATINGS}) USING (company_name)"
OUTER_JOIN = """
SELECT report_id, company_name, airport, r.published_at AS published_at_x, workbook_id,
    w.published_at AS published_at_y
FROM flight_reports r FULL JOIN traffic_workbooks w USING (company_name)"""
INNER_JOIN = f"""
SELECT ticker, * EXCLUDE (ticker)
FROM watchlist JOIN ({prices.SHARE_PRICE_SUMMARY_STATS}) USING (ticker)"""
ALIGN_SERIES = f"""
SELECT month_end, * EXCLUDE (month_end, case_date)
FROM ({prices.SHARE_PRICE_SUMMARY}) LEFT JOIN ({cases.COVID_SUMMARY}) ON case_date = month_end"""
LOOKUP_OVERRIDE = """
SELECT company_name, ticker, coalesce(new_country, w.country) AS country,
    if(new_country IS NULL, NULL, w.country) AS old_country
FROM watchlist w LEFT JOIN company_fixes USING (company_name)"""
PATCH_ROWS = """
SELECT company_name, coalesce(new_country, country) AS country
FROM watchlist FULL JOIN (FROM company_fixes WHERE new_country IS NOT NULL) USING (company_name)"""
UNION_ALL = """
SELECT company_name, 'watchlist' AS table_name FROM watchlist
UNION ALL SELECT company_name, 'company_fixes' FROM company_fixes
UNION ALL SELECT company_name, 'manual_ratings' FROM manual_ratings"""
UNION_WIDEN = """
SELECT company_name, airport, report_id FROM flight_reports
UNION ALL BY NAME SELECT company_name, workbook_id FROM traffic_workbooks"""

GROUP_SUM = (
    f"SELECT company_name, {COUNT_TOTALS} FROM flight_days GROUP BY company_name"
)
MONTHLY_SUM = f"""
SELECT company_name, last_day(flight_date) AS month_end, {COUNT_TOTALS}
FROM ({flights.DATED_FLIGHTS}) GROUP BY company_name, month_end"""
YEARLY_SUM = f"""
SELECT location_name, make_date(year(case_date), 12, 31) AS year_end,
    coalesce(sum(new_cases), 0) AS new_cases
FROM ({cases.DATED_CASES}) GROUP BY location_name, year_end"""
MONTHLY_MEAN = f"""
SELECT location_name, last_day(case_date) AS month_end,
    {format_columns("total_cases, new_cases, stringency_index", "avg(#) AS #")}
FROM ({cases.DATED_CASES}) GROUP BY location_name, month_end"""
GROUP_STATS = """
SELECT company_name, airport, avg(departures) AS mean_departures,
    max(departures) AS max_departures, min(departures) AS min_departures
FROM flight_days GROUP BY ALL"""
PIVOT_YEARS = f"""
FROM (
    PIVOT (
        SELECT company_name, airport, departures, 'departures_' || year(flight_date) AS heading
        FROM ({flights.DATED_FLIGHTS}))
    ON heading USING sum(departures)::BIGINT)"""
MELT = f"""
SELECT row_id, location_name, unnest(['total_cases', 'new_cases', 'stringency_index']) AS measure,
    unnest([total_cases, new_cases, stringency_index]) AS amount
FROM ({CASE_ROWS})"""

RECODE_VALUES = """
SELECT entry_id, company_name, risk_level,
    CASE risk_level WHEN 'High' THEN 'monitor' WHEN 'Severe' THEN 'escalate' ELSE 'routine' END
        AS action
FROM manual_ratings"""
SPLIT_ONCE = """
SELECT company_name, ticker, string_split(ticker, '.')[1] AS symbol,
    if(ticker LIKE '%.%', substr(ticker, strpos(ticker, '.') + 1), NULL) AS exchange
FROM watchlist"""
STRIP_LITERAL = """
SELECT row_id, population, replace(population, ',', '') AS without_commas FROM case_counts"""
SPLIT_MERGED_CELLS = """
SELECT * EXCLUDE (cells), unnest(range(len(cells)))::INT AS cell_idx, unnest(cells) AS cell_text
FROM (
    SELECT *, list_filter(string_split(word, ' '), lambda part: part != '') AS cells
    FROM report_words)"""
NULL_NON_NUMERIC = f"""
SELECT row_id, population, {cases.POPULATION_DIGITS} AS digits FROM case_counts"""
PARSE_DATE = f"""
SELECT row_id, flight_date, {flights.parse_short_date("flight_date")} AS parsed_date FROM flight_days"""
PARSE_DATE_ANY = (
    f"SELECT row_id, case_date, {cases.CASE_DATE} AS parsed_date FROM case_counts"
)
PERIOD_KEY = f"""
SELECT row_id, year(case_date)::INT AS case_year, month(case_date)::INT AS case_month,
    strftime(case_date, '%Y-%m') AS month_key
FROM ({cases.DATED_CASES})"""
CAST_NUMERIC = f"SELECT row_id, {PRICE_COLUMNS} FROM ({TYPED_QUOTES})"
DERIVE_ARITHMETIC = f"""
SELECT row_id, total_cases - new_cases AS previous_total,
    {cases.POPULATION_DIGITS}::DOUBLE / 1000000 AS population_mio
FROM ({CASE_ROWS})"""
ROUND_HALF_EVEN = f"""
SELECT company_name, airport, last_day(flight_date) AS month_end,
    {format_columns("departures, arrivals", "round_even(avg(#), 0)::BIGINT AS #")}
FROM ({flights.DATED_FLIGHTS}) GROUP BY company_name, airport, month_end"""
ROW_MEAN = f"SELECT row_id, ticker, list_avg([{PRICE_COLUMNS}]) AS average FROM ({TYPED_QUOTES})"

FILL_CONSTANT = (
    f"SELECT * REPLACE (coalesce(new_cases, 0) AS new_cases) FROM ({CASE_ROWS})"
)
IMPUTE_ROW_MEAN = prices.ROW_FILLED_QUOTES
MASK_ABOVE = f"""
SELECT * REPLACE ({format_columns(OHLC_COLUMNS, "if(round(#, 6) > 500, NULL, #) AS #")}) FROM ({TYPED_QUOTES})"""
IMPUTE_COLUMN_MEAN = f"""
SELECT * REPLACE ({format_columns(PRICE_COLUMNS, "coalesce(#, avg(#) OVER (PARTITION BY ticker)) AS #")})
FROM ({TYPED_QUOTES})"""
SIGMA_FILTER = f"""
SELECT company_name, airport, flight_date, row_id, departures, arrivals
FROM ({flights.PLAUSIBLE_DAYS})"""
FILL_GAPS_MONTHLY_MEAN = flights.FILLED_DAYS

NUMBERED_CASES = f"""
SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY row_id) - 1 AS row_pos
FROM ({CASE_ROWS})"""
INJECT_DUPLICATES = f"""
SELECT *, false AS is_copy FROM ({NUMBERED_CASES})
UNION ALL SELECT *, true FROM ({NUMBERED_CASES}) WHERE row_pos % 7 = 0"""
INJECT_GAPS = f"SELECT * FROM ({NUMBERED_CASES}) WHERE row_pos % 10 != 0"
INJECT_SPIKES = f"""
SELECT * REPLACE (new_cases * if(row_pos % 60 = 0, 10, 1) AS new_cases) FROM ({NUMBERED_CASES})"""
INJECT_NULLS = f"""
SELECT * REPLACE (if(row_pos % 65 = 0, NULL, total_cases) AS total_cases) FROM ({NUMBERED_CASES})"""
