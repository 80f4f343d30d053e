"""DuckDB reference queries that produce the expected mart contents for the tests.

Tables that come from web pages or workbooks are read from the ``staged_*`` views.
"""

from airside.plans.cases.sql import COVID_CLEAN, COVID_SUMMARY, COVID_SUMMARY_YEARLY
from airside.plans.companies.sql import CO2_SUMMARY
from airside.plans.flights.sql import (
    DAILY_FLIGHTS,
    DAILY_FLIGHTS_REPAIR,
    FLIGHT_TOTALS,
    FLIGHT_TOTALS_YEARLY,
)
from airside.plans.prices.sql import (
    DAILY_CLOSES,
    SHARE_PRICE_CLEAN,
    SHARE_PRICE_SUMMARY,
    SHARE_PRICE_SUMMARY_STATS,
)

AIRPORT_SUMMARY = f"""
FROM staged_directory
LEFT JOIN (SELECT company_name, esg_score FROM staged_ratings) USING (company_name)
JOIN ({SHARE_PRICE_SUMMARY_STATS}) USING (ticker)
LEFT JOIN ({COVID_SUMMARY_YEARLY}) USING (country)
LEFT JOIN ({FLIGHT_TOTALS_YEARLY}) USING (company_name)
LEFT JOIN ({CO2_SUMMARY}) USING (company_name)"""


def _unmatched_keys(link_name: str, join_key: str, source_sql: str) -> str:
    return f"""
    SELECT DISTINCT '{link_name}' AS link_name, coalesce(d.{join_key}, s.{join_key}) AS key_text,
        if(s.{join_key} IS NULL, 'directory', 'source') AS found_in
    FROM staged_directory d FULL JOIN ({source_sql}) s ON d.{join_key} = s.{join_key}
    WHERE (d.{join_key} IS NULL) != (s.{join_key} IS NULL)"""


JOIN_KEY_AUDIT = f"""
{_unmatched_keys("esg", "company_name", "FROM staged_ratings")}
UNION ALL {_unmatched_keys("prices", "ticker", SHARE_PRICE_SUMMARY_STATS)}
UNION ALL {_unmatched_keys("cases", "country", COVID_SUMMARY_YEARLY)}
UNION ALL {_unmatched_keys("flights", "company_name", FLIGHT_TOTALS_YEARLY)}
UNION ALL {_unmatched_keys("co2", "company_name", CO2_SUMMARY)}"""

CASES_BY_DAY = f"SELECT country, case_date AS month_end, new_cases FROM ({COVID_CLEAN})"

FLIGHTS_VS_COVID = f"""
SELECT company_name, month_end, flights, country, new_cases
FROM ({FLIGHT_TOTALS})
LEFT JOIN watchlist USING (company_name)
LEFT JOIN ({CASES_BY_DAY}) USING (country, month_end)"""

PRICE_VS_COVID = f"""
SELECT company_name, ticker, country, month_end, share_price, new_cases
FROM watchlist
JOIN ({SHARE_PRICE_SUMMARY}) USING (ticker)
LEFT JOIN ({CASES_BY_DAY}) USING (country, month_end)"""

FOCUS_CHART_TABLE = f"""
WITH totals AS ({FLIGHT_TOTALS}), quotes AS ({SHARE_PRICE_SUMMARY})
FROM (SELECT month_end, flights AS flights_zelbrueck FROM totals
    WHERE company_name = 'Flughafen Zelbrück AG')
FULL JOIN (SELECT month_end, flights AS flights_tornwied FROM totals
    WHERE company_name = 'Flughafen Tornwied AG') USING (month_end)
FULL JOIN (SELECT month_end, share_price AS price_fzbk FROM quotes
    WHERE ticker = 'FZBK.XA') USING (month_end)
FULL JOIN (SELECT month_end, share_price AS price_trwd FROM quotes
    WHERE ticker = 'TRWD.XB') USING (month_end)
LEFT JOIN (SELECT * RENAME (case_date AS month_end) FROM ({COVID_SUMMARY})) USING (month_end)"""

MONTHLY_IMPACT = f"""
WITH months AS (
    FROM (FROM watchlist JOIN ({FLIGHT_TOTALS}) USING (company_name))
    FULL JOIN (
        SELECT company_name, month_end, share_price
        FROM watchlist JOIN ({SHARE_PRICE_SUMMARY}) USING (ticker)) USING (company_name, month_end))
SELECT company_name, month_end, flights, share_price, sum(new_cases) AS month_cases,
    avg(stringency_index) AS mean_stringency, count(case_date) AS case_days
FROM months JOIN watchlist w USING (company_name)
LEFT JOIN ({COVID_CLEAN}) c ON c.country = w.country AND last_day(case_date) = month_end
GROUP BY ALL"""

COVID_CORRELATION = f"""
WITH measured AS (
    SELECT company_name, month_cases, unnest(['flights', 'share_price']) AS measure,
        unnest([flights::DOUBLE, share_price]) AS amount
    FROM ({MONTHLY_IMPACT})),
paired AS (
    SELECT company_name, measure, count(*) AS pairs, corr(amount, month_cases) AS pearson,
        least(count(DISTINCT round(amount, 6)), count(DISTINCT round(month_cases, 6))) AS variety
    FROM measured WHERE amount + month_cases IS NOT NULL GROUP BY ALL)
SELECT DISTINCT company_name, measure, coalesce(pairs, 0) AS month_count,
    if(pairs >= 3 AND variety > 1, pearson, NULL) AS correlation
FROM measured LEFT JOIN paired USING (company_name, measure)"""

WATCHLIST_DAYS = f"""
FROM (
    SELECT company_name, ticker, country, flight_date, sum(flights)::BIGINT AS flights,
        count(*) AS airport_count
    FROM watchlist JOIN ({DAILY_FLIGHTS_REPAIR}) r USING (company_name)
    WHERE r.flights IS NOT NULL GROUP BY company_name, ticker, country, flight_date)
LEFT JOIN (SELECT * RENAME (case_date AS flight_date) FROM ({COVID_CLEAN}))
    USING (country, flight_date)"""

DAILY_IMPACT_PANEL = f"""
SELECT company_name, flight_date, flights, airport_count, new_cases, stringency_index,
    price_date, close_price
FROM ({WATCHLIST_DAYS}) d
ASOF LEFT JOIN ({DAILY_CLOSES}) c ON c.ticker = d.ticker AND flight_date >= price_date"""

FLIGHTS_COVID_REGRESSION = f"""
WITH points AS (
    SELECT company_name, flights AS y, stringency_index AS x1,
        ln(1 + greatest(new_cases, 0) / population_mio) AS x2
    FROM ({WATCHLIST_DAYS}) WHERE stringency_index IS NOT NULL AND population_mio > 0),
moments AS (
    SELECT company_name, count(*) AS day_count, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
        stddev(y) AS sy, stddev(x1) AS s1, stddev(x2) AS s2,
        corr(y, x1) AS r1, corr(y, x2) AS r2, corr(x1, x2) AS r12,
        least(count(DISTINCT y), count(DISTINCT x1), count(DISTINCT x2)) AS variety
    FROM points GROUP BY ALL HAVING day_count >= 30),
standardised AS (
    SELECT *, if(variety > 1 AND r12 * r12 <= 0.999, 1 - r12 * r12, NULL) AS slack,
        (r1 - r2 * r12) / slack AS b1, (r2 - r1 * r12) / slack AS b2
    FROM moments)
SELECT company_name, day_count, my - b1 * sy / s1 * m1 - b2 * sy / s2 * m2 AS intercept,
    b1 * sy / s1 AS stringency_coef, b2 * sy / s2 AS cases_coef, b1 * r1 + b2 * r2 AS r_squared
FROM standardised"""

CO2_PER_FLIGHT = f"""
SELECT company_name, year(month_end)::INT AS report_year,
    CASE year(month_end) WHEN 2019 THEN co2_2019 WHEN 2020 THEN co2_2020 END AS co2_tonnes,
    sum(t.flights)::BIGINT AS flights, count(*)::INT AS month_count,
    if(count(*) = 12, 1000 * co2_tonnes / sum(t.flights), NULL) AS kg_per_flight
FROM ({CO2_SUMMARY}) JOIN ({FLIGHT_TOTALS}) t USING (company_name)
WHERE co2_tonnes > 0 GROUP BY company_name, report_year, co2_tonnes"""

INGEST_RUN_ALL = f"""
SELECT 'airport' AS table_name, 1 AS step_no, count(*) AS row_count,
    count(DISTINCT company_name) AS company_count, NULL::DATE AS first_date,
    NULL::DATE AS last_date, NULL::DOUBLE AS total
FROM staged_directory
UNION ALL
SELECT 'daily_flights', 2, count(*), count(DISTINCT company_name), min(flight_date),
    max(flight_date), sum(flights)
FROM ({DAILY_FLIGHTS})
UNION ALL
SELECT 'monthly_traffic', 3, count(*), count(DISTINCT company_name), min(month_start),
    max(month_start), sum(amount)
FROM staged_traffic"""

MART_REFRESH = f"""
SELECT 'agg_airport_summary' AS table_name, count(*) AS row_count, NULL::DATE AS first_date,
    NULL::DATE AS last_date, coalesce(sum(mean_share_price), 0) AS total
FROM ({AIRPORT_SUMMARY})
UNION ALL
SELECT 'agg_share_price', count(*), min(month_end), max(month_end), coalesce(sum(share_price), 0)
FROM ({SHARE_PRICE_SUMMARY})
UNION ALL
SELECT 'agg_covid', count(*), min(case_date), max(case_date),
    coalesce(sum(cases_velmark), 0) + coalesce(sum(cases_ostarne), 0)
FROM ({COVID_SUMMARY})
UNION ALL
SELECT 'agg_flights', count(*), min(month_end), max(month_end), coalesce(sum(flights), 0)
FROM ({FLIGHT_TOTALS})"""

# Expected result of the first refresh of an empty warehouse.
WAREHOUSE_CATCH_UP = f"""
SELECT table_name, true AS rebuilt, row_count, total, 'absent' AS reason
FROM (
    SELECT table_name, row_count, total FROM ({MART_REFRESH})
    UNION ALL SELECT 'airport', count(*), NULL FROM staged_directory
    UNION ALL SELECT 'esg_ratings', count(*), NULL FROM staged_ratings
    UNION ALL SELECT 'airport_env_ind', count(*), NULL FROM staged_indicators
    UNION ALL SELECT 'share_prices', count(*), NULL FROM ({SHARE_PRICE_CLEAN})
    UNION ALL SELECT 'covid', count(*), NULL FROM ({COVID_CLEAN})
    UNION ALL SELECT 'repaired_flights', count(*), NULL FROM ({DAILY_FLIGHTS_REPAIR})
    UNION ALL SELECT 'monthly_traffic', count(*), NULL FROM staged_traffic)"""

MART_METRICS = f"""
FROM (
    SELECT DISTINCT 'agg_airport_summary' AS table_name, ticker AS entity,
        NULL::DATE AS figure_date, 'mean_share_price' AS measure, mean_share_price AS figure
    FROM ({AIRPORT_SUMMARY})
    UNION ALL
    SELECT 'agg_share_price', ticker, month_end, 'share_price', share_price
    FROM ({SHARE_PRICE_SUMMARY})
    UNION ALL
    SELECT 'agg_covid', NULL, case_date, unnest(['cases_velmark', 'cases_ostarne']),
        unnest([cases_velmark, cases_ostarne])
    FROM ({COVID_SUMMARY})
    UNION ALL
    SELECT 'agg_flights', company_name, month_end, 'flights', flights FROM ({FLIGHT_TOTALS}))
WHERE figure IS NOT NULL"""

# The earlier_figures view holds MART_METRICS computed from an earlier state of the sources.
RESTATED_METRICS = f"""
SELECT table_name, coalesce(a.entity, b.entity) AS entity,
    coalesce(a.figure_date, b.figure_date) AS figure_date, measure,
    a.figure AS old_value, b.figure AS new_value,
    CASE WHEN a.figure IS NULL THEN 'inserted' WHEN b.figure IS NULL THEN 'deleted'
        WHEN abs(a.figure - b.figure) > 1e-9 * least(abs(a.figure), abs(b.figure)) THEN 'updated'
    END AS change_kind
FROM (SELECT *, [entity, figure_date::TEXT] AS place FROM earlier_figures) a
FULL JOIN (SELECT *, [entity, figure_date::TEXT] AS place FROM ({MART_METRICS})) b
    USING (table_name, measure, place)
WHERE change_kind IS NOT NULL"""

# Expected first restatement report for an empty warehouse.
MART_RESTATEMENTS = f"""
SELECT * EXCLUDE figure, NULL::DOUBLE AS old_value, figure AS new_value, 'inserted' AS change_kind
FROM ({MART_METRICS})"""

LOCKDOWN_IMPACT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY case_date) AS day_no
    FROM ({COVID_CLEAN})),
strict_days AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY country ORDER BY case_date) AS run
    FROM numbered WHERE stringency_index >= 60),
lockdowns AS (
    SELECT country, min(case_date) AS start_date, max(case_date) AS end_date,
        sum(new_cases) AS new_cases
    FROM strict_days GROUP BY country, run),
totals AS MATERIALIZED (
    SELECT company_name AS operator, flight_date, sum(flights) AS flights
    FROM ({DAILY_FLIGHTS_REPAIR}) GROUP BY ALL),
closes AS MATERIALIZED (SELECT ticker AS share, price_date, close_price FROM ({SHARE_PRICE_CLEAN}))
SELECT company_name, country, start_date, end_date, new_cases,
    (SELECT avg(flights) FROM totals WHERE operator = company_name
        AND flight_date BETWEEN start_date - 28 AND start_date - 1) AS flights_before,
    (SELECT avg(flights) FROM totals WHERE operator = company_name
        AND flight_date BETWEEN start_date AND end_date) AS flights_during,
    (SELECT avg(close_price) FROM closes WHERE share = ticker
        AND price_date BETWEEN start_date - 28 AND start_date - 1) AS price_before,
    (SELECT avg(close_price) FROM closes WHERE share = ticker
        AND price_date BETWEEN start_date AND end_date) AS price_during
FROM watchlist JOIN lockdowns USING (country)"""
