"""DuckDB reference queries that compute the expected results of the database jobs in tests."""

from airside.plans.cases.sql import CASE_FEED

JDBC_REPLACE = f"SELECT * EXCLUDE (received_at) FROM ({CASE_FEED})"

JDBC_SCAN = """
SELECT 'watchlist' AS table_name, company_name, count(*) AS row_count,
    count(*) + count(ticker) + count(country) AS filled_cells
FROM watchlist GROUP BY company_name
UNION ALL
SELECT 'company_fixes', company_name, count(*),
    count(*) + count(new_name) + count(is_dropped) + count(new_country)
FROM company_fixes GROUP BY company_name
UNION ALL
SELECT 'manual_ratings', company_name, count(*),
    3 * count(*) + count(percentile_text) + count(risk_level) + count(nullif(esg_score, 'NaN'))
    + count(nullif(environment_score, 'NaN')) + count(nullif(social_score, 'NaN'))
    + count(nullif(governance_score, 'NaN'))
FROM manual_ratings GROUP BY company_name"""
