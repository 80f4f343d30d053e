"""DuckDB reference queries that compute the expected results of the company analyses in tests.

SQL cannot parse web pages, so the queries read from the views ``staged_directory``,
``staged_ratings``, ``staged_indicators`` and ``staged_profiles``.
"""

CO2_SUMMARY = r"""
WITH amounts AS (
    SELECT company_name,
        coalesce(try_cast(regexp_extract(COLUMNS('y20..'), '^-?\d+(\.\d+)?$') AS DOUBLE), 0)
    FROM staged_indicators WHERE regexp_full_match(indicator, 'CO2 emissions, scope [123]'))
SELECT company_name, sum(y2018) AS co2_2018, sum(y2019) AS co2_2019, sum(y2020) AS co2_2020
FROM amounts GROUP BY ALL"""

ESG_PEER_RANK = """
SELECT company_name, industry, esg_score,
    count(*) OVER (PARTITION BY industry) AS peer_count,
    avg(esg_score) OVER (PARTITION BY industry) AS peer_mean,
    rank() OVER (PARTITION BY industry ORDER BY esg_score) AS peer_rank,
    rank() OVER (ORDER BY esg_score) AS overall_rank
FROM (SELECT DISTINCT company_name, industry FROM staged_directory)
JOIN staged_ratings USING (company_name)
WHERE industry IS NOT NULL AND esg_score IS NOT NULL"""

NORMALISED_NAME = """regexp_replace(
    replace(replace(replace(translate(lower(company_name), 'éñ', 'en'),
        'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'),
    '[^a-z0-9]', '', 'g')"""

COMPANY_NAME_MATCH = f"""
WITH listed AS (SELECT DISTINCT company_name, {NORMALISED_NAME} AS form FROM staged_directory),
entered AS (
    SELECT DISTINCT company_name, {NORMALISED_NAME} AS form
    FROM manual_ratings ANTI JOIN listed USING (company_name))
SELECT e.company_name,
    first(l.company_name ORDER BY levenshtein(e.form, l.form), l.company_name) AS matched_name,
    min(levenshtein(e.form, l.form))::INT AS edit_distance,
    count(l.company_name) AS candidate_count
FROM entered e
LEFT JOIN listed l ON e.form != '' AND l.form != '' AND levenshtein(e.form, l.form) <= 1
GROUP BY e.company_name"""

COMPANY_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.symbol, b.symbol AS other FROM staged_profiles a JOIN staged_profiles b
    ON a.company_name = b.company_name OR a.ticker = b.ticker OR a.website = b.website),
reached AS (
    SELECT symbol, symbol AS other FROM staged_profiles
    UNION SELECT r.symbol, l.other FROM reached r JOIN links l ON l.symbol = r.other)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY ALL"""

ENVIRONMENT_TRENDS = r"""
WITH cells AS (
    SELECT company_name, topic, row_idx, unnest([2017, 2018, 2019, 2020]) AS report_year,
        indicator, unit, unnest([y2017, y2018, y2019, y2020]) AS cell
    FROM staged_indicators WHERE indicator IS NOT NULL),
amounts AS (
    SELECT * EXCLUDE (cell), try_cast(cell AS DOUBLE) AS amount FROM cells
    WHERE regexp_full_match(cell, '-?\d+(\.\d+)?')),
ratios AS (
    SELECT a.*, a.amount / b.amount AS year_ratio FROM amounts a LEFT JOIN amounts b
    ON a.company_name = b.company_name AND a.topic = b.topic AND a.row_idx = b.row_idx
        AND a.report_year = b.report_year + 1 AND b.amount > 0)
SELECT *, count(year_ratio) OVER peers AS peer_count, median(year_ratio) OVER peers AS peer_median
FROM ratios WINDOW peers AS (PARTITION BY indicator, unit, report_year)"""

PROFILE_COLUMNS = "company_name, ticker, profile, industry, address1, address2, country, phone, website"

CHANGED_FIELDS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER in_time, '{name}', NULL)"
    for name in PROFILE_COLUMNS.split(", ")
)

PROFILE_HISTORY = f"""
WITH fetches AS (
    FROM staged_profiles JOIN landed_pages USING (page_id)
    QUALIFY page_id = max(page_id) OVER (PARTITION BY symbol, fetched_at)),
compared AS (
    SELECT *, row_number() OVER in_time AS n, count(*) OVER (PARTITION BY symbol) AS fetch_total,
        concat_ws(',', {CHANGED_FIELDS}) AS changes
    FROM fetches WINDOW in_time AS (PARTITION BY symbol ORDER BY fetched_at))
SELECT symbol, (row_number() OVER versions)::INT AS version_no, {PROFILE_COLUMNS},
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    lead(n, 1, fetch_total + 1) OVER versions - n AS fetch_count,
    if(n = 1, NULL, changes) AS changed_fields
FROM compared WHERE n = 1 OR changes != '' WINDOW versions AS (PARTITION BY symbol ORDER BY n)"""
