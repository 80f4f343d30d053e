"""DuckDB reference queries that produce the expected results for the COVID job tests."""

CONTENT_COLUMNS = "location_name, continent, case_date, total_cases, new_cases, stringency_index, population"

CASE_DATE = r"""CASE
    WHEN regexp_full_match(case_date, '\d{4}-\d\d-\d\d') THEN try_strptime(case_date, '%Y-%m-%d')
    WHEN regexp_full_match(case_date, '\d{4}\.\d\d\.\d\d') THEN try_strptime(case_date, '%Y.%m.%d')
    WHEN regexp_full_match(case_date, '\d\d\.\d\d\.\d{4}') THEN try_strptime(case_date, '%d.%m.%Y')
    END::DATE"""

POPULATION_DIGITS = "if(regexp_full_match(population, '[0-9]+'), population, NULL)"

CASE_FEED = """
SELECT * REPLACE (
    nullif(total_cases, 'NaN') AS total_cases,
    nullif(new_cases, 'NaN') AS new_cases,
    nullif(stringency_index, 'NaN') AS stringency_index)
FROM case_counts"""

DATED_CASES = f"""
FROM (SELECT * REPLACE ({CASE_DATE} AS case_date) FROM ({CASE_FEED})) WHERE case_date IS NOT NULL"""

COUNTRY_ROWS = f"""
FROM ({CASE_FEED})
WHERE location_name NOT IN ('World', 'Africa', 'Asia', 'Europe', 'North America', 'South America',
    'Oceania', 'European Union', 'International', 'High income', 'Low income',
    'Lower middle income', 'Upper middle income')"""

COVERAGE_BY_GROUP = f"""
SELECT location_name, count(total_cases) AS value_count, max(value_count) OVER () AS max_count,
    value_count < 400 AS is_sparse
FROM ({COUNTRY_ROWS}) GROUP BY location_name"""

DUPLICATE_ROWS = f"""
SELECT row_id, min(row_id) OVER copies AS first_row_id, row_number() OVER copies - 1 AS copy_no,
    location_name, case_date
FROM ({CASE_FEED}) WINDOW copies AS (PARTITION BY {CONTENT_COLUMNS} ORDER BY row_id) QUALIFY copy_no > 0"""

COVID_CLEAN = f"""
WITH latest AS (
    SELECT *, {POPULATION_DIGITS}::DOUBLE AS people
    FROM ({DATED_CASES})
    SEMI JOIN (FROM ({COVERAGE_BY_GROUP}) WHERE NOT is_sparse) USING (location_name)
    ANTI JOIN ({DUPLICATE_ROWS}) USING (row_id)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY location_name, case_date))
SELECT location_name AS country, continent, case_date,
    last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases,
    coalesce(new_cases, 0) AS new_cases,
    last_value(stringency_index IGNORE NULLS) OVER so_far AS stringency_index,
    last_value(people IGNORE NULLS) OVER so_far AS population,
    last_value(people IGNORE NULLS) OVER so_far / 1000000 AS population_mio
FROM latest WINDOW so_far AS (PARTITION BY location_name ORDER BY case_date)"""

COVID_SUMMARY = f"""
SELECT case_date, min(new_cases) FILTER (country = 'Velmark') AS cases_velmark,
    min(new_cases) FILTER (country = 'Ostarne') AS cases_ostarne
FROM ({COVID_CLEAN}) WHERE country IN ('Velmark', 'Ostarne') GROUP BY ALL"""

COVID_SUMMARY_YEARLY = f"""
SELECT country, sum(new_cases) FILTER (year(case_date) = 2020) AS cases_2020,
    sum(new_cases) FILTER (year(case_date) = 2021) AS cases_2021
FROM ({COVID_CLEAN}) GROUP BY ALL"""

CASES_PER_MILLION = f"""
SELECT country, case_date, new_cases / nullif(population_mio, 0) AS daily_per_million,
    (count(*) OVER seven_days)::INT AS week_days,
    sum(new_cases) OVER seven_days / nullif(population_mio, 0) AS week_per_million
FROM ({COVID_CLEAN})
WINDOW seven_days AS (PARTITION BY country ORDER BY case_date RANGE INTERVAL 6 DAY PRECEDING)"""

NULLS_BY_GROUP = f"""
WITH cells AS (
    UNPIVOT (
        SELECT location_name,
            COLUMNS('continent|total_cases|new_cases|stringency_index|population') IS NULL
        FROM ({CASE_FEED}))
    ON COLUMNS(* EXCLUDE (location_name)) INTO NAME column_name VALUE is_null)
SELECT column_name, location_name, count(*) FILTER (is_null) AS null_count, count(*) AS row_count,
    count(*) OVER (PARTITION BY column_name) AS affected_locations
FROM cells GROUP BY column_name, location_name HAVING null_count > 0"""

FORWARD_FILL = f"""
SELECT row_id, location_name,
    last_value(f.total_cases IGNORE NULLS) OVER so_far AS total_cases,
    last_value(f.stringency_index IGNORE NULLS) OVER so_far AS stringency_index,
    coalesce(
        last_value(if(f.total_cases IS NULL, NULL, location_name) IGNORE NULLS) OVER so_far
            != location_name
        OR last_value(if(f.stringency_index IS NULL, NULL, location_name) IGNORE NULLS) OVER so_far
            != location_name,
        false) AS crossed
FROM ({CASE_FEED}) f WINDOW so_far AS (ORDER BY row_id)"""

CASE_REVISION_UPSERT = f"""
WITH feed AS ({DATED_CASES}),
first_load AS (
    FROM feed WHERE received_at < '2021-07-01'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY location_name, case_date)),
merged AS (FROM feed QUALIFY row_id = max(row_id) OVER (PARTITION BY location_name, case_date))
SELECT location_name, case_date, m.row_id, m.total_cases, m.new_cases, m.stringency_index,
    CASE WHEN f.row_id IS NULL THEN 'inserted'
        WHEN m.total_cases IS DISTINCT FROM f.total_cases
            OR m.new_cases IS DISTINCT FROM f.new_cases
            OR m.stringency_index IS DISTINCT FROM f.stringency_index THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM merged m LEFT JOIN first_load f USING (location_name, case_date)"""
