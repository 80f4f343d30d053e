"""DuckDB reference queries that the tests use to verify the traffic checks.

SQL cannot open workbooks, so the queries read their amounts from the ``staged_traffic`` view.
"""

PIVOT_SERIES = """
WITH pairs AS (
    SELECT company_name, airport, month_start, category,
        if(count(*) = 1, min(amount), NULL) AS amount
    FROM staged_traffic
    WHERE airport IS NOT NULL AND category IN ('Fluggäste gesamt', 'Direktreisende', 'Umsteiger',
        'Flugbewegungen (an + ab)', 'Fracht & Post (t)')
    GROUP BY company_name, airport, month_start, category)
SELECT company_name, airport, month_start,
    min(amount) FILTER (category = 'Fluggäste gesamt') AS passengers,
    min(amount) FILTER (category = 'Direktreisende') AS local_passengers,
    min(amount) FILTER (category = 'Umsteiger') AS transfer_passengers,
    min(amount) FILTER (category = 'Flugbewegungen (an + ab)') AS flights,
    min(amount) FILTER (category = 'Fracht & Post (t)') AS cargo,
    (count(*) - count(amount))::INT AS conflict_count
FROM pairs GROUP BY ALL"""

TRAFFIC_GROUP_CHECK = """
FROM (
    SELECT company_name, category, month_start, sum(amount) AS group_amount
    FROM staged_traffic WHERE airport LIKE '%Gruppe%' GROUP BY ALL)
JOIN (
    SELECT company_name, category, month_start, sum(amount) AS member_amount,
        count(*) AS member_count
    FROM staged_traffic WHERE airport NOT LIKE '%Gruppe%' GROUP BY ALL)
    USING (company_name, category, month_start)
WHERE abs(group_amount - member_amount) > 0.001"""

TRAFFIC_DIRTY = """
WITH doubled AS (
    SELECT *, false AS is_copy FROM staged_traffic
    UNION ALL SELECT *, true FROM staged_traffic WHERE month_start = '2020-04-01'),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_name
        ORDER BY is_copy, month_start, airport NULLS FIRST, category NULLS FIRST, amount) - 1
        AS row_pos
    FROM doubled)
SELECT company_name, row_pos, airport, category, month_start,
    CASE WHEN row_pos % 24 != 0 THEN amount * if(row_pos % 40 = 0, 5, 1) END AS amount, is_copy
FROM numbered"""

TRAFFIC_DIRTY_CLEAN = f"""
SELECT company_name, airport, category, month_start, min(amount) AS amount,
    CASE WHEN bool_and(is_dirty) THEN 'damaged' WHEN bool_or(is_dirty) THEN 'intact' ELSE 'lost' END
        AS status,
    count(*) FILTER (is_dirty) AS dirty_rows
FROM (
    SELECT *, false AS is_dirty FROM staged_traffic
    UNION ALL BY NAME SELECT *, true AS is_dirty FROM ({TRAFFIC_DIRTY}) WHERE amount IS NOT NULL)
GROUP BY company_name, airport, category, month_start, round(amount, 6)"""
