"""DuckDB reference queries that produce the expected output of the flight jobs for tests.

The queries cannot read workbooks directly, so some take amounts from the ``staged_traffic`` view.
"""


def parse_short_date(column: str) -> str:
    """Return a SQL expression that strictly parses ``column`` as a ``dd.MM.yy`` date."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d\.\d\d\.\d\d')
        THEN try_strptime({column}, '%d.%m.%y')::DATE END"""


def _with_sigma_bound(query: str, series_keys: str, measure: str) -> str:
    return f"""
    SELECT *, CASE WHEN min({measure}) OVER s < max({measure}) OVER s
        THEN avg({measure}) OVER s + 2 * stddev_samp({measure}) OVER s END AS {measure}_bound,
        coalesce({measure} >= {measure}_bound - 1e-9, false) AS {measure}_high
    FROM ({query}) WHERE {measure} > 0 WINDOW s AS (PARTITION BY {series_keys})"""


def _filter_outliers(query: str, series_keys: str) -> str:
    for measure in ("departures", "arrivals"):
        query = f"FROM ({_with_sigma_bound(query, series_keys, measure)}) WHERE NOT {measure}_high"
    return query


def _fill_gaps(query: str, series_keys: str) -> str:
    return f"""
    WITH known AS (SELECT *, true AS is_known FROM ({query})),
    calendar AS (
        SELECT {series_keys}, unnest(generate_series(min(flight_date), max(flight_date),
            INTERVAL 1 DAY))::DATE AS flight_date
        FROM known GROUP BY {series_keys}),
    means AS (
        SELECT {series_keys}, last_day(flight_date) AS month_end,
            round_even(avg(departures), 0)::BIGINT AS mean_departures,
            round_even(avg(arrivals), 0)::BIGINT AS mean_arrivals
        FROM known GROUP BY ALL)
    SELECT {series_keys}, flight_date,
        if(is_known, departures, mean_departures) AS departures,
        if(is_known, arrivals, mean_arrivals) AS arrivals,
        is_known IS NULL AS imputed
    FROM (SELECT *, last_day(flight_date) AS month_end FROM calendar)
    LEFT JOIN known USING ({series_keys}, flight_date)
    LEFT JOIN means USING ({series_keys}, month_end)"""


def _repair_days(query: str, series_keys: str = "company_name, airport") -> str:
    filled = _fill_gaps(_filter_outliers(query, series_keys), series_keys)
    return f"SELECT * EXCLUDE (imputed), departures + arrivals AS flights, imputed FROM ({filled})"


def _latest_per_day(
    query: str, series_keys: str = "company_name, airport", order: str = "row_id"
) -> str:
    return f"""
    FROM ({query})
    QUALIFY row_number() OVER (PARTITION BY {series_keys}, flight_date ORDER BY ({order}) DESC) = 1"""


DATED_FLIGHTS = f"""
FROM (SELECT * REPLACE ({parse_short_date("flight_date")} AS flight_date) FROM flight_days)
WHERE flight_date IS NOT NULL"""

REPORTED_DAYS = _latest_per_day(DATED_FLIGHTS)
PLAUSIBLE_DAYS = _filter_outliers(REPORTED_DAYS, "company_name, airport")
FILLED_DAYS = _fill_gaps(REPORTED_DAYS, "company_name, airport")
DAILY_FLIGHTS_REPAIR = _repair_days(REPORTED_DAYS)

SIGMA_FILTER_REJECTS = f"""
WITH latest AS ({REPORTED_DAYS}),
first_cut AS ({_with_sigma_bound("FROM latest", "company_name, airport", "departures")}),
second_cut AS (
    {_with_sigma_bound("FROM first_cut WHERE NOT departures_high", "company_name, airport", "arrivals")})
SELECT f.row_id, f.company_name, f.airport, f.departures, f.arrivals,
    CASE WHEN {parse_short_date("f.flight_date")} IS NULL THEN 'bad_date'
        WHEN l.row_id IS NULL THEN 'superseded'
        WHEN f.departures IS NULL THEN 'departures_null'
        WHEN f.departures <= 0 THEN 'departures_not_positive'
        WHEN d.departures_high THEN 'departures_high'
        WHEN f.arrivals IS NULL THEN 'arrivals_null'
        WHEN f.arrivals <= 0 THEN 'arrivals_not_positive'
        WHEN a.arrivals_high THEN 'arrivals_high' END AS reason,
    CASE WHEN d.departures_high THEN d.departures_bound
        WHEN a.arrivals_high THEN a.arrivals_bound END AS upper_bound
FROM flight_days f
LEFT JOIN latest l ON l.row_id = f.row_id
LEFT JOIN first_cut d ON d.row_id = f.row_id
LEFT JOIN second_cut a ON a.row_id = f.row_id
WHERE reason IS NOT NULL"""

FLIGHT_GAPS = f"""
SELECT company_name, airport, flight_date + 1 AS gap_start,
    lead(flight_date) OVER (PARTITION BY company_name, airport ORDER BY flight_date) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days
FROM ({REPORTED_DAYS}) QUALIFY gap_days > 0"""

MISSING_DATES = f"""
SELECT company_name, airport, gap_start + unnest(range(gap_days))::INT AS missing_date,
    gap_start, gap_days
FROM ({FLIGHT_GAPS})"""

SIGMA_CLIP_CONVERGED = f"""
WITH RECURSIVE cuts AS (
    SELECT company_name, airport, 0 AS rounds, count(*) AS start_count, list(departures) AS kept
    FROM ({REPORTED_DAYS}) WHERE departures > 0 GROUP BY company_name, airport
    UNION ALL
    SELECT company_name, airport, rounds + 1, start_count, list_filter(kept, lambda v: v < cutoff)
    FROM (SELECT *, list_avg(kept) + 2 * list_stddev_samp(kept) - 1e-9 AS cutoff FROM cuts)
    WHERE list_min(kept) < list_max(kept) AND list_max(kept) >= cutoff)
SELECT company_name, airport, rounds, len(kept) AS kept_count,
    start_count - len(kept) AS removed_count, list_avg(kept) AS kept_mean,
    list_max(kept) AS kept_max
FROM cuts QUALIFY rounds = max(rounds) OVER (PARTITION BY company_name, airport)"""

DAILY_FLIGHTS_REFRESH = f"""
SELECT company_name, airport, flight_date,
    CASE WHEN o.imputed IS NULL THEN 'inserted' WHEN n.imputed IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    o.flights AS old_flights, n.flights AS new_flights
FROM ({_repair_days(_latest_per_day(DATED_FLIGHTS + " AND received_at < '2021-11-01'"))}) o
FULL JOIN ({DAILY_FLIGHTS_REPAIR}) n USING (company_name, airport, flight_date)
WHERE o.departures IS DISTINCT FROM n.departures OR o.arrivals IS DISTINCT FROM n.arrivals
    OR o.imputed IS DISTINCT FROM n.imputed"""

REGION_TABLE_EXTRACT = rf"""
WITH boxes AS (
    SELECT report_id, unnest(from_json(if(json_valid(template_json), template_json, NULL),
        '[{{"page": "DOUBLE", "x1": "DOUBLE", "x2": "DOUBLE", "y1": "DOUBLE", "y2": "DOUBLE"}}]'),
        recursive := true)
    FROM flight_reports),
inside AS (
    SELECT DISTINCT w.* FROM report_words w JOIN boxes b
    ON b.report_id = w.report_id AND page = page_no AND x BETWEEN x1 AND x2 AND y BETWEEN y1 AND y2
    WHERE word IS NOT NULL),
steps AS (
    SELECT *, y - lag(y) OVER (PARTITION BY report_id, page_no ORDER BY y) AS rise FROM inside),
numbered AS (
    SELECT *, sum(if(rise > 3, 1, 0)) OVER (PARTITION BY report_id, page_no ORDER BY y) AS line_no
    FROM steps),
lines AS (
    SELECT report_id, page_no, line_no::INT AS line_no,
        regexp_split_to_array(trim(string_agg(word, ' ' ORDER BY x, y, word), ' '), ' +') AS tokens
    FROM numbered GROUP BY ALL)
SELECT report_id, page_no, line_no, {parse_short_date("tokens[1]")} AS flight_date,
    if(regexp_full_match(tokens[2], '\d{{1,9}}'), tokens[2], NULL)::BIGINT AS arrivals,
    if(regexp_full_match(tokens[3], '\d{{1,9}}'), tokens[3], NULL)::BIGINT AS departures
FROM lines WHERE flight_date IS NOT NULL"""

DAILY_FLIGHTS = _repair_days(
    _latest_per_day(
        f"FROM ({REGION_TABLE_EXTRACT}) JOIN flight_reports USING (report_id)",
        order="published_at, report_id, page_no, line_no",
    )
)

FLIGHTS_DIRTY = f"""
WITH remaining AS (
    FROM ({REGION_TABLE_EXTRACT})
    QUALIFY row_number() OVER (PARTITION BY report_id, page_no ORDER BY line_no) % 10 != 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY page_no, line_no) - 1 AS row_pos
    FROM remaining)
SELECT report_id, row_pos, flight_date,
    CASE WHEN row_pos % 65 != 0 THEN departures * if(row_pos % 60 = 0, 10, 1) END AS departures,
    arrivals * if(row_pos % 55 = 0, -5, 1) AS arrivals
FROM numbered"""

REPAIR_ACCURACY = f"""
WITH compared AS (
    SELECT report_id, abs(r.flights - o.departures - o.arrivals) AS miss
    FROM ({_latest_per_day(REGION_TABLE_EXTRACT, "report_id", "page_no, line_no")}) o
    LEFT JOIN ({_repair_days(_latest_per_day(FLIGHTS_DIRTY, "report_id", "row_pos"), "report_id")}) r
        USING (report_id, flight_date)
    WHERE o.departures + o.arrivals IS NOT NULL)
SELECT report_id, count(*) AS original_days, count(miss) AS compared_days,
    count(*) - count(miss) AS lost_days, count(*) FILTER (miss = 0) AS exact_days,
    avg(miss) AS mean_abs_error, max(miss) AS max_abs_error
FROM compared GROUP BY ALL"""

GLOBAL_STATS = """
SELECT measure, count(amount) AS value_count, avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value, min(amount) AS min_value, max(amount) AS max_value
FROM (VALUES ('departures'), ('arrivals')) measures(measure)
LEFT JOIN (UNPIVOT flight_days ON departures, arrivals INTO NAME measure VALUE amount)
    USING (measure)
GROUP BY measure"""

ROW_ORDINAL = """
SELECT row_id, company_name, airport,
    row_number() OVER (ORDER BY row_id) - 1 AS global_pos,
    row_number() OVER (PARTITION BY company_name ORDER BY row_id) - 1 AS company_pos,
    row_number() OVER (PARTITION BY company_name, airport ORDER BY row_id) - 1 AS file_pos
FROM flight_days"""

SORT_BY_KEYS = f"""
SELECT row_number() OVER (ORDER BY company_name, airport, flight_date NULLS LAST, row_id) - 1
    AS sort_pos, company_name, airport, flight_date, row_id, departures, arrivals
FROM (SELECT * REPLACE ({parse_short_date("flight_date")} AS flight_date) FROM flight_days)"""

FLIGHTS_BY_FEED = f"""
FROM (
    SELECT company_name, last_day(flight_date) AS month_end, sum(flights)::BIGINT AS daily_flights
    FROM ({DAILY_FLIGHTS_REPAIR}) GROUP BY ALL HAVING daily_flights > 0)
FULL JOIN (
    SELECT company_name, last_day(month_start) AS month_end,
        trunc(sum(amount))::BIGINT AS monthly_flights
    FROM staged_traffic WHERE category = 'Flugbewegungen (an + ab)' AND airport LIKE '%Gruppe%'
    GROUP BY ALL HAVING monthly_flights > 0) USING (company_name, month_end)
WHERE month_end >= '2019-01-01'"""

FLIGHT_TOTALS = f"""
SELECT company_name, month_end, coalesce(daily_flights, monthly_flights) AS flights,
    if(daily_flights IS NULL, 'monthly', 'daily') AS feed
FROM ({FLIGHTS_BY_FEED})"""

FLIGHT_TOTALS_YEARLY = f"""
SELECT company_name,
    (sum(flights) FILTER (year(month_end) = 2019))::BIGINT AS flights_2019,
    (sum(flights) FILTER (year(month_end) = 2020))::BIGINT AS flights_2020,
    (sum(flights) FILTER (year(month_end) = 2021))::BIGINT AS flights_2021
FROM ({FLIGHT_TOTALS}) GROUP BY ALL"""

REPORT_FLIGHT_TOTALS = f"""
WITH printed AS (
    SELECT company_name, last_day(flight_date) AS month_end, sum(flights)::BIGINT AS total,
        'daily' AS feed, coalesce(sum(flights) FILTER (imputed), 0)::BIGINT AS imputed_flights
    FROM ({DAILY_FLIGHTS}) WHERE year(flight_date) >= 2019 GROUP BY ALL HAVING total > 0)
SELECT * RENAME (total AS flights),
    (sum(total) OVER (PARTITION BY company_name, year(month_end)))::BIGINT AS year_flights
FROM (
    FROM printed
    UNION ALL SELECT company_name, month_end, monthly_flights, 'monthly', 0
    FROM ({FLIGHTS_BY_FEED}) ANTI JOIN printed USING (company_name, month_end)
    WHERE monthly_flights > 0)"""

FLIGHT_SOURCE_RECONCILE = f"""
WITH months AS ({FLIGHTS_BY_FEED})
SELECT *, daily_flights - monthly_flights AS difference,
    CASE WHEN difference = 0 THEN 'equal' WHEN difference != 0 THEN 'different'
        WHEN daily_flights IS NULL THEN 'monthly_only' ELSE 'daily_only' END AS status
FROM months
WHERE company_name IN (SELECT company_name FROM months WHERE daily_flights > 0)
    AND company_name IN (SELECT company_name FROM months WHERE monthly_flights > 0)"""

FLIGHT_RECOVERY_INDEX = f"""
WITH months AS ({FLIGHT_TOTALS})
SELECT m.company_name, m.month_end, m.flights, b.flights AS base_flights,
    m.flights / b.flights AS recovery, m.flights - p.flights AS month_change
FROM months m
LEFT JOIN months b ON b.company_name = m.company_name
    AND b.month_end = last_day(make_date(2019, month(m.month_end), 1))
LEFT JOIN months p ON p.company_name = m.company_name
    AND p.month_end = last_day(m.month_end - INTERVAL 1 MONTH)
WHERE m.month_end >= '2020-01-01'"""

HELD_OUT_BASELINES = f"""
SELECT company_name, airport, flight_date, departures + arrivals AS actual_flights,
    avg(departures + arrivals) FILTER (day(flight_date) NOT IN (5, 15, 25))
        OVER (PARTITION BY company_name, airport, last_day(flight_date)) AS baseline_flights
FROM ({PLAUSIBLE_DAYS})
QUALIFY day(flight_date) IN (5, 15, 25) AND baseline_flights IS NOT NULL"""

FORECAST_BASELINES = f"""
WITH kept AS (SELECT *, departures + arrivals AS actual_flights FROM ({PLAUSIBLE_DAYS}))
SELECT company_name, airport, flight_date, actual_flights, baseline_flights
FROM kept JOIN (
    SELECT company_name, airport, avg(actual_flights) AS baseline_flights FROM kept
    WHERE flight_date BETWEEN '2021-01-01' AND '2021-07-31' GROUP BY ALL HAVING count(*) >= 60)
    USING (company_name, airport)
WHERE flight_date BETWEEN '2021-08-01' AND '2021-08-31'"""
