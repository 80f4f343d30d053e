"""DuckDB reference queries that produce the expected output of the price jobs for tests.

SQL cannot parse web pages, so the rows of quote pages come from the view ``staged_history``.
"""

OHLC_COLUMNS = "open_price, high_price, low_price, close_price"
PRICE_COLUMNS = f"{OHLC_COLUMNS}, adj_close"
QUOTE_COLUMNS = f"price_date, {PRICE_COLUMNS}, volume"
DECIMAL_PATTERN = r"'-?\d+(\.\d+)?'"


def format_columns(columns: str, template: str, separator: str = ", ") -> str:
    """Render a template for each comma-separated column, replacing ``#`` with the column name."""
    return separator.join(template.replace("#", name) for name in columns.split(", "))


PRICE_DATE = r"""CASE
    WHEN regexp_full_match(price_date, '[A-Z][a-z]{2} \d\d?, \d{4}')
        THEN try_strptime(price_date, '%b %d, %Y')::DATE
    WHEN regexp_full_match(price_date, '\d{4}-\d\d-\d\d')
        THEN try_strptime(price_date, '%Y-%m-%d')::DATE END"""

SCRAPED_CELLS = f"""
SELECT row_id, ticker, unnest(range(7)) AS cell_idx, unnest([{format_columns(QUOTE_COLUMNS, "'#'")}]) AS column_name,
    unnest([{QUOTE_COLUMNS}]) AS cell_text
FROM price_rows"""

QUOTE_TEXTS = f"""
SELECT row_id, ticker, {format_columns(QUOTE_COLUMNS, "nullif(nullif(#, ''), 'NA') AS #")}
FROM price_rows WHERE NOT regexp_matches(concat_ws('|', {QUOTE_COLUMNS}), 'Close|Dividend')"""

TYPED_QUOTES = f"""
SELECT row_id, ticker, {PRICE_DATE} AS price_date, {format_columns(PRICE_COLUMNS, "try_cast(# AS DOUBLE) AS #")},
    volume
FROM ({QUOTE_TEXTS})
WHERE {PRICE_DATE} IS NOT NULL
    AND {format_columns(PRICE_COLUMNS, f"regexp_full_match(coalesce(#, '0'), {DECIMAL_PATTERN})", " AND ")}"""

ROW_FILLED_QUOTES = f"""
SELECT * REPLACE ({format_columns(OHLC_COLUMNS, f"coalesce(#, list_avg([{OHLC_COLUMNS}])) AS #")})
FROM ({TYPED_QUOTES})"""

SHARE_PRICE_CLEAN = f"""
WITH masked AS (
    SELECT * REPLACE ({format_columns(OHLC_COLUMNS, "if(round(#, 6) > 500, NULL, #) AS #")})
    FROM (
        FROM ({ROW_FILLED_QUOTES})
        QUALIFY row_id = min(row_id) OVER (
            PARTITION BY ticker, price_date, volume, {format_columns(PRICE_COLUMNS, "round(#, 6)")}))),
filled AS (
    SELECT row_id, ticker, price_date,
        {format_columns(PRICE_COLUMNS, "coalesce(#, avg(#) OVER (PARTITION BY ticker)) AS #")}
    FROM masked)
SELECT *, list_avg([{PRICE_COLUMNS}]) AS average FROM filled"""

PRICE_REPAIR_LOG = f"""
SELECT row_id, c.ticker, column_name, cell_text AS raw_text,
    [{format_columns(PRICE_COLUMNS, "c.#")}][cell_idx] AS new_value,
    CASE WHEN cell_text NOT IN ('', 'NA')
            THEN if(cell_idx < 5 AND round(try_cast(cell_text AS DOUBLE), 6) > 500, 'outlier', NULL)
        WHEN round([{format_columns(OHLC_COLUMNS, "f.#")}][cell_idx], 6) <= 500 THEN 'row_mean'
        ELSE 'column_mean' END AS repair
FROM ({SHARE_PRICE_CLEAN}) c
JOIN ({ROW_FILLED_QUOTES}) f USING (row_id)
JOIN ({SCRAPED_CELLS}) USING (row_id)
WHERE cell_idx BETWEEN 1 AND 5 AND repair IS NOT NULL"""

PRICE_LIMIT_CHECK = f"""
WITH days AS (
    SELECT ticker, round(arg_max(close_price, row_id), 6) > 500 AS is_above,
        row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS day_no
    FROM ({TYPED_QUOTES}) WHERE close_price IS NOT NULL GROUP BY ticker, price_date),
runs AS (
    SELECT *, day_no - max(if(is_above, 0, day_no)) OVER (PARTITION BY ticker ORDER BY day_no)
        AS run
    FROM days)
SELECT ticker, count(*) AS close_count, count(*) FILTER (is_above) AS above_count,
    max(run) AS longest_run, longest_run >= 5 AS is_dear
FROM runs GROUP BY ticker HAVING above_count > 0"""

SHARE_PRICE_SUMMARY = f"""
SELECT ticker, last_day(price_date) AS month_end, avg(close_price) AS share_price,
    count(close_price) AS price_count
FROM ({SHARE_PRICE_CLEAN}) GROUP BY ALL"""

SHARE_PRICE_SUMMARY_STATS = f"""
SELECT ticker, avg(close_price) AS mean_share_price, max(close_price) AS max_share_price,
    min(close_price) AS min_share_price
FROM ({SHARE_PRICE_CLEAN}) GROUP BY ALL"""

DAILY_CLOSES = f"""
SELECT ticker, price_date, arg_max(close_price, row_id) AS close_price
FROM ({SHARE_PRICE_CLEAN}) WHERE close_price IS NOT NULL GROUP BY ticker, price_date"""

SHARE_PRICE_CHANGE = f"""
WITH closes AS ({DAILY_CLOSES}),
bases AS (
    SELECT ticker, avg(close_price) AS base_price FROM closes
    WHERE year(price_date) = 2019 GROUP BY ALL),
later AS (
    SELECT ticker,
        first(close_price ORDER BY round(close_price, 6), price_date) AS trough_price,
        first(price_date ORDER BY round(close_price, 6), price_date) AS trough_date,
        arg_max(close_price, price_date) AS last_price
    FROM closes WHERE year(price_date) > 2019 GROUP BY ALL)
SELECT *, trough_price / nullif(base_price, 0) - 1 AS trough_change,
    last_price / nullif(base_price, 0) - 1 AS last_change,
    (SELECT min(price_date) FROM closes c
        WHERE c.ticker = bases.ticker AND price_date > trough_date
            AND round(close_price, 6) >= round(base_price, 6)) AS recovery_date
FROM bases JOIN later USING (ticker)"""

QUOTE_PAGES_CLEAN = f"""
WITH price_rows AS (
    SELECT *, row_number() OVER (ORDER BY page_id, row_idx) AS row_id FROM staged_history)
SELECT page_id, row_idx, cleaned.* EXCLUDE (row_id)
FROM ({SHARE_PRICE_CLEAN}) cleaned JOIN price_rows USING (row_id)"""

DIVIDEND_RETURNS = f"""
WITH notices AS (
    SELECT row_id, try_cast(split_part(arg_min(cell_text, cell_idx), ' ', 1) AS DOUBLE) AS amount
    FROM ({SCRAPED_CELLS})
    WHERE cell_idx BETWEEN 1 AND 5 AND regexp_full_match(cell_text, {DECIMAL_PATTERN} || ' Dividend')
    GROUP BY ALL),
payments AS (
    SELECT ticker, {PRICE_DATE} AS day, arg_max(amount, row_id) AS amount
    FROM notices JOIN price_rows USING (row_id) WHERE day IS NOT NULL GROUP BY ALL),
paid AS (
    SELECT ticker, year(day)::INT AS report_year, count(*) AS n, sum(amount) AS amount
    FROM payments GROUP BY ALL),
closed AS (
    SELECT ticker, year(price_date)::INT AS report_year, arg_max(close_price, price_date) AS close
    FROM ({DAILY_CLOSES}) GROUP BY ALL),
years AS (
    SELECT ticker, report_year, coalesce(n, 0) AS payment_count,
        coalesce(amount, 0) AS dividend_total, close AS last_close
    FROM paid FULL JOIN closed USING (ticker, report_year))
SELECT y.*, dividend_total / nullif(last_close, 0) AS dividend_yield,
    (last_close + dividend_total) / nullif(c.close, 0) AS return_factor
FROM years y LEFT JOIN closed c ON c.ticker = y.ticker AND c.report_year = y.report_year - 1"""

NUMBERED_ROWS = """
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY row_id) - 1 AS row_pos FROM price_rows"""

HEAD_ROWS = f"""
SELECT ticker, row_pos::INT AS row_pos, row_id, {QUOTE_COLUMNS} FROM ({NUMBERED_ROWS}) WHERE row_pos < 5"""

SLICE_ROWS = f"""
SELECT ticker, row_pos, row_id, {OHLC_COLUMNS} FROM ({NUMBERED_ROWS})
WHERE row_pos >= 157 AND row_pos < 294"""

ROWS_WITH_NULLS = f"""
SELECT row_id, ticker, row_pos, count(*)::INT AS null_count,
    string_agg(column_name, ',' ORDER BY cell_idx) AS null_columns
FROM ({SCRAPED_CELLS}) JOIN ({NUMBERED_ROWS}) USING (row_id, ticker)
WHERE coalesce(cell_text, '') IN ('', 'NA') GROUP BY ALL"""

ROWS_CONTAINING = f"""
SELECT row_id, ticker, count(*)::INT AS match_count, arg_min(column_name, cell_idx) AS first_column,
    arg_min(cell_text, cell_idx) AS first_text
FROM ({SCRAPED_CELLS}) WHERE regexp_matches(cell_text, 'Close|Dividend') GROUP BY ALL"""

DROP_ROWS_BY_ID = f"""
SELECT row_id, ticker, row_number() OVER (PARTITION BY ticker ORDER BY row_id) - 1 AS row_pos,
    {QUOTE_COLUMNS}
FROM price_rows
ANTI JOIN ({ROWS_WITH_NULLS}) USING (row_id)
ANTI JOIN ({ROWS_CONTAINING}) USING (row_id)"""

PRICE_WITHDRAWALS = f"""
SELECT ticker, count(*) AS delivered_rows,
    {format_columns("notice, incomplete, repeated", "count(*) FILTER (#) AS #_rows")},
    count(*) FILTER (NOT (notice OR incomplete OR repeated)) AS remaining_rows
FROM (
    SELECT ticker, row_id IN (SELECT row_id FROM ({ROWS_CONTAINING})) AS notice,
        row_id IN (SELECT row_id FROM ({ROWS_WITH_NULLS})) AS incomplete,
        row_id > min(row_id) OVER (PARTITION BY ticker, {QUOTE_COLUMNS}) AS repeated
    FROM price_rows)
GROUP BY ticker"""

VALUE_COUNTS = """
SELECT volume, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, volume) AS freq_rank
FROM price_rows WHERE volume IS NOT NULL GROUP BY volume"""

EXACT_CELL_COUNTS = f"""
SELECT column_name, cell_text, count(*) AS true_count,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS non_null_count
FROM ({SCRAPED_CELLS}) WHERE cell_text IS NOT NULL GROUP BY column_name, cell_text"""

BOX_STATS = f"""
WITH prices AS (
    SELECT ticker, column_name, try_cast(cell_text AS DOUBLE) AS price FROM ({SCRAPED_CELLS})
    WHERE cell_idx BETWEEN 1 AND 5 AND regexp_full_match(cell_text, {DECIMAL_PATTERN})),
boxes AS (
    SELECT ticker, column_name, count(*) AS value_count, quantile_cont(price, 0.25) AS q1,
        quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
    FROM prices GROUP BY ALL),
fenced AS (
    SELECT *, price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6 AS inside
    FROM prices JOIN boxes USING (ticker, column_name))
SELECT ticker, column_name, value_count, q1, median, q3,
    min(price) FILTER (inside) AS whisker_low, max(price) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL"""

CSV_SINK = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_no, row_id,
    {format_columns(f"ticker, {QUOTE_COLUMNS}", "nullif(#, '') AS #")}
FROM price_rows"""
