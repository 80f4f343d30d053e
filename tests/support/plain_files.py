"""Pure-Python reference implementations of the CSV jobs, using the standard library's reader."""

import csv
import io
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime

from airside.plans.cases.cleaning import AGGREGATE_LOCATIONS


def decimal(text):
    return float(text) if text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def _read_csv_rows(file):
    charset = "latin-1" if file["file_charset"] == "ISO-8859-1" else "utf-8-sig"
    text = (file["file_bytes"] or b"").decode(charset)
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def _files(tables, *kinds):
    """Yield (file, header, valid rows, malformed row count), optionally filtered by file kind."""
    for file in tables["landed_files"]:
        if not kinds or file["file_kind"] in kinds:
            header, *rows = _read_csv_rows(file) or [[]]
            valid_rows = [
                [None if value in ("", "NA") else value for value in row]
                for row in rows
                if len(row) == len(header)
            ]
            yield file, header, valid_rows, len(rows) - len(valid_rows)


def _select_fields(header, row, names):
    return [row[header.index(name)] if name in header else None for name in names]


def _parse_price_records(header, rows):
    names = ["ticker", "Date", "Open", "High", "Low", "Close", "Adj _Close"]
    for ticker, day, *prices in (_select_fields(header, row, names) for row in rows):
        try:
            parsed = day and date.fromisoformat(day)
        except ValueError:
            continue
        if str(parsed) == str(day) and all(
            p is None or decimal(p) is not None for p in prices
        ):
            yield ticker, parsed, *map(decimal, prices)


def csv_scan(tables):
    for file, header, rows, _ in _files(tables, "share_price"):
        for record in _parse_price_records(header, rows):
            yield file["file_id"], *record


def stream_csv_ingest(tables):
    deliveries_by_name = defaultdict(list)
    for file, *parsed in _files(tables, "share_price"):
        deliveries_by_name[file["file_name"]].append(
            ((file["file_charset"], file["file_bytes"]), parsed)
        )
    for name, deliveries in deliveries_by_name.items():
        distinct = dict(deliveries).values()
        accepted = [
            row
            for header, rows, _ in distinct
            for row in _parse_price_records(header, rows)
        ]
        rejected_count = sum(
            len(rows) + malformed for _, rows, malformed in distinct
        ) - len(accepted)
        dates = [record[1] for record in accepted if record[1]]
        date_range = min(dates, default=None), max(dates, default=None)
        yield name, len(deliveries), len(distinct), len(
            accepted
        ), rejected_count, *date_range


def covid_source_select(tables):
    names = "location continent date total_cases new_cases stringency_index population".split()
    for file, header, rows, _ in _files(tables, "covid"):
        if set(names) <= set(header):
            for values in (_select_fields(header, row, names) for row in rows):
                yield file["file_id"], *values[:3], *map(decimal, values[3:6]), values[
                    6
                ]


def _parse_case_date(text):
    for date_format in ("%Y-%m-%d", "%Y.%m.%d", "%d.%m.%Y"):
        with suppress(TypeError, ValueError):
            if (day := datetime.strptime(text, date_format).date()).strftime(
                date_format
            ) == text:
                return day
    return None


def covid_files_clean(tables):
    files = sorted(
        tables["landed_files"], key=lambda file: (file["landed_at"], file["file_id"])
    )
    rows_by_country = defaultdict(list)
    for file_id, country, *values in covid_source_select({"landed_files": files}):
        if country and country not in AGGREGATE_LOCATIONS:
            rows_by_country[country].append((file_id, tuple(values)))
    for country, rows in rows_by_country.items():
        count = sum(values[2] is not None for _, values in rows)
        seen, by_date, filled = set(), {}, [None] * 3
        for file_id, values in rows:
            if values not in seen and (day := _parse_case_date(values[1])):
                by_date[day] = file_id, *values
            seen.add(values)
        for day, (file_id, continent, _, total, new, stringency, population) in sorted(
            by_date.items()
        ):
            population = (
                float(population) if re.fullmatch("[0-9]+", population or "") else None
            )
            current = (total, stringency, population)
            filled = [
                prev if value is None else value for prev, value in zip(filled, current)
            ]
            metrics = (
                filled[0],
                new or 0.0,
                filled[1],
                filled[2],
                filled[2] and filled[2] / 1e6,
            )
            yield country, continent, day, *metrics, file_id, count, count < 400


def csv_type_infer(tables):
    for file, header, rows, _ in _files(tables):
        for col_idx, name in enumerate(header):
            values = [row[col_idx] for row in rows if row[col_idx] is not None]
            if not values:
                dtype = "empty"
            elif any(decimal(value) is None for value in values):
                dtype = "text"
            else:
                dtype = "decimal" if "." in "".join(values) else "integer"
            yield file["file_id"], col_idx, name or None, len(values), len(rows) - len(
                values
            ), dtype


def select_existing(tables):
    columns = "location date new_cases new_tests stringency_index new_deaths".split()
    for file, header, rows, _ in _files(tables, "covid"):
        present = ",".join(name for name in columns if name in header)
        missing = ",".join(name for name in columns if name not in header)
        non_null_count = sum(
            value is not None
            for row in rows
            for value in _select_fields(header, row, columns)
        )
        yield file["file_id"], present or None, missing or None, len(
            rows
        ), non_null_count


def melt_indicator_years(tables):
    for file, header, rows, _ in _files(tables, "airport_env_ind"):
        for row in rows:
            for year in range(2017, 2021):
                *labels, amount = _select_fields(
                    header, row, ["Airport", "indicator", "unit", str(year)]
                )
                yield file["file_id"], *labels, year, decimal(amount)


def transpose_records(tables):
    for file, header, rows, _ in _files(tables, "rating_matrix"):
        key_idx = header.index("attribute") if "attribute" in header else len(header)
        for col_idx, company in enumerate(header):
            if col_idx > key_idx and company and header.index(company) == col_idx:
                lookup = {row[key_idx]: row[col_idx] for row in rows}.get
                subscores = (
                    lookup(f"{p}_Risk_Score")
                    for p in ("Environment", "Social", "Governance")
                )
                labels = lookup("percentile"), lookup("level")
                score = decimal(lookup("ESG_score"))
                yield file["file_id"], company, score, *labels, *map(decimal, subscores)


def manifest_load(tables):
    for kind in ("covid", "share_price", "airport", "airport_env_ind"):
        files = [(header, rows) for _, header, rows, _ in _files(tables, kind)]
        for name in {name for header, _ in files for name in header if name}:
            cells = [
                _select_fields(header, row, [name])[0]
                for header, rows in files
                for row in rows
            ]
            values = [cell for cell in cells if cell is not None]
            max_length = max(map(len, values), default=None)
            yield f"delivered_{kind}", name, len(cells), len(values), len(
                set(values)
            ), max_length


def heading_history(tables):
    occurrences_by_column = defaultdict(list)
    for file, header, *_ in _files(
        tables, "covid", "share_price", "airport", "airport_env_ind"
    ):
        for name in set(header) - {""}:
            table = f"delivered_{file['file_kind']}"
            occurrences_by_column[table, name].append(
                (file["landed_at"], header.index(name))
            )
    for key, occurrences in occurrences_by_column.items():
        times, positions = zip(*occurrences)
        yield *key, len(occurrences), min(times), max(times), min(positions), max(
            positions
        )


def delivered_columns(tables):
    for file in tables["landed_files"]:
        if file["file_kind"] == "airport":
            header, *rows = _read_csv_rows(file) or [[]]
            for record_no, row in enumerate(rows):
                if len(row) == len(header):
                    values = [None if value in ("", "NA") else value for value in row]
                    cells = _select_fields(
                        header, values, ["company_name", "ticker", "country"]
                    )
                    yield file["file_id"], record_no, *cells
