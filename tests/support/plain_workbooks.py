"""Pure-Python reference implementations of the workbook jobs, using regexes, not an XML parser."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from html import unescape

from tests.support.builders import HEADER_ROWS, MONTHS, MOVEMENTS


def _join_text_runs(xml):
    return unescape("".join(re.findall("<t(?: [^>]*)?>([^<]*)", xml)))


def _read_sheets(tables):
    """Yield each readable workbook with its cells keyed by (row, column), oldest first."""
    workbooks = sorted(
        tables["traffic_workbooks"], key=lambda w: (w["published_at"], w["workbook_id"])
    )
    for workbook in workbooks:
        try:
            archive = zipfile.ZipFile(io.BytesIO(workbook["file_bytes"]))
        except zipfile.BadZipFile:
            continue
        parts = {
            name.split("/")[-1]: archive.read(name).decode()
            for name in archive.namelist()
        }
        rel_id = re.search('r:id="(.*?)"', parts["workbook.xml"])[1]
        target = re.search(
            f'Id="{rel_id}".*?Target="(.*?)"', parts["workbook.xml.rels"]
        )[1]
        shared_strings = list(
            map(
                _join_text_runs,
                re.findall("<si>(.*?)</si>", parts["sharedStrings.xml"]),
            )
        )
        cells = {}
        pattern = r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>'
        for letter, row, attrs, xml in re.findall(
            pattern, parts[target.split("/")[-1]]
        ):
            raw_value = re.sub("<.*?>", "", xml)
            if "inline" in attrs:
                value = _join_text_runs(xml)
            else:
                value = shared_strings[int(raw_value)] if attrs else float(raw_value)
            cells[int(row), ord(letter) - ord("A")] = value
        yield workbook, cells


def _iter_valid_workbooks(tables):
    for workbook, cells in _read_sheets(tables):
        headers = {
            cells.get((row, column))
            for row in HEADER_ROWS.values()
            for column in range(1, 13)
        }
        if headers <= set(MONTHS):
            yield workbook, cells


def _iter_category_rows(cells):
    def get_label(row):
        value = cells.get((row, 0))
        return value.strip(" ") or None if isinstance(value, str) else None

    for year, header_row in HEADER_ROWS.items():
        for block_start in range(header_row + 1, header_row + 25, 6):
            for row in range(block_start + 1, block_start + 6):
                yield year, header_row, row, get_label(block_start), get_label(row)


def _iter_amounts(workbook, cells):
    for year, header_row, row, airport, category in _iter_category_rows(cells):
        for column in range(1, 13):
            if isinstance(amount := cells.get((row, column)), float):
                month = date(year, MONTHS.index(cells[header_row, column]) + 1, 1)
                yield workbook["company_name"], airport, category, month, amount


def xlsx_range_scan(tables):
    for workbook, cells in _read_sheets(tables):
        for year, header_row in HEADER_ROWS.items():
            for (row, column), value in cells.items():
                if header_row <= row < header_row + 25 and column < 13:
                    typed_values = (
                        (value, None) if isinstance(value, str) else (None, value)
                    )
                    yield workbook[
                        "workbook_id"
                    ], year, row - header_row, column, *typed_values


def block_header_to_column(tables):
    for workbook, cells in _read_sheets(tables):
        for year, header_row, row, airport, category in _iter_category_rows(cells):
            yield workbook["workbook_id"], year, row - header_row, airport, category


def month_name_to_date(tables):
    for workbook, cells in _iter_valid_workbooks(tables):
        for year, header_row in HEADER_ROWS.items():
            for column in range(1, 13):
                name = cells[header_row, column]
                yield workbook["workbook_id"], column, name, date(
                    year, MONTHS.index(name) + 1, 1
                )


def monthly_traffic(tables):
    latest = {
        workbook["company_name"]: (workbook, cells)
        for workbook, cells in _iter_valid_workbooks(tables)
    }
    return {
        row
        for workbook, cells in latest.values()
        for row in _iter_amounts(workbook, cells)
    }


def literal_table(tables):
    translations = {
        "Fluggäste gesamt": "passengers",
        "Direktreisende": "local_passengers",
        "Umsteiger": "transfer_passengers",
        MOVEMENTS: "flights",
        "Fracht & Post (t)": "cargo",
    }
    for company, airport, category, month, amount in monthly_traffic(tables):
        yield category, company, airport, month, amount, translations.get(category)


def traffic_edition_merge(tables):
    versions = defaultdict(dict)
    for workbook, cells in _iter_valid_workbooks(tables):
        for *key, amount in sorted(
            _iter_amounts(workbook, cells), key=lambda row: -row[-1]
        ):
            if None not in key:
                versions[tuple(key)][workbook["workbook_id"]] = amount
    for key, by_workbook in versions.items():
        amounts = list(by_workbook.values())
        yield *key, amounts[-1], list(by_workbook)[-1], amounts[0], len(amounts), len(
            set(amounts)
        ) > 1
