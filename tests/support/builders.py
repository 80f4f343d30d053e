"""Build synthetic landing tables, workbooks and HTML pages for tests."""

import io
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from airside.sources.landing import SCHEMAS

MONTHS = "Jänner Februar März April Mai Juni Juli August September Oktober November Dezember".split()
HEADER_ROWS = {2021: 6, 2020: 35, 2019: 64, 2018: 93}
MOVEMENTS = "Flugbewegungen (an + ab)"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_landed_table(name, rows):
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def land(landing_dir, name, table):
    """Append a Parquet part file to a landing table and return the landing directory."""
    table_dir = Path(landing_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = table if isinstance(table, pa.Table) else build_landed_table(name, table)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(landing_dir)


def workbook_from_xml(sheet_data, shared_strings=""):
    """Build a two-sheet XLSX workbook with the data in the first sheet, whose name sorts last."""

    def build_relationships(*targets):
        relationships = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{path}"/>'
            for n, (rel_type, path) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="b" sheetId="2" r:id="r1"/><sheet name="a" sheetId="1" r:id="r0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/z.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData/></worksheet>',
        "xl/worksheets/z.xml": f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{sheet_data}</sheetData>'
        "</worksheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def build_traffic_workbook(rows, months=MONTHS):
    """Build a workbook from a mapping of row number to cell values, with all four month headers."""

    def build_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    rows = dict.fromkeys(HEADER_ROWS.values(), [None, *months]) | rows
    return workbook_from_xml(
        "".join(
            f'<row r="{row_no}">'
            + "".join(
                build_cell(f"{col}{row_no}", v)
                for col, v in zip("ABCDEFGHIJKLMN", values)
            )
            + "</row>"
            for row_no, values in sorted(rows.items())
        )
    )


def build_html_table(rows, attributes=""):
    body = "".join("<tr>" + "".join(f"<td>{cell}" for cell in row) for row in rows)
    return f"<table {attributes}>{body}</table>"


def build_profile_page(
    name, ticker, website="", phone="+1.2.3", country="Velmark", industry="Airports"
):
    about = "".join(
        f'<p class="lbl about-value">{v}' for v in (industry, "Road", "Town", country)
    )
    return (
        f'<h1 class="lbl quote-name">{name}</h1><div><p class="lbl quote-code">{ticker}'
        f'<p class="lbl profile-body">Runs "an" airport, \\ well.{about}'
        f'<p class="lbl about-value about-phone">{phone}</div>'
        f'<a class="lbl about-value website">{website}</a>'
    )


def build_rating_page(*scores, parts=("1.5", "n/a", "")):
    return (
        "".join(f'<div class="Sz(36) Wt(600)">{score}</div>' for score in scores)
        + '<span class="Bd($line) Sz(12)">9th</span><div class="Sz(s) Wt(500)">Low</div>'
        + "".join(
            f'<div class="Box(ib) Top(9)"><div>{subscore}</div></div>'
            for subscore in parts
        )
    )
