"""Test parsing of the different XLSX cell representations, using synthetic workbooks."""

import tracemalloc

import pytest

from airside.sources.sheet_xml import read_first_sheet
from tests.support.builders import workbook_from_xml

SHARED_STRINGS_XML = (
    "<si><r><t>Jän</t></r><r><rPr><b/></rPr><t>ner </t></r><rPh><t>hint</t></rPh></si>"
)


@pytest.mark.parametrize(
    ("cell", "text", "number"),
    [
        ('<c t="s"><v>0</v></c>', "Jänner ", None),
        ('<c t="inlineStr"><is><t>a &amp; b</t></is></c>', "a & b", None),
        ('<c t="str"><f>A2</f><v>12</v></c>', "12", None),
        ("<c><f>1+1</f><v>2E0</v></c>", None, 2.0),
        ("<c><f>1+1</f></c>", None, None),
        ('<c t="b"><v>1</v></c>', None, None),
        ('<c t="e"><v>#REF!</v></c>', None, None),
    ],
)
def test_parses_cell_types(cell, text, number):
    workbook = workbook_from_xml(f"<row>{cell}</row>", SHARED_STRINGS_XML)
    assert read_first_sheet(workbook, height=1, width=1) == [([text], [number])]


def test_sparse_sheet_preserves_cell_positions():
    workbook = workbook_from_xml(
        '<row r="2"><c r="B2"><v>1</v></c><c><v>2</v></c><c r="AA2"><v>3</v></c></row>'
        "<row><c><v>4</v></c></row><row><c><v>5</v></c></row>"
    )
    numbers = [row for _, row in read_first_sheet(workbook, height=3, width=3)]
    assert numbers == [[None, None, None], [None, 1, 2], [4, None, None]]


def test_corrupt_workbooks_return_none_without_raising():
    valid = workbook_from_xml("<row><c><v>1</v></c></row>")
    dangling_ref = workbook_from_xml('<row><c t="s"><v>3</v></c></row>')
    for content in (
        None,
        b"",
        b"<html>",
        valid[:-9],
        workbook_from_xml("<row>"),
        dangling_ref,
    ):
        assert read_first_sheet(content, 1, 1) is None
    for offset in range(len(valid)):
        corrupted = valid[:offset] + bytes([valid[offset] ^ 0xFF]) + valid[offset + 1 :]
        assert read_first_sheet(corrupted, 1, 1) in (None, [([None], [1.0])])


def test_large_sheet_is_read_with_bounded_memory():
    rows_xml = '<row><c t="s"><v>49999</v></c></row>' * 50_000
    workbook = workbook_from_xml(
        rows_xml, "".join(f"<si><t>{n}</t></si>" for n in range(50_000))
    )
    tracemalloc.start()
    grid = read_first_sheet(workbook, height=1, width=1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert grid == [(["49999"], [None])] and peak_bytes < 2_000_000
