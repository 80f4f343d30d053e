"""Read the top-left cell range of the first sheet of an XLSX file.

Spark cannot open zip archives, so this step runs in Python, once per workbook. The sheet and
the shared strings are streamed, so memory usage does not grow with their size.
"""

import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Row = tuple[list[str | None], list[float | None]]

# Exceptions raised by corrupt archives, missing parts and malformed XML.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_first_sheet(
    content: bytes | None, height: int, width: int
) -> list[Row] | None:
    """Return the first rows' text and numeric values, or None if the workbook is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            sheet_path, strings_path = _locate_first_sheet(archive)
            grid = _build_grid(
                _iter_elements(archive, sheet_path, "row"), height, width
            )
            return _resolve_shared_strings(
                grid,
                _iter_elements(archive, strings_path, "si") if strings_path else [],
            )
    except _CORRUPT_WORKBOOK_ERRORS:
        return None


def _locate_first_sheet(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Resolve the paths of the first sheet and shared strings from the package relationships."""

    def parse(path: str) -> Element:
        return ElementTree.fromstring(archive.read(path))

    def read_relationships(part_path: str) -> dict[str, str]:
        """Map both the ID and the type of each of a part's relationships to its target path."""
        folder, name = posixpath.split(part_path)
        return {
            key: posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))[
                1:
            ]
            for rel in parse(posixpath.join(folder, "_rels", f"{name}.rels"))
            for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
        }

    workbook_path = read_relationships("")["officeDocument"]
    relationships = read_relationships(workbook_path)
    first_sheet = parse(workbook_path).findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    return relationships[rel_id], relationships.get("sharedStrings")


def _iter_elements(
    archive: zipfile.ZipFile, path: str, local_name: str
) -> Iterator[Element]:
    """Stream a part's elements named ``local_name``, freeing each when the next is requested."""
    with archive.open(path) as part:
        events = ElementTree.iterparse(part, ("start", "end"))
        parents = [next(events)[1]]
        target_tag, in_target = _get_namespace(parents[0]) + local_name, False
        for event, element in events:
            if element.tag == target_tag:
                in_target = event == "start"
                if not in_target:
                    yield element
                    parents[-1].remove(element)
            elif in_target:
                continue
            elif event == "start":
                parents.append(element)
            elif len(parents) > 1:
                parents[-2].remove(parents.pop())


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _resolve_shared_strings(grid: list[Row], items: Iterable[Element]) -> list[Row]:
    """Replace the shared string indices in the grid with their string values."""
    used_indices = {
        text for texts, _ in grid for text in texts if isinstance(text, int)
    }
    shared_strings = {
        i: _join_text_runs(item) or None
        for i, item in enumerate(items)
        if i in used_indices
    }
    return [
        (
            [shared_strings[text] if isinstance(text, int) else text for text in texts],
            numbers,
        )
        for texts, numbers in grid
    ]


def _build_grid(rows: Iterable[Element], height: int, width: int) -> list[Row]:
    """Build a grid of cell values, leaving shared strings as unresolved indices."""
    grid = [([None] * width, [None] * width) for _ in range(height)]
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        if not 1 <= row_no <= height:
            continue
        cell_tag, value_tag, inline_tag = (
            _get_namespace(row) + name for name in ("c", "v", "is")
        )
        texts, numbers = grid[row_no - 1]
        column_no = 0
        for cell in row.findall(cell_tag):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if not 1 <= column_no <= width:
                continue
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if (
                cell_type == "n"
                and raw_value
                and math.isfinite(number := float(raw_value))
            ):
                numbers[column_no - 1] = number
            elif cell_type == "s" and raw_value:
                texts[column_no - 1] = int(raw_value)
            elif cell_type == "inlineStr":
                texts[column_no - 1] = (
                    "".join(map(_join_text_runs, cell.findall(inline_tag))) or None
                )
            elif cell_type == "str":
                texts[column_no - 1] = raw_value or None
    return grid


def _join_text_runs(item: Element) -> str:
    """Concatenate rich text runs, excluding phonetic hints."""
    runs = (child for child in item if not child.tag.endswith("}rPh"))
    texts = (
        node.text for run in runs for node in run.iter() if node.tag.endswith("}t")
    )
    return "".join(filter(None, texts))


def _parse_column_number(address: str) -> int:
    """Return the one-based column number of a cell address such as ``AB12``, or 0 if empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
