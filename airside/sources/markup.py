"""Extract elements and tables from an HTML page, tolerating malformed markup as browsers do.

Spark's XML functions reject ordinary HTML, so this step runs in Python, once per page.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

_TOKEN_PATTERN = re.compile(
    r"""
      (?P<text>(?:[^<]+|<(?![a-z!?/]))++)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>
    | <[^>]*>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Tag categories from the HTML standard, which determine where an unclosed element ends.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote center dd details div dl dt fieldset figcaption figure
    footer form header hr li main menu nav ol p pre section summary table ul""".split()
)
_CELL_TAGS = {"td", "th"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_SCOPE_TAGS = _CELL_TAGS | {"table", "caption"}
_INLINE_SCOPE_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_ITEM_SCOPE_TAGS = _INLINE_SCOPE_TAGS - {"address", "div", "p"}
_TABLE_PARENT_TAGS = {
    **dict.fromkeys(_CELL_TAGS, _ROW_GROUP_TAGS | {"tr", "table"}),
    "tr": _ROW_GROUP_TAGS | {"table"},
    **dict.fromkeys(_ROW_GROUP_TAGS | {"caption", "colgroup"}, {"table"}),
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "a": {"a"},
    "table": {"table"},
}
_FOREIGN_TAGS = {"svg", "math"}

# Elements whose content is not parsed as markup. RCDATA is kept as text, and the rest is dropped.
_RCDATA_TAGS = {"textarea", "title"}
_RAW_TEXT_PATTERNS = {
    tag: re.compile(rf"(.*?)(?:</{tag}(?=[\s/>])[^>]*>?|\Z)", _TOKEN_PATTERN.flags)
    for tag in _RCDATA_TAGS | {"iframe", "noembed", "noframes", "script", "style"}
}

# Span limits defined by the HTML standard.
_MAX_COLSPAN = 1000
_MAX_ROWSPAN = 65534


@dataclass(slots=True)
class _Element:
    """An HTML element whose text is ``texts[start:end]``. ``parts`` holds its rows or cells."""

    tag: str
    attributes: str
    parent: "_Element | None"
    start: int
    end: int | None = None
    parts: list["_Element"] = field(default_factory=list)

    def attribute(self, attribute_name: str) -> str:
        for name, *value in _ATTRIBUTE_PATTERN.findall(self.attributes):
            if name.lower() == attribute_name:
                return unescape("".join(value))
        return ""

    def span(self, name: str) -> int:
        digits = self.attributes and re.match(
            r"\s*0*([0-9]{1,9})", self.attribute(name)
        )
        return int(digits[1]) if digits else 1


class _ParsedPage:
    """The elements and text nodes of a page, both in document order."""

    def __init__(self, html: str | None):
        self.elements: list[_Element] = []
        self.texts: list[str] = []
        self._open = [_Element("", "", None, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        template_depth = 0
        for text, slash, tag, attributes in self._tokens(html or ""):
            if tag == "template":
                template_depth = max(0, template_depth + (-1 if slash else 1))
            elif template_depth:
                continue
            elif text:
                self.texts.append(unescape(text))
            elif slash:
                self._end_tag(tag)
            elif tag:
                self._start_tag(tag, attributes)

    def text(self, element: _Element) -> str:
        return " ".join("".join(self.texts[element.start : element.end]).split())

    def _tokens(self, html: str) -> Iterator[tuple[str | None, ...]]:
        """Yield (text, slash, tag, attributes) tokens, adding end tags to self-closing elements."""
        position = 0
        while token := _TOKEN_PATTERN.match(html, position):
            text, slash, tag, attributes = token.groups()
            position, tag = token.end(), tag and tag.lower()
            yield text, slash, tag, attributes
            if slash or not tag:
                continue
            if attributes.endswith("/") and (
                tag in _FOREIGN_TAGS or self._is_in_foreign_markup()
            ):
                yield None, "/", tag, ""
            elif tag in _RAW_TEXT_PATTERNS:
                content = _RAW_TEXT_PATTERNS[tag].match(html, position)
                position = content.end()
                if tag in _RCDATA_TAGS:
                    yield content[1], None, None, None
                yield None, "/", tag, ""

    def _is_in_foreign_markup(self) -> bool:
        return self._innermost(_FOREIGN_TAGS) > self._innermost(
            _INLINE_SCOPE_TAGS | {"foreignobject"}
        )

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PARENT_TAGS:
            if not self._close(_TABLE_PARENT_TAGS[tag], (), keep_match=True):
                return
            if tag in _CELL_TAGS and self._open[-1].tag != "tr":
                self._start_tag("tr", "")
        if tag in _IMPLIED_END_TAGS:
            self._close(_IMPLIED_END_TAGS[tag], _ITEM_SCOPE_TAGS)
        if tag in _BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
            self._close(_HEADING_TAGS, ())

        parent = self._open[-1]
        element = _Element(tag, attributes, parent, len(self.texts))
        self.elements.append(element)
        if tag in _CELL_TAGS or tag == "tr":
            (parent.parent if parent.tag in _ROW_GROUP_TAGS else parent).parts.append(
                element
            )
        if tag in _VOID_TAGS:
            element.end = element.start
        else:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end_tag(self, tag: str) -> None:
        if tag in _TABLE_PARENT_TAGS or tag == "table":
            self._close((tag,), ("table",))
        elif tag in _BLOCK_TAGS:
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,), _SCOPE_TAGS)
        elif tag not in ("body", "html"):
            self._close((tag,), _INLINE_SCOPE_TAGS)

    def _close(
        self, tags: Collection[str], scopes: Collection[str], keep_match=False
    ) -> bool:
        """Close the innermost open element in ``tags``, without crossing a ``scopes`` boundary."""
        depth = len(self._open) - 1
        if self._open[depth].tag not in tags:
            depth = self._innermost(tags)
            if not depth or depth < self._innermost(scopes):
                return False
        while len(self._open) > depth + keep_match:
            element = self._open.pop()
            element.end = len(self.texts)
            self._depths[element.tag].pop()
        return True

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags`` without scanning the stack."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )


def find_texts(
    html: str | None, selectors: Sequence[tuple[str, str]]
) -> list[list[str]]:
    """Return the texts of the elements matching each (tag, exact class attribute) selector."""
    page = _ParsedPage(html)
    tags = {tag for tag, _ in selectors}
    matches = {selector: [] for selector in selectors}
    for element in page.elements:
        if (
            element.tag in tags
            and (key := (element.tag, element.attribute("class"))) in matches
        ):
            matches[key].append(page.text(element))
    return [matches[selector] for selector in selectors]


def find_tables(html: str | None) -> list[tuple]:
    """Return the class names, ancestor tag path and rows of every table."""
    page = _ParsedPage(html)
    return [
        (
            table.attribute("class").split(),
            _get_element_path(table),
            _expand_cell_spans(page, table),
        )
        for table in page.elements
        if table.tag == "table"
    ]


def _get_element_path(element: _Element) -> str:
    tags = []
    while element := element.parent:
        tags.append(element.tag)
    return "/".join(reversed(tags))


def _expand_cell_spans(
    page: _ParsedPage, table: _Element
) -> list[tuple[bool, list[str | None]]]:
    """Copy each cell's text to every position it spans. Positions without a cell are None."""
    grid: list[dict[int, str]] = [{} for _ in table.parts]
    rows = []
    for row_idx, (row, row_values) in enumerate(zip(table.parts, grid)):
        start_col = 0
        for cell in row.parts:
            while start_col in row_values:
                start_col += 1
            end_col = start_col + min(cell.span("colspan") or 1, _MAX_COLSPAN)
            text = page.text(cell)
            for spanned_row in grid[
                row_idx : row_idx + (cell.span("rowspan") or _MAX_ROWSPAN)
            ]:
                for col_idx in range(start_col, end_col):
                    spanned_row.setdefault(col_idx, text)
            start_col = end_col
        is_header = row.parent.tag == "thead" or all(
            cell.tag == "th" for cell in row.parts
        )
        rows.append(
            (
                is_header,
                [row_values.get(i) for i in range(max(row_values, default=-1) + 1)],
            )
        )
    return rows
