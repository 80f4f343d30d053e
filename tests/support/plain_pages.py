"""Pure-Python reference implementations of the HTML jobs, using the standard library's parser."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support.plain_files import decimal

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    "tfoot": {"td", "th", "tr", "tbody"},
    "li": {"li"},
    "p": {"p"},
    "div": {"p"},
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("root")]

    def handle_starttag(self, tag, attrs):
        while self.path[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.path.pop()
        if tag in ("td", "th") and self.path[-1].tag != "tr":
            self.handle_starttag("tr", [])
        self.path.append(SubElement(self.path[-1], tag, dict(attrs)))

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def _parse_pages(tables, *kinds):
    """Yield (page, element tree) pairs, oldest first, optionally filtered by page kind."""
    for page in sorted(
        tables["landed_pages"], key=lambda p: (p["fetched_at"], p["page_id"])
    ):
        if not kinds or page["page_kind"] in kinds:
            builder = _TreeBuilder()
            builder.feed(page["html"] or "")
            builder.close()
            yield page, builder.path[0]


def _extract_text(element):
    return re.sub(r"\s+", " ", "".join(element.itertext())).strip() or None


def _find_texts(tree, tag, css_class):
    return [
        _extract_text(element)
        for element in tree.iter(tag)
        if element.get("class") == css_class
    ]


def _build_grid(table):
    """Return a table's rows as (is_header, {column index: text}), expanding rowspan and colspan."""
    rows = [
        (child.tag, row)
        for child in table
        for row in ([child] if child.tag == "tr" else child.findall("tr"))
    ]
    occupied, grid = defaultdict(dict), []
    for row_idx, (group, row) in enumerate(rows):
        cells = [cell for cell in row if cell.tag in ("td", "th")]
        for cell in cells:
            col_idx = min(
                set(range(len(occupied[row_idx]) + 1)) - set(occupied[row_idx])
            )
            spans = cell.get("rowspan", "1"), cell.get("colspan", "1")
            rowspan, colspan = (int(re.match(r"\d+", span)[0]) for span in spans)
            for y in range(row_idx, row_idx + rowspan):
                occupied[y] |= dict.fromkeys(
                    range(col_idx, col_idx + colspan), _extract_text(cell)
                )
        grid.append(
            (
                group == "thead" or all(cell.tag == "th" for cell in cells),
                occupied[row_idx],
            )
        )
    return grid


def _get_body_rows(table):
    return [cells for is_header, cells in _build_grid(table) if not is_header]


def _find_table_body(tree, pattern, occurrence):
    """Return the n-th matching table's rows after its heading row, or None if not found."""
    matching = [
        table
        for table in tree.iter("table")
        if any(
            re.search(pattern, t or "")
            for _, cells in _build_grid(table)
            for t in cells.values()
        )
    ]
    return (
        _get_body_rows(matching[occurrence])[1:] if occurrence < len(matching) else None
    )


def _strip_thousands_separators(text):
    return text.replace(",", "") if text and re.fullmatch("[0-9,.]+", text) else text


def _iter_search_tables(tables):
    for page, tree in _parse_pages(tables, "search"):
        matches = [
            t
            for t in tree.iter("table")
            if "search-table-data" in t.get("class", "").split()
        ]
        if matches and (rows := [cells for _, cells in _build_grid(matches[0])]):
            yield page["page_id"], rows[0], rows[1:]


def html_table_cells(tables):
    for page, tree in _parse_pages(tables):
        for table_idx, table in enumerate(tree.iter("table")):
            for row_idx, (is_header, cells) in enumerate(_build_grid(table)):
                for col_idx, text in cells.items():
                    yield page["page_id"], table_idx, row_idx, col_idx, is_header, text


def html_table_select(tables):
    for page_id, header, rows in _iter_search_tables(tables):
        for row_idx, cells in enumerate(rows, start=1):
            for col_idx in range(max([*header, *cells], default=-1) + 1):
                yield page_id, row_idx, col_idx, header.get(
                    col_idx
                ), _strip_thousands_separators(cells.get(col_idx))


def html_table_match(tables):
    for page, tree in _parse_pages(tables, "env_multi", "env_single"):
        for row_idx, cells in enumerate(
            _find_table_body(tree, "[Ee]missions", 0) or []
        ):
            for col_idx, text in cells.items():
                yield page["page_id"], row_idx, col_idx, _strip_thousands_separators(
                    text
                )


def html_record_extract(tables):
    selectors = [
        ("h1", "lbl quote-name"),
        ("p", "lbl quote-code"),
        ("a", "lbl about-value website"),
    ]
    for page, tree in _parse_pages(tables, "profile"):
        if all(matches := [_find_texts(tree, *selector) for selector in selectors]):
            yield page["page_id"], *(texts[0] for texts in matches)


def html_repeated_extract(tables):
    for page, tree in _parse_pages(tables, "rating"):
        scores = _find_texts(tree, "div", "Sz(36) Wt(600)")
        for position, text in enumerate(scores):
            yield page["page_id"], position, text, position == len(scores) - 1


def attach_by_position(tables):
    for page, tree in _parse_pages(tables, "env_multi"):
        if len(rows := _find_table_body(tree, "Airborne", 0) or []) == 8:
            for row_idx, cells in enumerate(rows):
                yield page["page_id"], row_idx, cells[0], (
                    "g/TU" if row_idx % 2 else "kg"
                )


def search_symbols(tables):
    hits = defaultdict(list)
    for page_id, header, rows in _iter_search_tables(tables):
        symbol_idx = min(
            (col_idx for col_idx, text in header.items() if text == "Symbol"),
            default=None,
        )
        for cells in rows:
            hits[cells.get(symbol_idx)].append(page_id)
    return [
        (symbol, len(ids), len(set(ids)), min(ids))
        for symbol, ids in hits.items()
        if symbol
    ]


def profile_extract(tables):
    for page, tree in _parse_pages(tables, "profile"):
        fields = [
            *_find_texts(tree, "h1", "lbl quote-name")[:1],
            *_find_texts(tree, "p", "lbl quote-code")[:1],
            *_find_texts(tree, "p", "lbl profile-body")[:1],
            *_find_texts(tree, "p", "lbl about-value")[:4],
            *_find_texts(tree, "p", "lbl about-value about-phone")[:1],
            *_find_texts(tree, "a", "lbl about-value website")[:1],
        ]
        if len(fields) == 9:
            yield page["page_id"], page["subject"], *fields


def incomplete_pages(tables):
    required_fields = {
        "profile": [
            ("h1", "lbl quote-name", ["company_name"]),
            ("p", "lbl quote-code", ["ticker"]),
            ("p", "lbl profile-body", ["profile"]),
            ("p", "lbl about-value", ["industry", "address1", "address2", "country"]),
            ("p", "lbl about-value about-phone", ["phone"]),
            ("a", "lbl about-value website", ["website"]),
        ],
        "rating": [
            ("div", "Sz(36) Wt(600)", ["esg_score"]),
            ("span", "Bd($line) Sz(12)", ["percentile_text"]),
            ("div", "Sz(s) Wt(500)", ["risk_level"]),
            (
                "div",
                "Box(ib) Top(9)",
                ["environment_score", "social_score", "governance_score"],
            ),
        ],
    }
    for page, tree in _parse_pages(tables, *required_fields):
        missing = [
            name
            for tag, css_class, names in required_fields[page["page_kind"]]
            for name in names[len(_find_texts(tree, tag, css_class)) :]
        ]
        if missing:
            yield page["page_id"], page["page_kind"], page["subject"], ",".join(missing)


def _get_listed_profiles(tables):
    symbols = {row[0] for row in search_symbols(tables)}
    return {
        symbol: fields
        for _, symbol, *fields in profile_extract(tables)
        if symbol in symbols
    }


def directory_dirty(tables):
    for symbol, (name, ticker, *rest) in _get_listed_profiles(tables).items():
        country = rest[4]
        for is_duplicate in {False, country == "Velmark"}:
            yield symbol, name, (
                None if country == "Ostarne" else ticker
            ), *rest, is_duplicate


def _corrected(tables, records):
    fixes = defaultdict(
        dict, {fix["company_name"]: fix for fix in tables["company_fixes"]}
    )
    for name, *unchanged, country, phone, website in records:
        name = fixes[name].get("new_name") or name
        prefix, *rest = phone.split(".") if phone else [None]
        number = "".join(rest) if rest else None
        new_country = fixes[name].get("new_country")
        address_fields = (country, new_country) if new_country else (None, country)
        if not fixes[name].get("is_dropped"):
            yield name, *unchanged, *address_fields, prefix, number, website


def company_directory(tables):
    return set(_corrected(tables, _get_listed_profiles(tables).values()))


def directory_dirty_clean(tables):
    original = company_directory(tables)
    cleaned = Counter(
        _corrected(tables, (row[1:-1] for row in directory_dirty(tables)))
    )
    for record, count in cleaned.items():
        yield *record, "intact" if record in original else "damaged", count
    for record in original.difference(cleaned):
        yield *record, "lost", 0


def esg_ratings(tables):
    ratings = {}
    for page, tree in _parse_pages(tables, "rating"):
        fields = [
            *map(decimal, _find_texts(tree, "div", "Sz(36) Wt(600)")[-1:]),
            *_find_texts(tree, "span", "Bd($line) Sz(12)")[-1:],
            *_find_texts(tree, "div", "Sz(s) Wt(500)")[-1:],
            *map(decimal, _find_texts(tree, "div", "Box(ib) Top(9)")[:3]),
        ]
        if len(fields) == 6:
            ratings[page["subject"]] = (*fields, "page")
    for entry in sorted(tables["manual_ratings"], key=lambda entry: entry["entry_id"]):
        _, name, *fields, _ = (
            value if value == value else None for value in entry.values()
        )
        ratings[name] = (*fields, "manual")
    return [(name, *fields) for name, fields in ratings.items()]


def price_history_extract(tables):
    for page, tree in _parse_pages(tables, "history"):
        for table in tree.findall(".//section/div/table")[:1]:
            for row_idx, cells in enumerate(_get_body_rows(table)):
                texts = (
                    _strip_thousands_separators(cells.get(col_idx))
                    for col_idx in range(7)
                )
                yield page["page_id"], page["subject"], row_idx, *texts


def _parse_indicators(kind, tree):
    """Return a page's indicator rows, or None if a table is missing or has an unexpected shape."""
    table_specs = [
        ("emissions", 0, 7, ["tonne"] * 11 + ["MWh", "m3", "tonne", "%", "tonne"])
    ]
    if kind == "env_multi":
        table_specs = [
            ("Environmental aspect", 0, 6, None),
            ("Waste", 1, 6, None),
            ("Water", 1, 6, None),
        ]
        table_specs += [
            ("Emissions", 0, 5, ["tonne"] * 4),
            ("Airborne", 0, 5, ["kg", "g/TU"] * 4),
        ]
    records = []
    for topic, occurrence, width, units in table_specs:
        rows = _find_table_body(tree, topic, occurrence)
        if (
            rows is None
            or len(rows) != len(units or rows)
            or any(len(r) != width for r in rows)
        ):
            return None
        for row_idx, cells in enumerate(rows):
            indicator, *rest = (cells[col_idx] for col_idx in range(width))
            unit = units[row_idx] if units else rest.pop(0)
            yearly_values = [None, *rest[1::2]] if width == 7 else rest
            amounts = (text and text.replace(",", "") for text in yearly_values)
            records.append((topic, row_idx, indicator, unit, *amounts))
    return records


def environment_indicators(tables):
    latest = {}
    for page, tree in _parse_pages(tables, "env_multi", "env_single"):
        if (rows := _parse_indicators(page["page_kind"], tree)) is not None:
            latest[page["subject"]] = rows
    return [(company, *row) for company, rows in latest.items() for row in rows]
