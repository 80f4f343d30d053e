"""Synthetic edge-case rows for every landing table, including deliberately corrupted records."""

from datetime import date, datetime, timedelta
from math import nan

import pyarrow.parquet as pq

from airside.sources.landing import SCHEMAS
from tests.support.builders import (
    MONTHS,
    MOVEMENTS,
    build_html_table,
    land,
    build_profile_page,
    build_rating_page,
    build_traffic_workbook,
)

EARLY = datetime(2021, 1, 1)
LATE = datetime(2021, 12, 1)


def write_with_edge_cases(sample_dir, output_dir):
    """Write the sample landing tables, each with a second file of edge-case rows."""
    edge_cases = {
        "flight_days": _assign_row_ids(_make_flight_days()),
        "price_rows": _assign_row_ids(_make_price_rows()),
        "case_counts": _assign_row_ids(_make_case_counts()),
        "flight_reports": _FLIGHT_REPORTS,
        "report_words": _REPORT_WORDS,
        "traffic_workbooks": _assign_row_ids(_make_traffic_workbooks()),
        "landed_pages": _assign_row_ids(_make_landed_pages()),
        "landed_files": _assign_row_ids(_make_landed_files()),
        "watchlist": _WATCHLIST,
        "company_fixes": _COMPANY_FIXES,
        "manual_ratings": _assign_row_ids(_MANUAL_RATINGS),
    }
    for name in SCHEMAS:
        land(output_dir, name, pq.read_table(sample_dir / f"{name}.parquet"))
        land(output_dir, name, edge_cases[name])
    return str(output_dir)


def _assign_row_ids(rows):
    """Prepend sparse, increasing IDs that start well above the sample data's ID range."""
    return [(2**33 + 5000 * position, *row) for position, row in enumerate(rows)]


def _make_flight_days():
    for day, count in enumerate([1, 1, 6, 1, 1, 2], start=1):
        yield "Odd AG", "ON_THE_BOUND", f"{day:02}.03.20", count, 5, EARLY
    for day in ("30.01.20", "31.01.20", "02.04.20"):
        yield "Odd AG", "EMPTY_MONTHS", day, 10 + int(day[1]), 7, EARLY
    for day in ("30.12.99", "02.01.00", "29.02.00"):
        yield "Odd AG", "CENTURY", day, 3, 3, EARLY
    yield "Odd AG", "FIRST_YEAR", "01.01.69", 3, 3, EARLY
    yield "Odd AG", "LAST_YEAR", "31.12.68", 3, 3, LATE
    for text in (
        None,
        "",
        "29.02.21",
        "1.1.21",
        " 01.01.21",
        "01.01.21\n",
        "０1.01.21",
        "00.01.21",
    ):
        yield "Odd AG", "NO_DATES", text, 1, 1, EARLY
    for counts in ((0, 1), (None, 1), (1, None), (1, -4)):
        yield "odd ag ", "NO_SURVIVORS", "05.05.20", *counts, EARLY
    yield "Ödd AG", "WITHDRAWN", "01.06.20", 4, 4, EARLY
    yield "Ödd AG", "WITHDRAWN", "09.06.20", 5, 5, EARLY
    yield "Ödd AG", "WITHDRAWN", "09.06.20", None, 5, LATE
    for offset in range(40):
        day = date(2020, 3, 1) + timedelta(offset)
        yield "Flat AG", "CONSTANT", f"{day:%d.%m.%y}", 8, 8, EARLY


def _make_price_rows():
    rows = [
        ("ODD.XA", "Dec 30, 2019", "10", "12", None, "11", "11", "NA"),
        ("ODD.XA", "2019-12-30", "10.0", "12", "11.0000001", "11", "11", ""),
        ("ODD.XA", "Mar 2, 2020", "900", "22", "NA", "5", None, "-"),
        ("ODD.XA", "Mar 02, 2020", "1", "2", "3", "4", "600", "1,0"),
        ("ODD.XA", "Mar 9, 2020", "500.0000004", "500.01", "-0", "4", "-1", " 7 "),
        ("ODD.XA", "Apr 1, 2020", "2000", "", "", "11", "11", 'a "b",\r\nc\\'),
        ("ODD.XA", "May 1, 2020", None, None, None, None, None, None),
        ("ODD.XA", "may 1, 2020", "1", "1", "1", "1", "1", "\r"),
        ("ODD.XA", "Feb 30, 2020", "1", "1", "1", "1", "1", "#é😀"),
        ("ODD.XA", "2020-5-1", "1", "1", "1", "1", "1", "￮"),
        ("ODD.XA", "May 4, 2020", "1e3", "1.", ".5", " 1", "NaN", '""'),
        ("ODD.XA", "May 5, 2020", "1", "1", "1", "1", "1", "Close"),
        ("DEAR.XA", "Jan 2, 2020", "800", "810", None, "805", "805", "1"),
        ("ZERO.XA", "Jan 2, 2019", "0", "0", "0", "0", "0", "1"),
        ("ZERO.XA", "Jan 2, 2020", "1", "1", "1", "1", "1", "1"),
        ("ODD.XA", "Jun 1, 2020", "9 Dividend", None, None, None, None, None),
        (
            "ODD.XA",
            "2020-06-01",
            "1. Dividend",
            "0.5 Dividend",
            "7 Dividend",
            None,
            None,
            None,
        ),
        ("ODD.XA", "Jun 31, 2020", "9 Dividend", None, None, None, None, None),
        ("ODD.XA", "Jun 2, 2020", "9  Dividend", None, None, None, None, "9 Dividend"),
        ("ZERO.XA", "Jun 3, 2019", *["1 Dividend"] * 6),
        ("ZERO.XA", "Jun 3, 2022", *["-1 Dividend"] * 6),
        ("Close", "Jan 2, 2020", "1", "1", "1", "1", "1", "1"),
    ]
    return [(*row, EARLY) for row in rows]


def _make_case_counts():
    for location, totals in (("Enough", 400), ("Too few", 399)):
        yield from [(location, "Europe", "soon", 1.0, 1.0, 1.0, "5", EARLY)] * (
            totals - 4
        )
        yield location, "Europe", "2020-02-28", nan, nan, nan, "1e6", EARLY
        yield location, "Europe", "2020-02-29", 5.0, 5.0, None, "2000000", EARLY
        yield location, "Europe", "29.02.2020", 7.0, -2.0, 50.0, "2000000", LATE
        yield location, "Europe", "2020-02-29", 5.0, 5.0, nan, "2000000", LATE
        yield location, None, "2020.03.06", None, None, None, "２000000", LATE
        yield location, " Európa ", "2020-03-31", 9.0, 2.0, None, "0", EARLY
    yield "World", None, "2020-02-30", 1.0, 1.0, 1.0, "", EARLY
    yield "world", None, None, None, None, None, None, EARLY


_BOUNDING_BOX = '{"page": 1, "x1": 10, "x2": 100, "y1": 10, "y2": 60}'
_FLIGHT_REPORTS = [
    (
        9001,
        "Odd AG",
        "PRINTED",
        EARLY,
        f'[{_BOUNDING_BOX}, {_BOUNDING_BOX}, {{"page": 7}}]',
    ),
    (9002, "Odd AG", "PRINTED", EARLY, f"[{_BOUNDING_BOX}]"),
    (9003, "Odd AG", "PRINTED", LATE, f"[{_BOUNDING_BOX}, "),
    (9004, "Odd AG", "PRINTED", LATE, f"[{_BOUNDING_BOX}] x"),
    (9005, "Odd AG", "PRINTED", LATE, "[]"),
]
_REPORT_WORDS = [
    (9001, 1, 10.0, 10.0, "01.01.20"),
    (9001, 1, 50.0, 13.0, " 4   5 "),
    (9001, 1, 50.0, 13.0, " 4   5 "),
    (9001, 1, 20.0, 20.0, " "),
    (9001, 1, 20.0, 30.0, "02.01.20 7"),
    (9001, 1, 15.0, 30.0, ""),
    (9001, 1, 100.0, 31.0, "8"),
    (9001, 1, 20.0, 33.5, None),
    (9001, 1, 20.0, 36.0, "03.01.20"),
    (9001, 1, 30.0, 36.0, "1234567890"),
    (9001, 1, 20.0, 60.0, "05.01.20 6 6 6"),
    (9001, 1, 20.0, 60.5, "outside"),
    (9001, 2, 20.0, 20.0, "06.01.20 1 1"),
    *((report_id, 1, 20.0, 20.0, "02.01.20 k.A. 3") for report_id in range(9002, 9007)),
]


def _make_traffic_workbooks():
    original = {
        36: ["Odd Gruppe "],
        37: [MOVEMENTS, 35, 0.5, 100.9, "text", 0],
        38: ["Umsteiger", 1],
        39: [" ", 2],
        40: [17, 3],
        42: ["Odd Nord", 99],
        43: [MOVEMENTS, 35, 1],
        44: [MOVEMENTS, 35, 2],
        49: ["Umsteiger", 4],
        59: ["Umsteiger", *[None] * 11, 5, 6],
        60: ["Below the range", 7],
    }
    restated = original | {37: [MOVEMENTS, 35, None, 101.9], 38: ["Umsteiger", 1, -1]}
    yield "Odd AG", EARLY, build_traffic_workbook(original)
    yield "Odd AG", EARLY, build_traffic_workbook(restated)
    yield "Odd AG", LATE, build_traffic_workbook(original, ["Januar", *MONTHS[1:]])
    yield "Odd AG", LATE, build_traffic_workbook(original, MONTHS[:11])
    yield "Odd AG", LATE, build_traffic_workbook(original)[:-30]
    yield "Odd AG", LATE, None
    yield "Blank AG", LATE, build_traffic_workbook({})


def _make_landed_pages():
    symbols = [
        ["Name", "Symbol"],
        *(["x", f"O{n}"] for n in range(1, 9)),
        ["short"],
        ["x", " "],
    ]
    yield "search", "odd", EARLY, build_html_table(
        symbols, "CLASS='wide search-table-data'"
    )
    yield "search", "odd", EARLY, build_html_table(
        [["symbol"], ["O9"]], "class=search-table-data"
    )
    yield "search", "odd", EARLY, "<table class=search-table-data></table>"
    yield "search", "odd", EARLY, None
    yield "profile", "O1", EARLY, build_profile_page("Old name", "ODD.XA", "a.example")
    yield "profile", "O1", EARLY, build_profile_page(
        "Odd AG", "ODD.XA", phone="123", country="Enough"
    )
    yield "profile", "O1", LATE, '<h1 class="lbl quote-name">Incomplete</h1>'
    yield "profile", "O2", EARLY, build_profile_page(
        "Oedd AG", "DEAR.XA", "a.example", phone="."
    )
    yield "profile", "O3", EARLY, build_profile_page(
        "&Ouml;dd&nbsp;AG", "DEAR.XA", "a.example", "."
    )
    yield "profile", "O4", EARLY, build_profile_page(
        "", "ZERO.XA", phone="", country=""
    )
    yield "profile", "O5", EARLY, build_profile_page("Gone AG", "", industry="")
    yield "profile", "O6", EARLY, build_profile_page("Odd A.G.", "NA")
    yield "profile", "O7", EARLY, build_profile_page("...", "")
    yield "profile", "O9", EARLY, build_profile_page("ODD.XA", "UNLISTED")
    yield "rating", "Odd AG", EARLY, build_rating_page("99", "15.5")
    yield "rating", "Odd AG", LATE, build_rating_page("1", parts=("1", "2"))
    yield "rating", "Odd A.G.", EARLY, build_rating_page("15.5")
    yield "rating", "Ödd AG", EARLY, build_rating_page("20")
    prices_html = (
        "<section><div><table><tr><th>Date<th>Open<tr><td>Oct 1, 2021<td rowspan=9>1,000.5<td>,"
        '<tr><td colspan="1x">1, 2<td colspan=3><b>0.5</b> Dividend'
        "<tr><th>a<td><table><td>in</table>"
    )
    yield "history", "ODD.XB", EARLY, "<div><table><tr><td>decoy</table></div>" + prices_html
    yield "history", "ODD.XB", EARLY, "<section><table><tr><td>no div</table></section>"
    yield "history", "ODD.XB", EARLY, "<section><div>" + build_html_table(
        [["Oct 2, 2021", "1e3"]]
    )
    emissions_row = ["CO2 emissions, scope 1", "", "1,000", "", "n/a", "", "2.5"]
    yield "env_single", "Odd AG", EARLY, build_html_table(
        [["heading"], *[emissions_row] * 16]
    )
    yield "env_single", "Odd AG", LATE, build_html_table(
        [["heading"], *[emissions_row] * 17]
    )
    yield "env_single", "Odd AG", LATE, build_html_table(
        [["heading"], *[emissions_row[:6]] * 16]
    )
    yield "env_multi", "Odd AG", LATE, build_html_table([["Environmental aspect"]])


def _make_landed_files():
    case_header = "population,location,continent,date,total_cases,new_cases,stringency_index,date\r\n"
    case_records = '1,"a,b",NA,x,1e3,-2,"3.5",y\r\n\r\nshort'
    prices_csv = (
        'Date,ticker,Open,date\n2020-01-02,"A""\n,B",1.5,x\n\n'
        '2020-02-30,A,1,x\nNA,"NA",,\n,é,1e3,\n'
    )
    ratings_csv = b"x,attribute,A,,B\n,ESG_score,1,2,3\n,ESG_score,NA,2,4\n,level,x\n"
    files = [
        ("covid", "UTF-8", (case_header + case_records).encode("utf-8-sig")),
        ("covid", "ISO-8859-1", (case_header + ' 1 ,Zür\\,"",,,,,').encode("latin-1")),
        (
            "covid",
            "UTF-8",
            (case_header + "1,,,2020-01-01,1,1,1,\n7,Odd,,02.01.2020,,,,").encode(),
        ),
        (
            "covid",
            "UTF-8",
            (case_header + "1,Enough,,2020-01-01,1,1,1,\n" * 400).encode(),
        ),
        ("covid", "utf8", case_header.encode()),
        ("covid", "UTF-8", b"location,date\na,b\n"),
        ("covid", "UTF-8", b"\n\r\n"),
        ("share_price", "UTF-8", prices_csv.encode()),
        ("share_price", "UTF-8", prices_csv.encode()),
        ("share_price", "ISO-8859-1", prices_csv.encode()),
        ("share_price", "UTF-8", None),
        ("share_price", "UTF-8", None),
        ("share_price", "UTF-8", b""),
        ("airport", "UTF-8", b',a.b,`c`,source_file_id\n0,5" pipe,-1,x\n'),
        ("airport_env_ind", "UTF-8", b"2020,Airport\n1.5,Odd AG\n-,NA\n1,2,3\n"),
        ("rating_matrix", "UTF-8", ratings_csv),
        ("rating_matrix", "UTF-8", b"attribute,Twice,Twice\nlevel,Low,High\n"),
        ("rating_matrix", "UTF-8", b"attribute,Only a header\n"),
        ("rating_matrix", "UTF-8", b"A,B\nlevel,Low\n"),
        ("unknown", "UTF-8", b'one\n""\n \n7\n'),
    ]
    return [
        (kind, f"odd_{kind}.csv", charset, EARLY, content)
        for kind, charset, content in files
    ]


_WATCHLIST = [
    ("Odd AG", "ODD.XA", "Enough"),
    ("Ödd AG", "ODD.XA", None),
    ("Flat AG", None, "Velmark"),
    (" Dear AG ", "DEAR.XA", "Too few"),
    ("No exchange AG", "ODD", ""),
]
_COMPANY_FIXES = [
    ("Oedd AG", "Ödd AG", True, "Nowhere"),
    ("Ödd AG", None, False, "Enough"),
    ("Gone AG", None, True, None),
]
_MANUAL_RATINGS = [
    (name, score, None, "High", nan, None, 1.0, EARLY)
    for name, score in [
        ("Ödd AG", 5.0),
        ("Ödd AG", nan),
        ("ODD ag ", 1.0),
        ("Od AG", 1.0),
        ("Oddd AGs", 1.0),
        ("xOdd AG", 1.0),
        ("Odd AB", 1.0),
        ("?", 1.0),
        ("z", 1.0),
    ]
]
