"""Strict date parsing and calendar period helpers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column

# Month names in calendar order, as they appear in stock quote pages and Austrian workbooks.
ENGLISH_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
AUSTRIAN_MONTHS = "Jänner Februar März April Mai Juni Juli August September Oktober November Dezember".split()

# Two-digit years at or above the pivot map to the 1900s.
CENTURY_PIVOT = "69"

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMM": f"(?:{'|'.join(ENGLISH_MONTHS)})",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(text: ColumnOrName, *formats: str, strict: bool = False) -> Column:
    """Parse a valid date that exactly matches one of the formats, trying them in order.

    A format consists of ``yyyy`` or ``yy``, ``MMM`` or ``MM``, ``dd`` or ``d``, and separators.
    Unparseable text returns null or, with ``strict``, fails the job.
    """
    text = column(text)
    date = F.coalesce(*(_parse_date_format(text, fmt) for fmt in formats))
    if not strict:
        return date
    error = F.raise_error(F.concat(F.lit("Not a date: "), text))
    return F.coalesce(date, F.when(text.isNotNull(), error))


def month_number(
    name: ColumnOrName, month_names: Sequence[str] = AUSTRIAN_MONTHS
) -> Column:
    """Return the 1-based number of a month name, or 0 if the name is unknown."""
    return F.find_in_set(column(name), F.lit(",".join(month_names)))


def month_name_to_date(
    name: ColumnOrName, year: ColumnOrName, month_names: Sequence[str] = AUSTRIAN_MONTHS
) -> Column:
    """Return the first day of a named month, and fail the job on an unknown name."""
    month = month_number(name, month_names)
    error = F.raise_error(F.concat_ws(" ", F.lit("Not a month name:"), column(name)))
    return F.when(month > 0, F.make_date(column(year), month, F.lit(1))).otherwise(
        error
    )


def month_key(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(column(date), "yyyy-MM")


def year_end(date: ColumnOrName) -> Column:
    """Return 31 December of a date's year."""
    return F.make_date(F.year(column(date)), F.lit(12), F.lit(31))


def _parse_date_format(text: Column, fmt: str) -> Column:
    """Validate the text against the format, then put its fields in ISO order and cast to date.

    This is twice as fast as ``to_date``, which also ignores case and maps every two-digit year to
    the 2000s.
    """
    fields = re.findall("[A-Za-z]+", fmt)
    if not set(fields) <= _FIELD_PATTERNS.keys() or sorted(f[0] for f in fields) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(f"Unsupported date layout: {fmt}")
    regex = re.sub("[A-Za-z]+", lambda match: _FIELD_PATTERNS[match[0]], re.escape(fmt))
    year, month, day = (_extract_field(text, fmt, symbol) for symbol in "yMd")
    if "yy" in fields:
        year = F.concat(F.when(year >= CENTURY_PIVOT, "19").otherwise("20"), year)
    if "MMM" in fields:
        month = month_number(month, ENGLISH_MONTHS)
    return F.when(
        text.rlike(rf"\A{regex}\z"), F.concat_ws("-", year, month, day)
    ).try_cast("date")


def _extract_field(text: Column, fmt: str, symbol: str) -> Column:
    """Extract one date field. Fields after a variable-width day are indexed from the end."""
    start = fmt.index(symbol)
    width = fmt.count(symbol)
    day_start = fmt.index("d")
    if "dd" in fmt or start < day_start:
        return text.substr(start + 1, width)
    if start > day_start:
        return text.substr(start - len(fmt), width)
    return F.substring(text, start + 1, F.length(text) - (len(fmt) - 1))
