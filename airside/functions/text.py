"""Split, strip and normalise text."""

import re
from collections.abc import Mapping
from string import ascii_uppercase
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column, columns

# Placeholders that scrapers and upstream teams use for missing values.
MISSING_VALUE_MARKERS = ("", "NA")

# ASCII replacements for accented letters.
ASCII_TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "é": "e", "ñ": "n"}

# All uppercase letters whose lowercase form is retained by ``plain_form``. Listing them avoids
# ``lower``, which takes seconds to load the Unicode case tables on every executor.
_UPPERCASE_LETTERS = (
    ascii_uppercase + "".join(ASCII_TRANSLITERATIONS).upper() + "İ\N{KELVIN SIGN}"
)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace empty strings and ``NA`` with null."""
    text = column(text)
    return F.when(~text.isin(*MISSING_VALUE_MARKERS), text)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column(text), F.lit(""))


def null_non_numeric(text: ColumnOrName, max_digits: int | None = None) -> Column:
    """Keep strings of ASCII digits. Anything else, including ``-5`` and ``1.0``, becomes null."""
    text = column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), text)


def split_once(text: ColumnOrName, separator: str) -> tuple[Column, Column]:
    """Split at the first separator. Without one, the second part is null."""
    parts = F.split(column(text), re.escape(separator), 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_merged_cells(*cells: ColumnOrName) -> Column:
    """Split cells on spaces into one token array, so merged and separate cells parse the same."""
    return F.regexp_extract_all(F.concat_ws(" ", *columns(cells)), F.lit("[^ ]+"), 0)


def strip_literal(text: ColumnOrName, literal: str) -> Column:
    """Remove every occurrence of ``literal``, without interpreting it as a regex."""
    return F.replace(column(text), F.lit(literal))


def strip_thousands(text: ColumnOrName) -> Column:
    """Remove the commas from strings that contain only digits, commas and dots."""
    text = column(text)
    return F.when(text.rlike(r"\A[0-9,.]+\z"), strip_literal(text, ",")).otherwise(text)


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Apply a mapping. Unmapped values, including null, become ``default`` if set, or are kept."""
    value = column(value)
    result = value if default is None else F.lit(default)
    for old, new in mapping.items():
        result = F.when(value.eqNullSafe(old), new).otherwise(result)
    return result


def plain_form(name: ColumnOrName) -> Column:
    """Normalise a name to lowercase ASCII letters and digits, so spelling variants match."""
    text = F.translate(
        column(name),
        _UPPERCASE_LETTERS,
        "".join(letter.lower()[0] for letter in _UPPERCASE_LETTERS),
    )
    for letter, replacement in ASCII_TRANSLITERATIONS.items():
        text = F.replace(text, F.lit(letter), F.lit(replacement))
    return F.regexp_replace(text, "[^a-z0-9]+", "")
