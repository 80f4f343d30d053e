"""The focus companies featured in the charts."""

import re
from collections.abc import Sequence
from typing import NamedTuple


class FocusCompany(NamedTuple):
    """A company with its ticker and country. ``label`` is used in its column names."""

    label: str
    company_name: str
    ticker: str
    country: str


FOCUS = (
    FocusCompany("zelbrueck", "Flughafen Zelbrück AG", "FZBK.XA", "Velmark"),
    FocusCompany("tornwied", "Flughafen Tornwied AG", "TRWD.XB", "Ostarne"),
)


def flight_columns(focus: Sequence[FocusCompany]) -> dict[str, str]:
    """Map flight column names to company names."""
    return {f"flights_{company.label}": company.company_name for company in focus}


def price_columns(focus: Sequence[FocusCompany]) -> dict[str, str]:
    """Map price column names to tickers. Column names omit the exchange suffix."""
    return {
        f"price_{_slugify(company.ticker.split('.')[0])}": company.ticker
        for company in focus
    }


def case_columns(focus: Sequence[FocusCompany]) -> dict[str, str]:
    """Map case column names to countries."""
    return {f"cases_{_slugify(company.country)}": company.country for company in focus}


def _slugify(text: str) -> str:
    return re.sub(r"\W+", "_", text.lower())
