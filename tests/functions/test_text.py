import pytest
from pyspark.sql import functions as F

from airside.functions import text

CASES = {
    "null_if_missing": (
        text.null_if_missing,
        {"": None, "NA": None, "na": "na", " ": " "},
    ),
    "null_non_numeric": (
        text.null_non_numeric,
        {"012": "012", "-5": None, "1.0": None, "１": None, "1\n": None, "": None},
    ),
    "digit_limit": (lambda c: text.null_non_numeric(c, 2), {"12": "12", "123": None}),
    "split_once": (
        lambda c: F.array(*text.split_once(c, ".")),
        {
            "+41.12.345": ["+41", "12.345"],
            "123": ["123", None],
            ".": ["", ""],
            None: [None, None],
        },
    ),
    "split_merged_cells": (
        lambda c: text.split_merged_cells(c, F.lit("9")),
        {" 1  2 ": ["1", "2", "9"], "": ["9"], None: ["9"]},
    ),
    "strip_literal": (
        lambda c: text.strip_literal(c, "."),
        {"1.2.3": "123", None: None},
    ),
    "strip_thousands": (
        text.strip_thousands,
        {"1,234.5": "1234.5", "Oct 5, 21": "Oct 5, 21"},
    ),
    "recode": (
        lambda c: text.recode(c, {"a": "b", "b": "c"}),
        {"a": "b", "x": "x", None: None},
    ),
    "recode_default": (
        lambda c: text.recode(c, {"a": "b"}, "z"),
        {"a": "b", "x": "z", None: "z"},
    ),
    "plain_form": (
        text.plain_form,
        {"ZELBRÜCK A.G. 2": "zelbrueckag2", "ÉñøİÑ": "enin", "?": ""},
    ),
}


@pytest.mark.parametrize(("function", "cases"), CASES.values(), ids=CASES)
def test_text_function(evaluate, function, cases):
    assert evaluate(function, cases) == cases
