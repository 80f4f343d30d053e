import pytest
from pyspark.errors import PySparkException

from airside.functions.numbers import (
    cast_numeric,
    plain_decimal,
    round_half_even,
    row_mean,
)


def test_only_plain_decimals_are_parsed(evaluate):
    invalid_inputs = [
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "1,0",
        "NaN",
        "１",
        "-",
        "",
        None,
    ]
    cases = {"-12.50": -12.5, "007": 7.0, **dict.fromkeys(invalid_inputs)}
    assert evaluate(plain_decimal, cases) == cases


def test_strict_cast_truncates_fractions_and_preserves_large_integers(evaluate):
    cases = {"12.0": 12, "-12.9": -12, "9007199254740993": 9007199254740993, None: None}
    assert evaluate(lambda text: cast_numeric(text, "bigint"), cases) == cases


def test_strict_cast_error_includes_invalid_value(evaluate):
    with pytest.raises(PySparkException, match="Not a number: 1.13 Dividend"):
        evaluate(cast_numeric, ["1.13 Dividend"])


def test_ties_round_to_even(evaluate):
    cases = {10.5: 10, 11.5: 12, -0.5: 0, 2.51: 3, None: None}
    assert evaluate(round_half_even, cases) == cases
