from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airside.functions.dates import month_key, month_name_to_date, parse_date, year_end


def test_two_digit_years_pivot_at_69_and_invalid_dates_are_null(evaluate):
    cases = {
        "02.08.21": date(2021, 8, 2),
        "02.08.68": date(2068, 8, 2),
        "02.08.69": date(1969, 8, 2),
        "29.02.00": date(2000, 2, 29),
        **dict.fromkeys(
            ["29.02.21", "2.8.21", "02-08-21", "02.08.2021", "02.08.21\n", "", None]
        ),
    }
    assert evaluate(lambda text: parse_date(text, "dd.MM.yy"), cases) == cases


def test_date_formats_are_tried_in_order(evaluate):
    cases = {
        "Oct 5, 2021": date(2021, 10, 5),
        "Jan 05, 2021": date(2021, 1, 5),
        "03/04/2021": date(2021, 4, 3),
        "03/14/2021": date(2021, 3, 14),
        **dict.fromkeys(
            ["oct 5, 2021", "October 5, 2021", "Oct 0, 2021", "Oct 5, 0000"]
        ),
    }
    date_formats = ("MMM d, yyyy", "dd/MM/yyyy", "MM/dd/yyyy")
    assert evaluate(lambda text: parse_date(text, *date_formats), cases) == cases


def test_strict_parsing_preserves_null_and_raises_on_invalid_input(evaluate):
    def parse_strict(text):
        return parse_date(text, "yyyy.MM.dd", strict=True)

    assert evaluate(parse_strict, ["2020.01.31", None]) == {
        "2020.01.31": date(2020, 1, 31),
        None: None,
    }
    with pytest.raises(PySparkException, match="Not a date: soon"):
        evaluate(parse_strict, ["soon"])


@pytest.mark.parametrize("layout", ["yyyy-MM", "yyyy-MM-dd HH", "dd.MMMM.yy"])
def test_unsupported_date_format_raises(spark, layout):
    with pytest.raises(ValueError, match="Unsupported"):
        parse_date("text", layout)


def test_austrian_month_names_parse_to_first_day_of_month(evaluate):
    def parse_month_in_2020(month_name):
        return month_name_to_date(month_name, F.lit(2020))

    cases = {
        "Jänner": date(2020, 1, 1),
        "März": date(2020, 3, 1),
        "Dezember": date(2020, 12, 1),
    }
    assert evaluate(parse_month_in_2020, cases) == cases
    with pytest.raises(PySparkException, match="Not a month name: Januar"):
        evaluate(parse_month_in_2020, ["Januar"])


def test_month_key_and_year_end(evaluate):
    day = date(2020, 2, 29)
    assert evaluate(month_key, [day, None]) == {day: "2020-02", None: None}
    assert evaluate(year_end, [day, None]) == {day: date(2020, 12, 31), None: None}
