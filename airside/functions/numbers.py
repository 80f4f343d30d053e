"""Numeric parsing, rounding and row-wise averages."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column, columns

PLAIN_INTEGER = r"\A-?[0-9]+\z"
PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse text such as ``-12.5`` as a double; null if it has exponents, spaces or separators."""
    text = column(text)
    return F.when(text.rlike(PLAIN_DECIMAL), text).cast("double")


def cast_numeric(text: ColumnOrName, data_type: str = "double") -> Column:
    """Cast text to a numeric type, failing the job on non-numeric input.

    Integer types truncate the fractional part, so ``12.0`` and ``12.9`` both become 12.
    """
    text = column(text)
    number = F.coalesce(
        text.try_cast(data_type), text.try_cast("double").try_cast(data_type)
    )
    error = F.raise_error(F.concat(F.lit("Not a number: "), text))
    return F.coalesce(number, F.when(text.isNotNull(), error))


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even to avoid rounding bias."""
    return F.rint(column(value)).cast("bigint")


def six_decimals(value: ColumnOrName) -> Column:
    """Round to six decimal places so that floating-point error does not affect comparisons."""
    return F.rint(column(value) * 1e6) / 1e6


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    cols = columns(values)
    zero = F.lit(0.0)
    total = reduce(add, (F.coalesce(col, zero) for col in cols))
    count = reduce(add, (col.isNotNull().cast("int") for col in cols))
    return F.try_divide(total, count)
