"""Address columns by their exact names, which in delivered data may hold dots or stars."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Write a name so that SQL reads it as it is."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Name a working column so that it clashes with none of the tables' own."""
    taken = {own.lower() for table in tables for own in table.columns}
    name = f"_{name}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def column(value: ColumnOrName) -> Column:
    """Return the column with exactly this name; an expression is returned as it is."""
    if isinstance(value, str):
        return F.expr(quoted(value))
    return value


def columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`column` to several names."""
    return [column(value) for value in values]
