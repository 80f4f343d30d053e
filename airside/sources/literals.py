"""Small tables defined as literals in code, such as layouts and lookup lists."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from records, filling missing fields with null.

    The rows are embedded in the query plan as a literal. Unlike ``createDataFrame`` on a list,
    reading them does not start a Python worker.
    """
    rows = literal_array(records, f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def literal_array(values: Iterable[Any], element_type: str) -> Column:
    """Create an array literal, passing all values to the JVM in one call regardless of length."""
    values_json = F.lit(json.dumps(list(values), default=str))
    return F.from_json(values_json, f"array<{element_type}>", {"mode": "FAILFAST"})
