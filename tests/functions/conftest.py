"""Fixture for evaluating a column expression over a list of values."""

import pyarrow as pa
import pytest


@pytest.fixture
def evaluate(spark):
    """Map each input value to its result. The input column is named ``a.b*`` to test escaping."""

    def evaluate_function(function, values):
        df = spark.createDataFrame(pa.table({"a.b*": list(values)}))
        return dict(df.select("*", function("a.b*")).collect())

    return evaluate_function
