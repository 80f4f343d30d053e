"""Test that an overwrite is rejected when data loss exceeds the table's max_loss threshold."""

from dataclasses import replace

import pytest

from airside.sources.buckets import BucketSpec
from airside.sources.warehouse import TableShrinkageError


@pytest.fixture
def rows(spark):
    return spark.range(100).selectExpr(
        "id", "double(id) AS price", "string(NULL) AS note"
    )


@pytest.mark.parametrize(
    "buckets", [{}, {"prices": BucketSpec(["id"], 2)}], ids=["plain", "buckets"]
)
def test_excessive_row_value_or_column_loss_keeps_current_version(
    warehouse, rows, buckets
):
    guarded = replace(warehouse, buckets=buckets, max_loss={"prices": 0.25})
    guarded.replace_table("prices", rows)
    nan_price_expr = "if(id < 50, price, double('NaN')) AS price"
    shrinkage_cases = {
        "only 74 of 100 rows": rows.filter("id < 74"),
        "only 50 of 100 values of price$": rows.selectExpr("id", nan_price_expr),
        "only 0 of 100 values of price$": rows.drop("price"),
    }
    for message, replacement_df in shrinkage_cases.items():
        with pytest.raises(TableShrinkageError, match=message):
            guarded.replace_table("prices", replacement_df)
    assert (guarded.version("prices"), guarded.read("prices").count()) == (0, 100)

    guarded.replace_table("prices", rows.filter("id < 75").drop("note"))
    assert (guarded.version("prices"), guarded.read("prices").count()) == (1, 75)


def test_tables_without_loss_threshold_may_shrink(warehouse, rows):
    guarded = replace(warehouse, max_loss={"prices": 0})
    guarded.replace_table("other", rows)
    assert guarded.replace_table("other", rows.filter("id < 0")).isEmpty()
