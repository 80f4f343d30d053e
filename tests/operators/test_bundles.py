"""Test that bundle count and size stay small regardless of input row order."""

from airside.operators.bundles import pack_rows
from tests.support.plans import executed_nodes


def measure_shuffle_bytes(df):
    nodes = executed_nodes(df.repartition(2, "series"))
    (exchange,) = (node for node in nodes if node.nodeName() == "Exchange")
    return exchange.metrics().apply("dataSize").value()


def test_packing_rows_with_unique_keys_adds_little_shuffle_overhead(spark):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "concat('airport ', id) AS series",
        "id",
        "id % 7 AS departures",
        "id % 9 AS arrivals",
    )
    assert (
        measure_shuffle_bytes(pack_rows(df, ["series"]))
        <= measure_shuffle_bytes(df) + 8 * 5000
    )
