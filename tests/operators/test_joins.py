from datetime import date

import pytest
from pyspark.sql import functions as F

from airside.operators import joins
from tests.support.plans import get_output_row_counts


@pytest.mark.parametrize(
    "add_size",
    [
        lambda df: joins.with_group_stats(df, ["key"], {"count": F.count("*")}, "id"),
        lambda df: joins.lookup(df, df.groupBy("key").count(), ["key"], "id"),
        lambda df: joins.fan_out(df, df.groupBy("key").count(), ["key"], "id"),
    ],
    ids=["group_stats", "lookup", "fan_out"],
)
def test_hot_key_is_spread_across_partitions(spark, many_partitions, add_size):
    df = spark.range(9000).selectExpr("id", "if(id < 6000, -1, id) AS key")
    hot_key_df = (
        add_size(df).withColumn("task", F.spark_partition_id()).filter("count = 6000")
    )
    partition_sizes = [
        row.rows
        for row in hot_key_df.groupBy("task").agg(F.count("*").alias("rows")).collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2400


def test_lookup_replicates_only_hot_key_rows(spark, many_partitions):
    df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    joined_df = joins.lookup(df, spark.range(9000).toDF("key"), ["key"], "id")
    assert get_output_row_counts("Generate", joined_df) == [8999 + joins.NUM_SALTS]


def test_null_keys_are_spread_across_partitions_and_never_match(spark, many_partitions):
    df = spark.range(900).selectExpr("id", "nullif(id, id) AS key")
    joined_df = joins.lookup(df, df.toDF("value", "key"), ["key"], "id")
    partition_counts = (
        joined_df.groupBy("value", F.spark_partition_id()).count().collect()
    )
    assert all(value is None and count < 400 for value, _, count in partition_counts)
