from dataclasses import replace
from math import nan

import pytest
from pyspark.sql import functions as F

from airside.sources.database import Database


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def list_staging_tables(database):
    return database._fetch(
        "SELECT tablename FROM sys.systables WHERE tablename LIKE 'STAGING%'"
    )


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_sparse_integer_keys_are_partitioned_evenly(spark, database):
    keys_df = spark.range(12_000).selectExpr(
        f"if(id = 0, {-(2**63)}, id * id * id * id) AS n"
    )
    database.replace_table("things", keys_df)
    partition_sizes = count_rows_per_partition(database.read_table("things", "n"))
    assert (
        sum(partition_sizes) == 12_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 1900
    )
