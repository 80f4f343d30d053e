"""Test that split and single-task reads of a CSV file match, using synthetic edge-case strings."""

import csv
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from airside.sources.delivered_csv import parse_csv_records, decode_with_header
from airside.sources.files import read_csv

TEXT_FRAGMENTS = [
    "a",
    "é",
    ",",
    ";",
    '"',
    '""',
    ',"',
    '"\n',
    "\n",
    "\r\n",
    "\r",
    "\0",
    "😀",
]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 8000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_note_rows(count):
    rng = random.Random(1)
    rows = [
        (n, "x" + "".join(rng.choices('ü,;"\n ', k=rng.randrange(20))))
        for n in range(count)
    ]
    return [*rows, (count, "a field across many pieces\n" * 1000), (count + 1, "last")]


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_large_delivered_file_is_split_across_partitions(spark):
    content = b"id,note\n" + b"".join(
        b'%d,"%s"\n' % (n, b"line\n" * 50) for n in range(40_000)
    )
    files_df = spark.createDataFrame(
        pa.table({"file_charset": ["UTF-8"], "file_bytes": [content]})
    )
    records_df = parse_csv_records(decode_with_header(files_df))
    assert (
        records_df.filter("record_no = fields[0] AND length(fields[1]) = 250").count()
        == 40_000
    )
    assert count_nonempty_partitions(records_df) >= 4


def test_header_only_file_has_string_columns_and_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h,a.b\n")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("h", "string"), ("a.b", "string")] and df.isEmpty()
