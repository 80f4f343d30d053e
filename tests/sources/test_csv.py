"""Test CSV write/read round trips, using synthetic edge-case strings."""

import csv
import io
import itertools

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from airside.sources.delivered_csv import parse_csv_records, decode_with_header
from airside.sources.files import write_csv
from tests.support.compare import as_tuples

TEXT_FRAGMENTS = ["a", ",", '"', "\\", "\n", "\r", " ", "é", "#"]
TEXTS = [
    "NA",
    *(
        "".join(p)
        for size in (1, 2, 3)
        for p in itertools.product(TEXT_FRAGMENTS, repeat=size)
    ),
]


def parse_delivered_fields(spark, content, charset="UTF-8"):
    files_df = spark.createDataFrame(
        pa.table({"file_charset": [charset], "file_bytes": [content]})
    )
    rows = as_tuples(
        parse_csv_records(decode_with_header(files_df)).select("record_no", "fields")
    )
    return [fields for _, fields in sorted(rows)]


@pytest.mark.parametrize(
    ("quoting", "line_end", "charset"),
    [(csv.QUOTE_MINIMAL, "\r\n", "UTF-8"), (csv.QUOTE_ALL, "\n", "ISO-8859-1")],
)
def test_delivered_fields_round_trip(spark, quoting, line_end, charset):
    rows = [[text, "", text] for text in TEXTS]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [list("abc"), *rows]
    )
    assert (
        parse_delivered_fields(spark, buffer.getvalue().encode(charset), charset)
        == rows
    )


def test_long_fields_and_records_are_not_truncated(spark):
    content = b'h\n"' + b'a""\n' * 200_000 + b'"' + b",b" * 50_000
    assert parse_delivered_fields(spark, content) == [
        ['a"\n' * 200_000, *["b"] * 50_000]
    ]


def test_tolerates_invalid_bytes_and_unterminated_quote(spark):
    assert parse_delivered_fields(spark, b'h\na\xff\n"open,\nend') == [
        ["a�"],
        ["open,\nend"],
    ]


def test_existing_directory_is_not_overwritten_by_default(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
