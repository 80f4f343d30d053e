"""File readers and writers for downloads, CSV and sorted exports."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.functions.names import column
from airside.sources.split_csv import split_records
from airside.storage import generate_temp_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so cap the file size to limit how much a single task has to read.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}

# Spark CSV options that still allow a file to be split into chunks.
_SPLITTABLE_OPTIONS = {
    "dateFormat",
    "encoding",
    "locale",
    "nanValue",
    "nullValue",
    "sep",
    "timestampFormat",
    "timestampNTZFormat",
}


def read_downloads(
    spark: SparkSession, path: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read downloaded files, one row per file, in the schema that the document readers expect.

    The columns are ``path``, ``file_name``, ``landed_at`` and ``file_bytes``.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files.selectExpr(
        "path",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS landed_at",
        "content AS file_bytes",
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", gzip: bool = False
) -> None:
    """Write UTF-8 CSV files with a header. Nulls and empty strings both become empty fields."""
    options = _CSV_OPTIONS | (_GZIP_OPTIONS if gzip else {})
    df.write.options(**options, lineSep="\n", emptyValue="").csv(path, mode=mode)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema if none is given.

    Each file is split across tasks, even if quoted fields contain line breaks. Additional Spark CSV
    options, such as ``encoding`` or ``sep``, are supported. Falls back to Spark's built-in reader,
    with one task per file, for options that change quote or line handling, for UTF-16 and UTF-32,
    and for partitioned directories.
    """
    csv_options = _CSV_OPTIONS | options
    multiline_reader = spark.read.options(**{"multiLine": True, **csv_options})
    encoding = options.get("encoding", "UTF-8")
    separator = options.get("sep", ",")
    lines = spark.read.text(path, lineSep="\n")
    is_splittable = (
        "\n".encode(encoding) == b"\n" and len(separator) == len(lines.columns) == 1
    )
    if options.keys() - _SPLITTABLE_OPTIONS or not is_splittable:
        return multiline_reader.csv(path, schema=schema, inferSchema=schema is None)

    records = split_records(_pack_lines_into_chunks(lines, encoding), separator).filter(
        "record_no > 0"
    )

    def parse_records(record_schema: StructType | str) -> DataFrame:
        ddl = record_schema if isinstance(record_schema, str) else record_schema.toDDL()
        return records.select(F.inline(F.array(F.from_csv("record", ddl, csv_options))))

    return parse_records(
        schema
        or _infer_schema(parse_records(multiline_reader.csv(path).schema), csv_options)
    )


def export_sorted(
    df: DataFrame,
    order_by: Sequence[Column | str],
    path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write Parquet files whose rows are globally sorted when read in file name order.

    Returns the exported rows with a zero-based ``sort_pos``. It is the row's index within its file
    plus the row count of all preceding files, so the table is sorted only once.
    """
    df.orderBy(*order_by).write.option("maxRecordsPerFile", 0).parquet(path, mode=mode)
    exported = (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
        )
    )
    # Files are named part-<number>-<write id>. There is one per sort partition, which bounds
    # the size of both the window and the broadcast.
    name_parts = F.split("_file", "-", 3)
    file_window = Window.partitionBy(name_parts[2]).orderBy(name_parts[1].cast("int"))
    offsets = (
        exported.groupBy("_file")
        .count()
        .select(
            "_file",
            (F.sum("count").over(file_window) - F.col("count")).alias("_offset"),
        )
    )
    return (
        exported.join(F.broadcast(offsets), "_file")
        .selectExpr("_offset + _index AS sort_pos", "*")
        .drop("_file", "_index", "_offset")
    )


def _pack_lines_into_chunks(lines: DataFrame, encoding: str) -> DataFrame:
    """Concatenate the lines of each input split into chunks, without a shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(filter(len, batches)):
            files, block_starts, texts = batch.columns
            key_changed = (
                pc.not_equal(key[1:], key[:-1]) for key in (files, block_starts)
            )
            boundaries = (
                i + 1 for i in pc.indices_nonzero(pc.or_(*key_changed)).to_pylist()
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                text = b"\n".join([*texts[start:stop].to_pylist(), b""]).decode(
                    encoding, "replace"
                )
                chunk_id = [block_starts[start].as_py(), batch_index]
                yield pa.record_batch(
                    {"file": [files[start]], "piece": [chunk_id], "text": [text]}
                )

    lines_with_metadata = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    return lines_with_metadata.mapInArrow(
        pack_batches, "file string, piece array<bigint>, text string"
    )


def _infer_schema(df: DataFrame, options: Mapping[str, object]) -> StructType:
    """Infer the types of string columns from a temporary CSV copy with one line per row."""
    single_line_cols = (
        F.translate(column(name), "\r\n", "??").alias(name) for name in df.columns
    )
    spark = df.sparkSession
    temp_path = generate_temp_path(df.sparkSession, "csv-lines")
    renamed = df.select(*single_line_cols).toDF(
        *(f"c{i}" for i in range(len(df.columns)))
    )
    renamed.write.options(**options).csv(temp_path)
    return (
        spark.read.options(**options)
        .csv(temp_path, inferSchema=True)
        .toDF(*df.columns)
        .schema
    )
