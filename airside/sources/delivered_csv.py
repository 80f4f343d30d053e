"""Parse CSV files stored in a binary column, each with its own header and encoding.

Spark's CSV source applies one header and one encoding to all files. Here both may vary per file, so
the text is parsed with column expressions, which still run inside the JVM.

Fields are delimited by commas and records by LF or CRLF. Quoted fields may contain commas, line
breaks and escaped (doubled) quotes. A byte order mark and blank lines are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.text import null_if_missing
from airside.operators.projections import compute_once
from airside.sources import split_csv
from airside.storage import checkpoint

LATIN_1 = "ISO-8859-1"

# Files larger than this many bytes are split into chunks of roughly this size, which are parsed in
# parallel.
CHUNK_LENGTH = 1 << 20

_FIELD = split_csv.field_pattern()
_RECORD = split_csv.record_pattern()


def decode_with_header(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded ``text`` and a ``header`` array of column names.

    Any ``file_charset`` other than ISO-8859-1 means UTF-8. Null and empty files get an empty header.
    """
    content = F.expr(
        "if(startswith(file_bytes, X'EFBBBF'), substring(file_bytes, 4), file_bytes)"
    )
    text = F.when(
        F.col("file_charset") == LATIN_1, F.decode(content, LATIN_1)
    ).otherwise(F.make_valid_utf8(content.cast("string")))
    decoded = (
        files.withColumn("text", text)
        .withColumn("header", F.regexp_extract("text", _RECORD, 0))
        .drop("file_bytes")
    )
    header_line = F.col("header")
    column_names = F.when(header_line != "", _split_fields(header_line)).otherwise(
        F.array()
    )
    return compute_once(decoded, "header", column_names)


def parse_csv_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode decoded files with a header into one row per record.

    Each row has the raw ``record``, its zero-based ``record_no``, its ``fields``, and
    ``fits_header``, which is false if the field count differs from the header's. With
    ``keep_empty_files``, a file without records produces one row with a null record.

    Large files are split across tasks for batch input only; for a stream, pass its micro-batches.
    """
    has_records = F.col("text").rlike(rf"\A(?:\r?\n)*+{_RECORD}(?:\r?\n)++(?s:.)")
    is_large = ((F.octet_length("text") > CHUNK_LENGTH) & has_records).eqNullSafe(True)
    if files.isStreaming or files.filter(is_large).isEmpty():
        records = _read_whole_files(files, keep_empty_files)
    else:
        records = _read_whole_files(files.filter(~is_large), keep_empty_files)
        records = records.unionByName(_read_in_chunks(files.filter(is_large)))
    records = compute_once(records, "fields", _split_fields(F.col("record")))
    return records.withColumn(
        "fits_header", F.size("fields").eqNullSafe(F.size("header"))
    )


def field(name: Column | str) -> Column:
    """Return a record's value for the first header column that exactly matches ``name``.

    The result is null if the file lacks the column, or if the field is empty or ``NA``.
    """
    position = F.array_position("header", name).cast("int") - 1
    return null_if_missing(F.get("fields", position))


def _read_whole_files(files: DataFrame, keep_empty_files: bool) -> DataFrame:
    lines = files.withColumn(
        "lines", F.regexp_extract_all("text", F.lit(_RECORD), 0)
    ).drop("text")
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    data_records = explode(F.slice("lines", 2, F.size("lines"))).alias(
        "record_no", "record"
    )
    return lines.select("*", data_records).drop("lines")


def _read_in_chunks(files: DataFrame) -> DataFrame:
    files_with_id = checkpoint(
        files.withColumn("file", F.monotonically_increasing_id())
    )
    chunk_array = split_csv.split_into_chunks(F.col("whole"), CHUNK_LENGTH)
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        files_with_id.withColumnRenamed("text", "whole")
        .select("*", F.posexplode(chunk_array).alias("piece", "text"))
        .drop("whole")
        .repartition(num_partitions, "file", "piece")
    )
    data_records = split_csv.split_records(chunks).filter("record_no > 0").drop("file")
    return data_records.withColumn("record_no", F.expr("int(record_no - 1)"))


def _split_fields(record: Column) -> Column:
    def unquote(text: Column) -> Column:
        stripped = F.regexp_replace(
            text, rf'\A"({split_csv.QUOTED_TEXT_PATTERN})"?', "$1"
        )
        unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
        return F.when(text.startswith('"'), unescaped).otherwise(text)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    unquoted = F.transform(raw_fields, unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))
