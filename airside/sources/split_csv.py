"""Parse a single CSV file in parallel, even when its quoted fields contain line breaks.

A file is split into chunks at arbitrary line breaks, so a chunk may start inside a quoted field.
Each chunk is therefore scanned for both initial quote states, giving a final state and a count of
records started for each. A prefix scan over these small summaries resolves every chunk's actual
initial state. Records are then parsed in place, and only the fragments of records that span chunks
are shuffled for reassembly.

A quote opens a quoted field only at the start of the field, and is escaped inside it by doubling.
Records end with LF or CRLF, and blank lines are skipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import column, columns
from airside.operators.joins import adaptive_lookup
from airside.operators.projections import compute_once
from airside.storage import materialize

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def field_pattern(separator: str = ",") -> str:
    """Return a regex for one raw field. An unterminated quote consumes the rest of the input."""
    return rf'(?:"{QUOTED_TEXT_PATTERN}"?)?+(?:[^{_escape_regex_char(separator)}\r\n]++|\r(?!\n))*+'


def record_pattern(separator: str = ",") -> str:
    """Return a regex for one record, excluding its line terminator."""
    field = field_pattern(separator)
    return rf"(?!\r?\n|\z){field}(?:{_escape_regex_char(separator)}{field})*+"


def split_into_chunks(text: Column, chunk_size: int) -> Column:
    """Split text into chunks that end at the first line break after ``chunk_size`` characters."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{chunk_size}}}+[^\n]*+\n?"), 0)


def split_records(chunks_df: DataFrame, separator: str = ",") -> DataFrame:
    """Parse file chunks into one row per ``record``, with a zero-based ``record_no`` per file.

    Each chunk has a ``file``, a ``piece`` sort key within that file, and a ``text`` that ends at a
    line break or at the end of the file. Other columns must be constant within a file, and are
    passed through.
    """
    chunks_df = materialize(chunks_df, "csv-pieces")
    states_df = materialize(_starts(chunks_df, separator), "csv-starts")
    joined_df = adaptive_lookup(
        chunks_df, states_df, ["file", "piece"], "piece", "inner"
    )
    passthrough_cols = [
        name for name in chunks_df.columns if name not in ("file", "piece", "text")
    ]

    def explode_records(df: DataFrame) -> DataFrame:
        records = _records(F.col("text"), F.col("starts_inside"), separator)
        return df.select(
            "*", F.posexplode(records).alias("_place", "record")
        ).withColumns(
            {
                "record_no": F.expr("begun_before + _place - int(starts_inside)"),
                "is_rest": F.expr("starts_inside AND _place = 0"),
                "is_cut_off": F.expr(
                    "ends_inside AND _place - int(starts_inside) = begun - 1"
                ),
            }
        )

    fragment = F.expr(
        "struct(piece, if(is_rest, substring(record, 2), record) AS text)"
    )
    reassembled_record = F.array_join(
        F.sort_array(F.collect_list(fragment))["text"], ""
    ).alias("record")
    multi_chunk_df = (
        explode_records(joined_df.filter("starts_inside OR ends_inside"))
        .filter("is_rest OR is_cut_off")
        .groupBy("file", "record_no")
        .agg(
            reassembled_record,
            *(F.first(column(name)).alias(name) for name in passthrough_cols),
        )
    )
    single_chunk_df = explode_records(joined_df).filter("NOT (is_rest OR is_cut_off)")
    return single_chunk_df.select(columns(multi_chunk_df.columns)).union(multi_chunk_df)


def _starts(chunks_df: DataFrame, separator: str) -> DataFrame:
    """Compute each chunk's initial and final quote state, record count and record offset."""
    scans_df = chunks_df
    for name, starts_inside in {"outside": False, "inside": True}.items():
        # An appended sentinel parses as its own record, unless the chunk ends inside quotes.
        records_with_sentinel = _records(
            F.concat("text", F.lit("\0")), F.lit(starts_inside), separator
        )
        has_open_quote = F.element_at("_records", -1) != "\0"
        records_started = (
            F.size("_records") - int(starts_inside) - (~has_open_quote).cast("int")
        )
        scan_result = F.struct(
            has_open_quote.alias("is_open"), records_started.alias("begun")
        )
        scans_df = compute_once(scans_df, "_records", records_with_sentinel).withColumn(
            name, scan_result
        )

    # A chunk preserves the quote state, toggles it, or resets it (same result for either initial
    # state). So a chunk ends inside quotes if an odd number of chunks, counting from the last reset
    # inclusive, leave a quote open when scanned from outside quotes.
    file_window = Window.partitionBy("file").orderBy("piece")
    cumulative_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    opens_quote = F.col("outside.is_open").cast("int")
    open_count = F.col("opened")
    count_before_reset = F.last(
        F.when(F.expr("outside.is_open = inside.is_open"), open_count - opens_quote),
        True,
    )
    return (
        scans_df.select("file", "piece", "outside", "inside")
        .withColumn("opened", F.sum(opens_quote).over(cumulative_window))
        .withColumn(
            "ends_inside",
            (open_count - F.zeroifnull(count_before_reset.over(cumulative_window))) % 2
            == 1,
        )
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(file_window))
        .withColumn("begun", F.expr("if(starts_inside, inside.begun, outside.begun)"))
        .withColumn(
            "begun_before", F.sum("begun").over(cumulative_window) - F.col("begun")
        )
        .drop("outside", "inside", "opened")
    )


def _records(text: Column, starts_inside: Column, separator: str) -> Column:
    """Extract a chunk's records, prepending an opening quote if it starts inside a quoted field."""
    prefixed_text = F.when(starts_inside, F.concat(F.lit('"'), text)).otherwise(text)
    return F.regexp_extract_all(prefixed_text, F.lit(record_pattern(separator)), 0)


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"
