"""Pack rows with the same keys into a single row of arrays to reduce shuffle size.

In a feed row, the keys and Spark's per-row overhead take more space than the values. A packed row
(a bundle) incurs that cost only once.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from airside.functions.names import column, columns, unique_column_name

# Each task buffers this many bytes of rows before grouping them by key.
BUFFER_BYTES = 64 << 20

# Below the minimum row count, the array overhead outweighs the space saved on keys.
MIN_BUNDLE_ROWS = 3
MAX_BUNDLE_ROWS = 10_000


def pack_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack rows with equal ``keys`` into the group's first row. Null keys compare equal.

    Appends a struct column with one array per non-key column. Rows in groups too small to pack
    pass through with a null struct.

    Rows need not be adjacent, since a time-ordered feed interleaves its series. Packing happens
    within bounded buffers, so the same key may produce multiple bundles.
    """
    names = [*keys, *(name for name in df.columns if name not in keys)]
    arrays_name = unique_column_name("arrays", df)
    # mapInArrow parses dotted names as nested fields, so use positional names temporarily.
    df = df.select(columns(names)).toDF(*(f"_{i}" for i in range(len(names))))
    keys, values = df.columns[: len(keys)], df.columns[len(keys) :]
    arrays_type = StructType(
        [StructField(v, ArrayType(df.schema[v].dataType)) for v in values]
    )
    schema = StructType([*df.schema, StructField("arrays", arrays_type)])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _regroup_batches(batches, keys):
            table = pa.table(batch)
            indices = _group_row_indices(table, keys)
            is_small = pc.less(indices.value_lengths(), MIN_BUNDLE_ROWS)
            unpacked = table.take(indices.filter(is_small).flatten())
            indices = indices.filter(pc.invert(is_small))
            grouped = batch.select(values).take(indices.values)
            lists = [
                pa.ListArray.from_arrays(indices.offsets, col)
                for col in grouped.columns
            ]
            arrays = pa.StructArray.from_arrays(lists, values)
            first_rows = table.take(pc.list_element(indices, 0))
            yield from first_rows.append_column("arrays", arrays).to_batches()
            yield from unpacked.append_column(
                "arrays", pa.nulls(len(unpacked), arrays.type)
            ).to_batches()

    return df.mapInArrow(pack_batches, schema).toDF(*names, arrays_name)


def unpack_rows(bundles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode bundles back into their original rows without a shuffle."""
    *values, arrays = (field for field in bundles.schema if field.name not in keys)
    zipped = F.arrays_zip(
        *(column(arrays.name)[name] for name in arrays.dataType.names)
    )
    scalars = (
        column(value.name).alias(name)
        for value, name in zip(values, arrays.dataType.names)
    )
    rows = F.inline(F.coalesce(zipped, F.array(F.struct(*scalars))))
    return bundles.select(*columns(keys), rows).toDF(
        *keys, *(value.name for value in values)
    )


def _regroup_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that equal keys are contiguous within each buffer."""
    for table in _buffer_batches(batches):
        yield from table.take(_group_row_indices(table, keys).values).to_batches(
            MAX_BUNDLE_ROWS
        )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_row_indices(table: pa.Table, keys: Sequence[str]) -> pa.ListArray:
    """Return the row indices for each distinct key."""
    indexed = table.select(keys).append_column("place", [range(len(table))])
    groups = indexed.group_by(keys, use_threads=False).aggregate([("place", "list")])
    return groups["place_list"].combine_chunks()
