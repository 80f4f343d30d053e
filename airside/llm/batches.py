"""Apply Python functions to Arrow batches in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airside.functions.names import unique_column_name

# Spark defaults to 64 MB batches, with several copies held across the JVM and the Python worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Texts are processed in slices of about this many bytes, or individually if they are longer.
SLICE_BYTES = 1 << 20

T = TypeVar("T")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an array of non-null texts into contiguous slices of about ``slice_bytes`` bytes."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    return runs(slice_ids)


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal keys."""
    change_indices = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    boundaries = [0, *change_indices, len(keys)] if len(keys) else []
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def map_text_slices(
    func: Callable[..., pa.Array], result_type: str, *texts: Column
) -> Column:
    """Apply a vectorised Arrow function to slices of non-null text columns."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        slices = iter_text_slices(arrays[0])
        return pa.concat_arrays(
            [func(*(array[rows] for array in arrays)) for rows in slices]
        )

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic; the flag stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(*texts)


def map_texts(func: Callable[..., Any], result_type: str, *texts: Column) -> Column:
    """Apply a string function row by row to non-null text columns, using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_slice(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return map_text_slices(process_slice, result_type, *texts)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[..., Iterable[np.ndarray]],
    *output_cols: str,
) -> DataFrame:
    """Group by a non-null integer key and apply a function to each group of bounded size.

    ``func`` takes the group's columns as NumPy arrays, by keyword, and returns one int64 array for
    each of ``output_cols``. Groups share batches, keeping overhead low for many small groups.
    """

    def apply_per_group(**arrays: np.ndarray) -> Iterable[np.ndarray]:
        results = (
            func(**{name: array[group] for name, array in arrays.items()})
            for group in runs(arrays[key])
        )
        return map(np.concatenate, zip(*results))

    return map_group_batches(df, key, apply_per_group, *output_cols)


def map_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[..., Iterable[np.ndarray]],
    *output_cols: str,
) -> DataFrame:
    """Like :func:`map_groups`, but call ``func`` on batches of complete groups, sorted by key."""

    def process_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows:
            results = func(
                **{name: table[name].to_numpy() for name in table.column_names}
            )
            yield pa.record_batch(
                [array.astype(np.int64) for array in results], list(output_cols)
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            keys = table[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            yield from process_groups(table[:last_group_start])
            pending_batches = table[last_group_start:].to_batches()
        if pending_batches:
            yield from process_groups(pa.Table.from_batches(pending_batches))

    limit_arrow_batch_size(df.sparkSession)
    schema = ", ".join(f"{name} bigint" for name in output_cols)
    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_batches, schema)
    )


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[[Any], T], source: Any
) -> Callable[[], T]:
    """Broadcast plain data of bounded size, and build an object from it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
            del cache["source"]
        return cache["built"]

    return get_or_create


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name("result", docs)
    struct_df = docs.withColumn(temp_col, struct_col)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )
