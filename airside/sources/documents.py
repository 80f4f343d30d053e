"""Decode a column of documents on the executors."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airside.storage import file_size

# Maximum number of documents decoded at a time, to bound worker memory.
DOCUMENTS_PER_BATCH = 256

# Inputs above this many bytes per core have enough row groups for Spark to split them.
SMALL_BYTES_PER_CORE = 128 << 20


def decode_documents(
    documents: DataFrame, content: str, decode: Callable[[Any], Any], output_ddl: str
) -> DataFrame:
    """Replace the ``content`` column with the result of applying ``decode`` to each document.

    ``output_ddl`` declares the new column, e.g. ``"words array<string>"``. Spark cannot push filters
    down through this step, so filter the documents first.
    """
    (output_field,) = StructType.fromDDL(output_ddl)
    name = output_field.name
    arrow_type = to_arrow_type(output_field.dataType)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_PER_BATCH):
                chunk = batch.slice(start, DOCUMENTS_PER_BATCH)
                decoded = [decode(document) for document in chunk[content].to_pylist()]
                yield chunk.drop_columns(content).append_column(
                    name, pa.array(decoded, arrow_type)
                )

    passthrough_fields = [field for field in documents.schema if field.name != content]
    return repartition_for_decoding(documents).mapInArrow(
        decode_batches, StructType([*passthrough_fields, output_field])
    )


def repartition_for_decoding(documents: DataFrame) -> DataFrame:
    """Repartition documents from a few small files, as decoding costs far more than the shuffle."""
    spark = documents.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if documents.isStreaming else documents.inputFiles()
    if not 0 < len(files) < cores:
        return documents
    is_small = (
        sum(file_size(spark, file) for file in files) <= cores * SMALL_BYTES_PER_CORE
    )
    return documents.repartition(cores) if is_small else documents
