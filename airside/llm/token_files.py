"""Write a corpus as compressed token ids, sorted by ``doc_id``, and read it back.

The output is a directory of shards, stored as Parquet files so that Spark commits them safely on
any storage backend. Each row is one :mod:`airside.llm.range_coder` block of whole documents:

- ``shard``, the file's index, and ``offset``, the number of ids before the block in that file;
- ``doc_ids`` and ``lengths`` of its documents, and ``n_ids``, the sum of the lengths;
- ``payload``, the compressed ids.
"""

from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airside.llm.batches import (
    broadcast_with_worker_cache,
    iter_text_slices,
    limit_arrow_batch_size,
)
from airside.llm.corpus import whole_text
from airside.llm.range_coder import decode_block, encode_block
from airside.llm.word_bpe import load_encoder
from airside.operators.ordering import repartition_by_id

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "n_ids": pa.int64(),
        "payload": pa.binary(),
    }
)

# Approximate size of the input text per block.
BLOCK_TEXT_BYTES = 16 << 20


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str | Path, end_id: int
) -> None:
    """Encode each text with a tokenizers JSON file, append ``end_id`` and write to a new directory.

    Null ids sort first, and rows that share an id are sorted by text. An empty or null text is
    encoded as just ``end_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, load_encoder, tokenizer_json
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in _rebatch_into_blocks(batches):
            encoded = get_encoder().encode(batch["text"])
            lengths = pc.list_value_length(encoded).to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            doc_ids = batch["doc_id"].to_pylist()
            block = (shard, offset, doc_ids, lengths + 1, len(ids), encode_block(ids))
            yield pa.record_batch([[value] for value in block], BLOCK_SCHEMA)
            offset += len(ids)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    shards = repartition_by_id(texts, "doc_id").sortWithinPartitions("doc_id", "text")
    blocks = shards.mapInArrow(encode_shard, from_arrow_schema(BLOCK_SCHEMA))
    # Rows are megabytes each, so the row group size must be checked after every row.
    parquet_options = {
        "parquet.block.size": 32 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    blocks.write.options(**parquet_options).parquet(output_dir, compression="none")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the files into ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids``.

    ``start`` is the document's global token offset, and ``packed_ids`` holds its token ids as
    little-endian unsigned 32-bit words. A corrupt block fails the read.
    """
    blocks = spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(input_dir)
    shard_sizes = dict(sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect()))
    shard_offsets = spark.sparkContext.broadcast(
        dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
            ids = decode_block(block["payload"].as_py())
            doc_offsets = np.append(
                0, np.cumsum(block["lengths"].values.to_numpy(), dtype=np.int64)
            )
            starts = (
                shard_offsets.value[block["shard"].as_py()]
                + block["offset"].as_py()
                + doc_offsets[:-1]
            )
            buffers = [
                None,
                pa.py_buffer(doc_offsets * ids.itemsize),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": starts,
                    "n_tokens": np.diff(doc_offsets),
                    "packed_ids": packed_ids.cast(pa.binary()),
                }
            )

    limit_arrow_batch_size(spark)
    schema = "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
    return blocks.mapInArrow(decode_blocks, schema)


def _rebatch_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``BLOCK_TEXT_BYTES`` per batch, regardless of the input batch size."""
    pending = []
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], BLOCK_TEXT_BYTES // 4):
            pending.append(batch[row_slice])
            if sum(chunk.nbytes for chunk in pending) >= BLOCK_TEXT_BYTES:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)
