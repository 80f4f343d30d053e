"""Write streams to the warehouse with exactly-once semantics across restarts.

Spark records each micro-batch's input in the stream's checkpoint before running it, and replays an
unfinished batch with the same batch ID. Every sink here commits a batch ID only once, so replays
are idempotent.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airside.sources.incremental import BatchTable, KeyedTable
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def catch_up(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    first_table: BatchTable | KeyedTable,
) -> None:
    """Process all pending input, calling ``write_batch`` with each batch's new or updated rows.

    The query stops after the backlog that was available at startup. That can take a long time, so
    it is restarted once from its checkpoint to pick up files that arrived in the meantime.
    ``first_table`` is the table that ``write_batch`` writes to first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < first_table.batch_count():
            # The table skips this replayed batch, but Spark only commits state if it is evaluated.
            batch_df.write.save(format="noop", mode="append")
        write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.path("streams", name))
        .trigger(availableNow=True)
    )
    for phase in ("the backlog", "late files"):
        log.info("Stream %s is reading %s", name, phase)
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_stream(
    stream: DataFrame, warehouse: Warehouse, name: str, area: str = "tables"
) -> BatchTable:
    """Process a stream's pending input and append the rows to a table."""
    table = warehouse.batch_table(name, stream.schema, area)
    catch_up(stream, warehouse, name, table.append, table)
    return table


def upsert_stream(
    stream: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> KeyedTable:
    """Process the pending input of a stream aggregated by ``keys`` and upsert it into a table."""
    table = warehouse.keyed_table(name, stream.schema, keys)
    catch_up(stream, warehouse, name, table.upsert, table)
    return table
