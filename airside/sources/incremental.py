"""Parquet tables that are updated incrementally in numbered batches instead of being rewritten.

Each batch is a directory that becomes visible once its commit marker exists. A failed write
therefore leaves the table unchanged, and replaying a batch with the same ID is idempotent.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from airside import storage
from airside.functions.names import columns
from airside.operators.duplicates import get_latest_per_key
from airside.operators.joins import patch_rows

# A keyed table is compacted into a full snapshot after this many batches, to bound read cost.
BATCHES_PER_COMPACTION = 20

_BATCH_COLUMN = "_batch"
_DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class CommitMarkers:
    """A directory of empty marker files that record sequential commits, numbered from 0."""

    spark: SparkSession
    path: str

    def count(self) -> int:
        """Count the commits, using exponential search to avoid listing all markers."""
        upper_bound = 1
        while not self._is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=self._is_missing
        )

    def mark(self, commit_id: int) -> None:
        """Write the marker for a commit."""
        storage.touch(self.spark, f"{self.path}/{commit_id}")

    def _is_missing(self, commit_id: int) -> bool:
        return not storage.exists(self.spark, f"{self.path}/{commit_id}")


class SequentialPartitions:
    """Consecutively numbered Parquet partitions: ``<label>=0``, ``<label>=1`` and so on."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.path, self._label = path, partition_col
        self._markers = CommitMarkers(spark, f"{path}/_complete")

    def count(self) -> int:
        """Count the committed partitions."""
        return self._markers.count()

    def write(
        self, write_fn: Callable[[str], None], partition_id: int | None = None
    ) -> int:
        """Write a partition (the next by default) unless it is committed, and return its ID.

        ``write_fn`` takes the partition path and must overwrite any output from a failed attempt.
        """
        next_id = self.count()
        partition_id = next_id if partition_id is None else partition_id
        if partition_id > next_id:
            raise ValueError(
                f"Cannot write {self.folder(partition_id)} before {self.folder(next_id)}"
            )
        if partition_id == next_id:
            write_fn(self.folder(partition_id))
            self._markers.mark(partition_id)
        return partition_id

    def folder(self, partition_id: int) -> str:
        """Return the path of a partition directory."""
        return f"{self.path}/{self._label}={partition_id}"


class BatchTable:
    """An append-only table written in atomic batches, each partitioned by ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.schema = schema
        self._spark = spark
        self._partition_by = list(partition_by)
        self._folders = SequentialPartitions(spark, path, "batch")

    def batch_count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return self._folders.count()

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Write a batch (the next by default) and return its rows as originally committed."""
        df = df.select(columns(self.schema.names))
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        write_fn = partial(
            df.write.partitionBy(self._partition_by).parquet, mode="overwrite"
        )
        return self.read([self._folders.write(write_fn, batch)])

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batches = range(self.batch_count()) if batches is None else batches
        reader = self._spark.read.schema(self.schema)
        if batches and self._partition_by:
            reader = reader.option("basePath", self._folders.path)
        df = reader.parquet(*map(self._folders.folder, batches))
        return df.select(columns(self.schema.names))


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    ``partition_by`` lists the key columns that reads can use for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        storage_schema = StructType(
            [
                *schema,
                StructField(_DELETED_COLUMN, BooleanType()),
                StructField(_BATCH_COLUMN, LongType()),
            ]
        )
        self._changes = BatchTable(
            spark, f"{path}/changes", storage_schema, partition_by
        )
        self._compacted = BatchTable(
            spark, f"{path}/compacted", storage_schema, partition_by
        )

    def batch_count(self) -> int:
        """Return the number of committed upserts, which is also the next batch ID."""
        return self._changes.batch_count()

    def upsert(
        self,
        df: DataFrame,
        batch: int | None = None,
        delete_where: Column | None = None,
    ) -> DataFrame:
        """Insert or replace rows, one per key, or delete the keys that match ``delete_where``.

        Returns the batch's rows as stored, so downstream steps do not have to recompute them.
        """
        batch = self.batch_count() if batch is None else batch
        metadata_cols = {
            _DELETED_COLUMN: (
                F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            ),
            _BATCH_COLUMN: F.lit(batch).cast("bigint"),
        }
        committed = self._changes.append(df.withColumns(metadata_cols), batch)
        if batch + 1 >= (self._compacted.batch_count() + 1) * BATCHES_PER_COMPACTION:
            self._compacted.append(self._current(F.lit(True)))
        return committed.drop(*metadata_cols)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current row for each key, optionally filtered by a predicate on the keys."""
        return self._current(F.lit(True) if where is None else where).drop(
            _DELETED_COLUMN, _BATCH_COLUMN
        )

    def _current(self, where: Column) -> DataFrame:
        snapshot, delta_batches = self._layers()
        df = snapshot.filter(where)
        if delta_batches:
            changes = get_latest_per_key(
                self._changes.read(delta_batches).filter(where),
                self.keys,
                [_BATCH_COLUMN],
            )
            df = patch_rows(df, changes, self.keys)
        return df.filter(~F.col(_DELETED_COLUMN)).select(self._changes.schema.names)

    def _layers(self) -> tuple[DataFrame, range]:
        """Return the latest full snapshot and the IDs of the batches committed after it."""
        batches = range(self.batch_count())
        if num_snapshots := self._compacted.batch_count():
            return (
                self._compacted.read([num_snapshots - 1]),
                batches[num_snapshots * BATCHES_PER_COMPACTION :],
            )
        return self._changes.read(batches[:1]), batches[1:]
