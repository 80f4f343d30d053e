"""Soft-delete and restore rows of a Parquet table without rewriting its files.

Deleted rows are recorded in deletion vectors, stored in the warehouse by reason. An expensive
check therefore runs only once, and later reads skip the rows it flagged without a shuffle.

Deletion vectors refer to row positions, so each is stored with its file's size and modification
time. Files may be added or removed, but vectors for an overwritten file are rejected because they
would delete the wrong rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.operators.deletion_vectors import DeletionVectors
from airside.operators.joins import union_by_name
from airside.sources.literals import literal_table
from airside.sources.warehouse import Warehouse

DELETION_VECTOR_SCHEMA = """reason string, file string, bytes bigint, modified_at timestamp, stretch bigint,
    bits array<bigint>"""


class StaleDeletionVectorError(RuntimeError):
    """A file was overwritten after some of its rows were soft-deleted."""


@dataclass(frozen=True)
class Withdrawals:
    """Soft deletes for the table at ``path``, stored in the quarantine area under ``name``."""

    warehouse: Warehouse
    name: str
    path: str
    schema: str | None = None

    def withdraw(
        self, deletes_by_reason: Mapping[str, DataFrame], keys: Sequence[str]
    ) -> None:
        """Soft-delete the rows matching each reason's keys, replacing its previous vectors.

        All reasons are applied atomically. A row can be deleted for several reasons, null keys
        never match, and rows that arrive later are not affected.
        """
        files, table = self._files(), self._table()

        def build_vectors(reason: str) -> DataFrame:
            vectors = DeletionVectors.of_listed(
                table, deletes_by_reason[reason], keys
            ).vectors
            return vectors.join(files, "file").withColumn("reason", F.lit(reason))

        new_vectors = run_concurrently(
            table.sparkSession,
            *(partial(build_vectors, reason) for reason in deletes_by_reason),
        )
        self.warehouse.quarantine(
            self.name, union_by_name(self._marks_but(*deletes_by_reason), *new_vectors)
        )

    def restore(self, *reasons: str) -> None:
        """Undo the deletes for ``reasons``. A row is restored once no reason applies to it."""
        self.warehouse.quarantine(self.name, self._marks_but(*reasons))

    def remaining(self) -> DataFrame:
        """Read the table, excluding soft-deleted rows."""
        return self._vectors(self._marks()).remaining()

    def withdrawn(self, reason: str) -> DataFrame:
        """Read the rows soft-deleted for ``reason``, even if other reasons also apply."""
        return self._vectors(self._marks().filter(F.col("reason") == reason)).deleted()

    def _vectors(self, stored_vectors: DataFrame) -> DeletionVectors:
        table, files = self._table(), self._files()
        stored_metadata = stored_vectors.select("reason", *files.columns).distinct()
        changed_files = stored_metadata.join(files, files.columns, "left_anti").join(
            files, "file", "left_semi"
        )
        if stale := changed_files.first():
            raise StaleDeletionVectorError(
                f"{stale.file} has changed; withdraw {stale.reason!r} again"
            )
        return DeletionVectors.of_any(table, stored_vectors)

    def _marks(self) -> DataFrame:
        try:
            return self.warehouse.read(self.name, "quarantine")
        except FileNotFoundError:
            return literal_table(self.warehouse.spark, [], DELETION_VECTOR_SCHEMA)

    def _marks_but(self, *reasons: str) -> DataFrame:
        return self._marks().filter(~F.col("reason").isin(list(reasons)))

    def _table(self) -> DataFrame:
        return self.warehouse.spark.read.load(self.path, "parquet", self.schema)

    def _files(self) -> DataFrame:
        listing = self.warehouse.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return listing.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_size AS bytes",
            "_metadata.file_modification_time AS modified_at",
        )
