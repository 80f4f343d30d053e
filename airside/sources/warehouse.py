"""The warehouse directory where jobs write their tables, snapshots and rejected rows."""

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside import storage
from airside.concurrency import run_concurrently
from airside.operators.profiling import (
    PROFILE_SCHEMA,
    ProfileObserver,
    find_profile_losses,
    profile_table,
)
from airside.sources.buckets import BucketSpec
from airside.sources.database import Database
from airside.sources.files import export_sorted, read_csv, write_csv
from airside.sources.incremental import BatchTable, KeyedTable, SequentialPartitions
from airside.sources.literals import literal_table

log = logging.getLogger(__name__)


class TableShrinkageError(RuntimeError):
    """A new table version exceeds the data loss threshold, so the previous one stays current."""


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one area per output type.

    ``tables`` holds Parquet tables, ``snapshots`` CSV copies by layer, ``quarantine`` rejected
    input with the reason, ``reports`` findings, ``exports`` sorted files, and ``streams`` and
    ``runs`` checkpoints for resumable jobs. If ``database`` is set, every replaced table is also
    replaced there. Tables listed in ``buckets`` are written bucketed, and later readers pick up the
    bucketing automatically. For tables listed in ``max_loss``, a new version is rejected if the row
    count or any column's non-null count drops by more than the given fraction.
    """

    spark: SparkSession
    root: str
    database: Database | None = None
    buckets: Mapping[str, BucketSpec] = field(default_factory=dict)
    max_loss: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared temporary directory."""
        return cls(spark, storage.generate_temp_path(spark, "warehouse"))

    def path(self, *names: str) -> str:
        """Build a path under the root. Only plain names are allowed, to prevent path traversal."""
        for name in names:
            if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
                raise ValueError(f"Not a plain name: {name!r}")
        return "/".join([self.root.rstrip("/"), *names])

    def replace_table(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Replace a table, recording its profile during the write, and return the stored data."""
        buckets = buckets or self.buckets.get(name)
        # Collect metrics in the write stage, where a retried task is counted only once.
        observer = ProfileObserver(buckets.arrange(df) if buckets else df)
        validate = partial(self._refuse_losses, name, observer)
        stored_df = self._store("tables", name, observer.rows, buckets, validate)
        self.write_note(name, "profile", observer.profile())
        if self.database:
            self.database.replace_table(name, stored_df)
        return stored_df

    def read(
        self, name: str, area: str = "tables", version: int | None = None
    ) -> DataFrame:
        """Read the latest or a given version of a table, or of a dataset in another area."""
        folder = self._folder(name, area, version)
        if bucket_config := self._read_json(folder, "buckets"):
            return BucketSpec(**bucket_config).read(self.spark, folder)
        return self.spark.read.parquet(folder)

    def has_table(self, name: str) -> bool:
        """Return whether a versioned table exists."""
        return self.version(name) is not None

    def version(self, name: str) -> int | None:
        """Return a table's latest version number, or None if it has no versions."""
        count = self._versions("tables", name).count()
        return count - 1 if count else None

    def profile(self, name: str) -> DataFrame:
        """Return a table's columns, types and null counts, scanning only if no profile is saved."""
        if saved_profile := self.read_note(name, "profile"):
            return literal_table(self.spark, saved_profile, PROFILE_SCHEMA)
        return profile_table(self.read(name))

    def row_count(self, name: str) -> int:
        """Return a table's row count, using its saved profile if available."""
        saved_profile = self.read_note(name, "profile")
        return (
            saved_profile[0]["row_count"] if saved_profile else self.read(name).count()
        )

    def write_note(self, name: str, key: str, value: Any) -> None:
        """Attach small JSON metadata to a table's latest version. New versions don't inherit it."""
        self._write_json(self._folder(name), key, value)

    def read_note(self, name: str, key: str) -> Any:
        """Return the metadata stored under ``key`` for a table's latest version, or None."""
        return self._read_json(self._folder(name), key)

    def latest_note(self, name: str, key: str) -> Any:
        """Return the most recent metadata stored under ``key`` in any table version, or None."""
        versions = reversed(range(self._versions("tables", name).count()))
        values = (
            self._read_json(self._folder(name, version=version), key)
            for version in versions
        )
        return next((value for value in values if value is not None), None)

    def stage(
        self, name: str, df: DataFrame, rejected_df: DataFrame | None = None
    ) -> DataFrame:
        """Replace a cleaned table and its staged snapshot, and quarantine the rejected rows."""

        def publish() -> DataFrame:
            stored_df = self.replace_table(name, df)
            self.snapshot("staged", name, stored_df)
            return stored_df

        if rejected_df is None:
            return publish()
        return run_concurrently(
            self.spark, publish, partial(self.quarantine, name, rejected_df)
        )[0]

    def snapshot(self, layer: str, name: str, df: DataFrame) -> None:
        """Replace a table's CSV snapshot in the given layer. Staged snapshots are gzipped."""
        path = self.path("snapshots", layer, name)
        write_csv(df, path, mode="overwrite", gzip=layer == "staged")
        log.info("Replaced %s", path)

    def read_snapshot(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """Read a snapshot. Empty strings become null, and all other values round-trip unchanged."""
        return read_csv(
            self.spark, self.path("snapshots", layer, name), schema, lineSep="\n"
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Replace a job's quarantined rows, each of which includes its rejection ``reason``."""
        return self._store("quarantine", name, rejected_df)

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Replace a report that a job writes alongside its main output."""
        return self._store("reports", name, report_df)

    def export(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Replace a sorted export and return it with each row's ``sort_pos``."""
        return export_sorted(df, order_by, self.path("exports", name), mode="overwrite")

    def batch_table(
        self, name: str, schema: StructType | str, area: str = "tables"
    ) -> BatchTable:
        """Open a table that supports incremental batch appends."""
        return BatchTable(self.spark, self.path(area, name), _parse_schema(schema))

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open a table that supports upserts by key."""
        path = self.path("tables", name)
        return KeyedTable(self.spark, path, _parse_schema(schema), keys, partition_by)

    def run_steps(
        self,
        run_id: str,
        steps: Mapping[str, Callable[[], object]],
        limit: int | None = None,
    ) -> list[str]:
        """Execute a run's pending steps, which must be independent, and return their names.

        Each step writes a marker on success, so calling this again with the same ``run_id``
        resumes a stopped or failed run. With ``limit``, the run stops after that many steps.
        """

        def run_step(name: str) -> None:
            steps[name]()
            storage.touch(self.spark, self.path("runs", run_id, name))

        pending = [
            name
            for name in steps
            if not storage.exists(self.spark, self.path("runs", run_id, name))
        ][:limit]
        log.info("Run %s: starting %s", run_id, ", ".join(pending) or "nothing")
        run_concurrently(self.spark, *(partial(run_step, name) for name in pending))
        return pending

    def _refuse_losses(self, name: str, observer: ProfileObserver) -> None:
        baseline = name in self.max_loss and self.latest_note(name, "profile")
        if baseline and (
            losses := find_profile_losses(
                baseline, observer.profile(), self.max_loss[name]
            )
        ):
            raise TableShrinkageError(
                f"Table {name} would keep only {', '.join(losses)}"
            )

    def _store(
        self,
        area: str,
        name: str,
        df: DataFrame,
        buckets: BucketSpec | None = None,
        validate: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Write a new version. The previous one stays current until the new one is committed."""

        def write_version(folder: str) -> None:
            if buckets:
                buckets.write(df, folder)
                self._write_json(folder, "buckets", asdict(buckets))
            else:
                df.write.parquet(folder, mode="overwrite", compression="zstd")
            if validate:
                validate()

        versions = self._versions(area, name)
        folder = versions.folder(versions.write(write_version))
        log.info("Wrote %s", folder)
        if buckets:
            return buckets.read(self.spark, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _folder(
        self, name: str, area: str = "tables", version: int | None = None
    ) -> str:
        versions = self._versions(area, name)
        if not (count := versions.count()):
            raise FileNotFoundError(f"Nothing has been written to {versions.path}")
        version = count - 1 if version is None else version
        if not 0 <= version < count:
            raise FileNotFoundError(
                f"{versions.path} has no complete version {version}"
            )
        return versions.folder(version)

    def _write_json(self, folder: str, key: str, value: Any) -> None:
        storage.write_text(
            self.spark, f"{folder}/_{key}.json", json.dumps(value, indent=1)
        )

    def _read_json(self, folder: str, key: str) -> Any:
        return json.loads(
            storage.read_text(self.spark, f"{folder}/_{key}.json") or "null"
        )

    def _versions(self, area: str, name: str) -> SequentialPartitions:
        return SequentialPartitions(self.spark, self.path(area, name), "version")


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
