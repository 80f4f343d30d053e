"""Track the lineage of each stored table, and rebuild a table only when its inputs have changed.

A table's inputs are landed sources, parameters, upstream tables and the code that builds it. A
source is fingerprinted by a digest of its file paths, sizes and modification times, which Spark
aggregates without opening any file. An upstream table is identified by its version, so changes
propagate to downstream tables.

Lineage is written last and describes the files that existed before the build started. A crash, or a
file that lands during the build, can therefore cause a redundant rebuild but never a missed change.
"""

import inspect
import logging
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside import storage
from airside.concurrency import run_concurrently
from airside.operators.joins import diff_snapshots, union_by_name
from airside.sources.code_digests import code_digest
from airside.sources.landing import landed_path
from airside.sources.literals import literal_table
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCE_FILES_SCHEMA = "source string, path string, bytes bigint, modified_at timestamp"

Job = Callable[..., DataFrame]


@dataclass(frozen=True)
class DerivedTable:
    """A table computed by ``build`` from the upstream tables in ``reads``, passed in that order."""

    table: str
    build: Callable[..., DataFrame]
    reads: Sequence[str]

    def rebuild(self, warehouse: Warehouse) -> DataFrame:
        """Replace the table and record the upstream versions it was built from."""
        inputs = self._inputs(warehouse)
        stored_df = warehouse.replace_table(
            self.table, self.build(*map(warehouse.read, self.reads))
        )
        warehouse.write_note(self.table, "inputs", inputs)
        return stored_df

    def catch_up(self, warehouse: Warehouse) -> str | None:
        """Rebuild the table if it is outdated. Return the reason, or None if it was up to date."""
        if reason := self.why_outdated(warehouse):
            self.rebuild(warehouse)
        return reason

    def why_outdated(
        self, warehouse: Warehouse, pending: Container[str] = ()
    ) -> str | None:
        """Return why the table is outdated, or will be once the ``pending`` tables are rebuilt."""
        pending_inputs = {
            f"table {name}": "next" for name in self.reads if name in pending
        }
        return why_outdated(
            warehouse, self.table, self._inputs(warehouse) | pending_inputs
        )

    def _inputs(self, warehouse: Warehouse) -> dict[str, Any]:
        versions = {f"table {name}": warehouse.version(name) for name in self.reads}
        return versions | {"code": code_digest(self.build)}


def stages(table: str, sources: Sequence[str]) -> Callable[[Job], Job]:
    """Decorate a job that stages ``table`` from landed ``sources`` to record lineage on each run.

    The job takes a session, the landing directory and a warehouse. Any additional parameters are
    also recorded and must be JSON values. A run without a warehouse persists nothing, so it records
    no lineage.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark, data_dir, warehouse=None, *args, **kwargs):
            if warehouse is None:
                return job(spark, data_dir, None, *args, **kwargs)
            files = list_current_source_files(spark, data_dir, sources)
            staged_df, digests = run_concurrently(
                spark,
                partial(job, spark, data_dir, warehouse, *args, **kwargs),
                partial(source_digests, files),
            )
            files.dropna().write.parquet(_get_lineage_path(warehouse, table))
            warehouse.write_note(
                table, "inputs", digests | _build_job_fingerprint(job, *args, **kwargs)
            )
            return staged_df

        wrapper.table, wrapper.sources = table, sources
        return wrapper

    return decorator


def rebuild_outdated_stages(
    jobs: Sequence[Job], warehouse: Warehouse, data_dir: str, **parameters: Any
) -> dict[str, str]:
    """Run the jobs whose tables are outdated, and return the rebuild reason for each table.

    Jobs must be decorated with :func:`stages`. Each receives only the ``parameters`` it accepts.
    """
    spark = warehouse.spark
    reasons = find_outdated_stages(jobs, warehouse, data_dir, **parameters)
    outdated_jobs = (job for job in jobs if job.table in reasons)
    runs = (
        partial(
            job, spark, data_dir, warehouse, **_filter_job_parameters(job, parameters)
        )
        for job in outdated_jobs
    )
    run_concurrently(spark, *runs)
    return reasons


def find_outdated_stages(
    jobs: Sequence[Job], warehouse: Warehouse, data_dir: str, **parameters: Any
) -> dict[str, str]:
    """Dry-run :func:`rebuild_outdated_stages`: return the tables it would rebuild and why."""
    sources = {name for job in jobs for name in job.sources}
    digests = source_digests(
        list_current_source_files(warehouse.spark, data_dir, sources)
    )
    reasons = {}
    for job in jobs:
        job_digests = {
            key: digests[key]
            for name in job.sources
            if (key := f"source {name}") in digests
        }
        inputs = job_digests | _build_job_fingerprint(
            job, **_filter_job_parameters(job, parameters)
        )
        if reason := why_outdated(warehouse, job.table, inputs):
            reasons[job.table] = reason
    return reasons


def why_outdated(
    warehouse: Warehouse, table: str, inputs: Mapping[str, Any]
) -> str | None:
    """Return why a table is outdated relative to ``inputs``, or None if it is up to date."""
    if not warehouse.has_table(table):
        reason = "absent"
    elif (recorded := warehouse.read_note(table, "inputs")) is None:
        reason = "inputs unknown"
    elif changed := [
        key for key, value in inputs.items() if (key, value) not in recorded.items()
    ]:
        reason = f"{', '.join(changed)} changed"
    else:
        return None
    log.info("Table %s is outdated: %s", table, reason)
    return reason


def list_current_source_files(
    spark: SparkSession, data_dir: str, sources: Iterable[str]
) -> DataFrame:
    """List the current files of the landed sources, using ``SOURCE_FILES_SCHEMA``.

    Each source also gets a placeholder row with a null path, so an empty directory is still listed.
    A source whose path no longer exists is treated as archived: it is omitted, and the tables built
    from it are retained.
    """
    listings = {}
    for name in sorted(sources):
        path = landed_path(data_dir, name)
        if storage.exists(spark, path):
            files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
            listings[name] = files.selectExpr(
                f"'{name}' AS source",
                "path",
                "length AS bytes",
                "modificationTime AS modified_at",
            )
        else:
            log.warning("%s is not there, so changes to it cannot be seen", path)
    placeholders_df = literal_table(
        spark, ({"source": name} for name in listings), SOURCE_FILES_SCHEMA
    )
    return union_by_name(placeholders_df, *listings.values()).coalesce(
        spark.sparkContext.defaultParallelism
    )


def source_digests(files: DataFrame) -> dict[str, str]:
    """Aggregate a listing into one digest per source, which changes when any of its files does."""
    hashes = F.xxhash64("path", "bytes", "modified_at").cast("decimal(20, 0)")
    totals = files.groupBy("source").agg(F.count("path"), F.sum(hashes))
    return {
        f"source {name}": f"{count} files, {total}"
        for name, count, total in totals.collect()
    }


def read_recorded_source_files(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the source file listing that was recorded when a staged table was built."""
    return warehouse.spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        _get_lineage_path(warehouse, table)
    )


def detect_changed_files(job: Job, warehouse: Warehouse, data_dir: str) -> DataFrame:
    """List the landed files that were inserted, updated or deleted since a job staged its table.

    ``old`` and ``new`` hold each file's size and modification time. Archived sources are excluded.
    """
    current_files = list_current_source_files(warehouse.spark, data_dir, job.sources)
    active_sources = F.broadcast(current_files.filter("path IS NULL").select("source"))
    recorded_files = read_recorded_source_files(warehouse, job.table).join(
        active_sources, "source", "left_semi"
    )
    return diff_snapshots(recorded_files, current_files.dropna(), ["source", "path"])


def _get_lineage_path(warehouse: Warehouse, table: str) -> str:
    return f"{warehouse.path('tables', table, 'sources')}/version={warehouse.version(table)}"


def _filter_job_parameters(job: Job, parameters: Mapping[str, Any]) -> dict[str, Any]:
    accepted_names = inspect.signature(job).parameters
    return {name: value for name, value in parameters.items() if name in accepted_names}


def _build_job_fingerprint(job: Job, *args: Any, **kwargs: Any) -> dict[str, Any]:
    bound = inspect.signature(job).bind(
        "session", "landing folder", "warehouse", *args, **kwargs
    )
    bound.apply_defaults()
    parameters = {
        f"parameter {name}": value for name, value in list(bound.arguments.items())[3:]
    }
    return parameters | {"code": code_digest(job)}
