"""Shared cluster storage for results that must survive executor loss."""

import re
import tempfile
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="airside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/airside/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it is not recomputed on reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics.
    """
    path = generate_temp_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether each row maps to one Parquet row, identifiable by file and row index."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.metadataOutput().isEmpty():
        return False
    while plan.nodeName() in ("Project", "Filter", "Repartition", "SubqueryAlias"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and str(plan.relation()).lower() == "parquet"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Works on any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, marker_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(marker_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
