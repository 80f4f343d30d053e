"""Read and replace the tables of a SQL database over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StringType, StructType

from airside.functions.names import column, unique_column_name
from airside.operators.projections import nan_to_null
from airside.storage import checkpoint, is_local

log = logging.getLogger(__name__)

# Approximate number of keys sampled per connection to compute partition bounds for reads.
SAMPLES_PER_CONNECTION = 500

_NESTED_TYPES = (ArrayType, MapType, StructType)
_JDBC_BATCH_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options``, including ``user`` and ``password``, are passed to Spark.

    Uses the MySQL, MariaDB or Derby dialect if the URL specifies one, and PostgreSQL otherwise.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Open an empty in-memory Derby database that is visible only to this process."""
        if not is_local(spark):
            raise RuntimeError(
                "On a cluster, pass a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Replace a table's schema and data. NaN is stored as null, and nested values as JSON.

        Rows are loaded into a staging table, which is swapped in atomically once it is complete.
        Until then, or if anything fails, readers see the old table.
        """
        nested_cols = (
            f.name for f in df.schema if isinstance(f.dataType, _NESTED_TYPES)
        )
        json_cols = {col_name: F.to_json(column(col_name)) for col_name in nested_cols}
        partitioned_df = checkpoint(
            nan_to_null(df).withColumns(json_cols).repartition(self.max_connections)
        )
        staging = _generate_staging_table_name(name)
        try:
            self._load(staging, partitioned_df)
            self._swap(staging, name)
        finally:
            if self.has_table(staging):
                self._execute(f"DROP TABLE {staging}")

    def has_table(self, name: str) -> bool:
        """Return whether a table exists and is readable."""
        with self._transaction() as statement:
            try:
                return statement.execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
            except Py4JJavaError:
                return False

    def read_table(self, name: str, partition_col: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on an integer or string column.

        The bounds are quantiles of a sample, so partitions are balanced however keys are spaced.
        The database samples and sorts in one query, so the bounds follow its own collation.
        """
        key, dtype = (
            self._quoted(partition_col),
            self._read(name).schema[partition_col].dataType,
        )
        if not isinstance(dtype, IntegralType | StringType):
            raise TypeError(
                f"Cannot share out rows by {partition_col}, a {dtype.simpleString()}"
            )
        if self._is_derby and isinstance(dtype, StringType):
            # Derby stores strings as CLOBs, which cannot be compared.
            key = f"CAST({key} AS VARCHAR(1000))"
        if not (bounds := self._cuts(name, key)):
            return self._read(name)
        inner_ranges = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        ranges = [
            f"{key} IS NULL OR {key} < {bounds[0]}",
            *inner_ranges,
            f"{key} >= {bounds[-1]}",
        ]
        return self._read(name, predicates=ranges)

    def read_tables(self, manifest: Mapping[str, str]) -> dict[str, DataFrame]:
        """Read every table in a manifest that maps table names to partition columns."""
        return {
            name: self.read_table(name, partition_col)
            for name, partition_col in manifest.items()
        }

    def _load(self, table: str, df: DataFrame) -> None:
        """Create a table holding each partition of ``df`` exactly once. Partitions must be stable.

        A task that is retried after committing inserts duplicate rows. Rows are therefore tagged
        with their partition and task attempt, and one complete attempt per partition is kept.
        """
        num_partitions = self.max_connections
        tag_col = "load" + unique_column_name("attempt", df)

        @F.arrow_udf("bigint")
        def get_attempt_tag(partition_ids: pa.Array) -> pa.Array:
            task = TaskContext.get()
            return pa.repeat(
                task.taskAttemptId() * num_partitions + task.partitionId(),
                len(partition_ids),
            )

        tagged = df.withColumn(tag_col, get_attempt_tag(F.spark_partition_id()))
        properties = (
            _JDBC_BATCH_OPTIONS | self.options | {"numPartitions": str(num_partitions)}
        )
        tagged.write.jdbc(self.url, table, mode="errorifexists", properties=properties)

        tag_col = self._quoted(tag_col)
        expected_counts = dict(df.groupBy(F.spark_partition_id()).count().collect())
        loaded_counts = self._fetch(
            f"SELECT {tag_col}, COUNT(*) AS n FROM {table} GROUP BY {tag_col}"
        )
        valid_tags = {
            tag % num_partitions: tag
            for tag, n in loaded_counts
            if n == expected_counts[tag % num_partitions]
        }
        if valid_tags.keys() != expected_counts.keys():
            raise RuntimeError(
                f"Partitions {sorted(expected_counts.keys() - valid_tags)} did not arrive whole"
            )
        duplicate_tags = [
            tag for tag, _ in loaded_counts if tag not in valid_tags.values()
        ]
        if duplicate_tags:
            log.warning(
                "Removing the rows of %d repeated task attempts", len(duplicate_tags)
            )
            self._execute(
                f"DELETE FROM {table} WHERE {tag_col} IN ({', '.join(map(str, duplicate_tags))})"
            )
        self._execute(f"ALTER TABLE {table} DROP COLUMN {tag_col}")

    def _swap(self, staging: str, name: str) -> None:
        exists = self.has_table(name)
        unqualified_name = name.rpartition(".")[2]
        if self._is_mysql:
            # MySQL auto-commits each DDL statement, but can rename several tables atomically.
            backup = _generate_staging_table_name(name)
            self._execute(
                f"RENAME TABLE {f'{name} TO {backup}, ' * exists}{staging} TO {name}"
            )
            self._execute(f"DROP TABLE IF EXISTS {backup}")
            return
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        self._execute(
            *[f"DROP TABLE {name}"] * exists,
            rename_sql.format(staging, unqualified_name),
        )

    def _cuts(self, table: str, key: str) -> list[str]:
        num_partitions = self.max_connections
        sample_size = SAMPLES_PER_CONNECTION * num_partitions
        random_sql = "RAND()" if self._is_mysql else "RANDOM()"
        # A subquery's ORDER BY may be ignored without a limit, so set one well above the sample size.
        limit = (
            f"LIMIT {2 * sample_size}"
            if self._is_mysql
            else f"FETCH FIRST {2 * sample_size} ROWS ONLY"
        )
        sample = self._fetch(
            f"""SELECT {key} AS cut FROM {table} WHERE {key} IS NOT NULL
            AND {random_sql} * (SELECT COUNT(*) FROM {table}) < {sample_size} ORDER BY 1 {limit}"""
        )
        indices = sorted(
            {i * len(sample) // num_partitions for i in range(num_partitions)} - {0}
        )
        return [
            self._literal(bound)
            for (bound,) in dict.fromkeys(sample[i] for i in indices)
        ]

    def _read(self, table: str, **partitioning) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            table,
            properties=_JDBC_BATCH_OPTIONS | self.options,
            **partitioning,
        )

    def _fetch(self, query: str) -> list[tuple]:
        return self._read(f"({query}) fetched").collect()

    def _execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)
            statement.getConnection().commit()

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement and roll back any uncommitted changes on exit."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            finally:
                connection.rollback()

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    def _quoted(self, name: str) -> str:
        quote = "`" if self._is_mysql else '"'
        return quote + name.replace(quote, quote * 2) + quote

    def _literal(self, value: str | int) -> str:
        if isinstance(value, int):
            return str(value)
        # Use a hex literal, because backslash escaping in MySQL depends on a server setting.
        if self._is_mysql:
            return f"_utf8mb4 X'{value.encode().hex()}'"
        return "'" + value.replace("'", "''") + "'"


def _generate_staging_table_name(table: str) -> str:
    """Generate a unique staging table name in the same schema as ``table``."""
    schema, dot, _ = table.rpartition(".")
    return f"{schema}{dot}staging_{uuid.uuid4().hex}"
