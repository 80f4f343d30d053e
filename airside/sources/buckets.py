"""Read and write bucketed tables, so joins and aggregations on the bucket keys avoid a shuffle.

Spark keeps bucketing metadata only in its catalog. Each directory is therefore registered on read
as a uniquely named external table, so no persistent metastore is needed.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airside.functions.names import columns, quoted
from airside.storage import qualify_path


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout that hashes rows by ``keys`` into ``count`` buckets.

    Two tables join without a shuffle if their bucket counts and key types match. All rows for a key
    go to one bucket, so add a date or a salt to the keys if they may be skewed.
    """

    keys: Sequence[str]
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each bucket is written by one task as one file."""
        return df.repartition(self.count, *columns(self.keys))

    def write(self, partitioned_df: DataFrame, path: str) -> None:
        """Write the rows as bucketed Parquet files, with the bucket ID in each file name."""
        path = qualify_path(partitioned_df.sparkSession, path)
        writer = partitioned_df.write.bucketBy(self.count, *self.keys).sortBy(
            *self.keys
        )
        writer.saveAsTable(_catalog_name(path), "parquet", "overwrite", path=path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a directory written with this bucket spec by any session."""
        path = qualify_path(spark, path)
        name = _catalog_name(path)
        keys = ", ".join(map(quoted, self.keys))
        if not spark.catalog.tableExists(name):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({spark.read.parquet(path).schema.toDDL()})
                USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS
                LOCATION '{location}'"""
            )
        return spark.table(name)


def _catalog_name(path: str) -> str:
    return f"airside_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
