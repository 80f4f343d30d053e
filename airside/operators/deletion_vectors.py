"""Drop rows by key from a stored table without shuffling it, for any number of keys.

Only the key columns, file path and row index are joined to the keys to delete. Matches are packed
into per-file bit vectors, using about one bit per table row, and the scan skips rows whose bits
are set. If the vectors are too large for one broadcast, they are applied in multiple passes, each
reading a disjoint subset of the files.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, columns, unique_column_name
from airside.operators.aggregates import total
from airside.storage import is_parquet_scan, materialize, generate_temp_path

# Each vector covers this many consecutive rows of a file. Ranges without deletions have no vector.
VECTOR_ROWS = 1024

# Each pass broadcasts at most this many vectors (about 300 bytes each), plus those of one file.
VECTORS_PER_PASS = 200_000

_WORDS_PER_VECTOR = VECTOR_ROWS // 64


@dataclass(frozen=True)
class DeletionVectors:
    """A stored ``table`` and its deletion ``vectors`` (``file``, ``stretch``, ``bits``)."""

    table: DataFrame
    vectors: DataFrame

    @classmethod
    def of_listed(
        cls, table: DataFrame, deletes_df: DataFrame, keys: Sequence[ColumnOrName]
    ) -> "DeletionVectors":
        """Mark rows whose keys appear at least once in ``deletes_df``. Null keys never match.

        A key may be an aliased expression over the table. A table that is not a plain Parquet scan
        is materialised first, so that each row has a file path and row index.
        """
        table = table if is_parquet_scan(table) else materialize(table, "rows")
        join_keys = table.select(columns(keys)).columns
        position_column = unique_column_name("place", table, deletes_df)
        positions = table.select(*columns(keys), _place(table).alias(position_column))
        matches = positions.join(
            deletes_df.select(columns(join_keys)).distinct(), join_keys, "left_semi"
        )
        words = (
            f"bit_or(if(word = {word}, shiftleft(1L, bit), 0L))"
            for word in range(_WORDS_PER_VECTOR)
        )
        vectors = matches.select(f"{position_column}.*").groupBy("file", "stretch")
        packed = vectors.agg(F.expr(f"array({', '.join(words)}) AS bits"))
        return cls(table, materialize(packed, "deletion-vectors"))

    @classmethod
    def of_any(cls, table: DataFrame, vectors: DataFrame) -> "DeletionVectors":
        """Merge a union of deletion vector sets with a bitwise OR."""
        words = (F.bit_or(F.col("bits")[word]) for word in range(_WORDS_PER_VECTOR))
        return cls(
            table, vectors.groupBy("file", "stretch").agg(F.array(*words).alias("bits"))
        )

    def count(self) -> int:
        """Count the rows marked for deletion without scanning the table."""
        words = self.vectors.select(F.explode("bits").alias("word"))
        return words.agg(total(F.bit_count("word"))).first()[0]

    def remaining(self) -> DataFrame:
        """Return the rows not marked for deletion."""
        return self._rows(marked=False)

    def deleted(self) -> DataFrame:
        """Return the rows marked for deletion."""
        return self._rows(marked=True)

    def _rows(self, marked: bool) -> DataFrame:
        n_passes = self._waves()
        if n_passes == 1:
            return _filter_by_vectors(self.table, self.vectors, marked)
        # Write the passes sequentially so that only one broadcast is built at a time.
        spark = self.table.sparkSession
        file = self.table.metadataColumn("_metadata")["file_path"]
        temp_dir = generate_temp_path(spark, "waves")
        for pass_index in range(n_passes):
            rows = self.table.filter(_pass_index(file, n_passes) == pass_index)
            vectors = self.vectors.filter(
                _pass_index(F.col("file"), n_passes) == pass_index
            )
            _filter_by_vectors(rows, vectors, marked).write.parquet(
                f"{temp_dir}/{pass_index}"
            )
        return spark.read.schema(self.table.schema).parquet(
            temp_dir, recursiveFileLookup=True
        )

    def _waves(self) -> int:
        """Find a pass count at which the largest pass fits within the broadcast limit."""
        n_passes = math.ceil(self.vectors.count() / VECTORS_PER_PASS)
        if n_passes <= 1:
            return 1
        vectors_per_file = self.vectors.groupBy("file").count()
        load_without_largest = F.expr("sum(count) - max(count) AS load")
        while True:
            loads = vectors_per_file.groupBy(_pass_index(F.col("file"), n_passes)).agg(
                load_without_largest
            )
            if loads.filter(F.col("load") > VECTORS_PER_PASS).isEmpty():
                return n_passes
            n_passes *= 2


def _filter_by_vectors(table: DataFrame, vectors: DataFrame, marked: bool) -> DataFrame:
    position_column = unique_column_name("place", table)
    vector_column = unique_column_name("vector", table)
    position = F.col(position_column)
    vector = F.col(vector_column)
    joined = table.withColumn(position_column, _place(table)).join(
        F.broadcast(vectors.select(F.struct("*").alias(vector_column))),
        [position["file"] == vector["file"], position["stretch"] == vector["stretch"]],
        "left",
    )
    is_marked = F.getbit(
        F.get(vector["bits"], position["word"]), position["bit"]
    ).eqNullSafe(1)
    return joined.filter(is_marked if marked else ~is_marked).drop(
        position_column, vector_column
    )


def _place(table: DataFrame) -> Column:
    metadata = table.metadataColumn("_metadata")
    index = metadata["row_index"]
    return F.struct(
        metadata["file_path"].alias("file"),
        F.floor(index / VECTOR_ROWS).alias("stretch"),
        (F.shiftright(index, 6) % _WORDS_PER_VECTOR).cast("int").alias("word"),
        (index % 64).cast("int").alias("bit"),
    )


def _pass_index(file: Column, n_passes: int) -> Column:
    return F.pmod(F.xxhash64(file), n_passes)
