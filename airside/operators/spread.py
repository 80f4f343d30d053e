"""Repartition by key into bounded partitions, so chained per-key transforms shuffle only once.

By default, Spark reshuffles whenever a step groups by fewer columns than the previous one. It also
holds all groups of an input split in memory, and sizes tasks by compressed bytes, which are a poor
proxy for row count in a repetitive feed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.names import columns
from airside.operators.bundles import pack_rows, unpack_rows

# Target row count per task. A key with more rows than this is treated as a hot key.
ROWS_PER_TASK = 500_000

# Spark's default bypass merge threshold: up to this many partitions, shuffle rows are written
# directly. Above it, Spark buffers each input split in memory and spills if it does not fit.
UNBUFFERED_TASKS = 200
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"


def get_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the number of tasks for a row count, or None if the rows fit in a single task."""
    if rows <= ROWS_PER_TASK:
        return None
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class Spread:
    """A partitioning strategy: the partition count (``tasks``) and hot key hashes (``crowded``).

    It affects only partitioning, never the result. If ``tasks`` is None, Spark's defaults apply.
    Above the bypass merge threshold, rows with equal ``labels`` are packed into bundles for the
    shuffle. ``labels`` must include the keys. Bundling blocks pushdown of downstream filters.
    """

    keys: Sequence[str] = ()
    tasks: int | None = None
    crowded: Sequence[int] = ()
    labels: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], labels: Sequence[str] = ()
    ) -> "Spread":
        """Derive a strategy from one scan of the keys. There are fewer hot keys than tasks."""
        key_counts = df.groupBy(_key_hash(keys).alias("key")).count()
        hot_key = F.when(F.col("count") > ROWS_PER_TASK, F.col("key"))
        row_counts = dict(key_counts.groupBy(hot_key).sum("count").collect())
        num_tasks = get_task_count(df.sparkSession, sum(row_counts.values()))
        return cls(keys, num_tasks, sorted(row_counts.keys() - {None}), labels)

    def apply(
        self,
        transform: Callable[[DataFrame], DataFrame],
        *dfs: DataFrame,
        ungathered: Callable[..., DataFrame] | None = None,
    ) -> DataFrame:
        """Union the inputs, repartition by key and apply a per-key ``transform``.

        Hot keys and small inputs skip the union and repartition and are passed to ``ungathered``,
        which must return the same result for keys of any size. It defaults to ``transform``.
        """
        ungathered = ungathered or transform
        if self.tasks is None:
            return ungathered(*dfs)
        combined_df, *other_dfs = dfs
        for other_df in other_dfs:
            combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
        if not self.crowded:
            return transform(self._deal_keys(combined_df))
        is_hot_key = self._is_crowded()
        hot_key_result = ungathered(*(df.filter(is_hot_key) for df in dfs))
        return transform(self._deal_keys(combined_df.filter(~is_hot_key))).unionByName(
            hot_key_result
        )

    def gather(
        self, rows: DataFrame, shrink: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition by key, first reducing hot keys with ``shrink`` so each fits in one task."""
        if self.crowded:
            is_hot_key = self._is_crowded()
            rows = rows.filter(~is_hot_key).unionByName(shrink(rows.filter(is_hot_key)))
        return self._deal_keys(rows)

    def deal(self, rows: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Repartition by ``cols`` ahead of a join or aggregation on them, if ``tasks`` is set."""
        return (
            rows if self.tasks is None else rows.repartition(self.tasks, *columns(cols))
        )

    def _deal_keys(self, rows: DataFrame) -> DataFrame:
        bypass_threshold = rows.sparkSession.conf.get(
            _BYPASS_MERGE_THRESHOLD_KEY, str(UNBUFFERED_TASKS)
        )
        if not self.labels or self.tasks is None or self.tasks <= int(bypass_threshold):
            return self.deal(rows, self.keys)
        packed_df = self.deal(pack_rows(rows, self.labels), self.keys)
        return unpack_rows(packed_df, self.labels).select(columns(rows.columns))

    def _is_crowded(self) -> Column:
        return _key_hash(self.keys).isin(*self.crowded)


# For tables where an extra scan to count keys would be too expensive.
DEFAULT_PARTITIONING = Spread()


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*columns(keys))
