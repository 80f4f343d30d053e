"""Compute row numbers, prefix sums and forward fills without a window over a whole table or key.

Ordered rows are first split into contiguous blocks of similar size (:func:`order_by_id`,
:func:`order_by_columns`). Each block is aggregated, and the aggregate of all preceding blocks is
prepended to its window as one extra row. The block aggregates form another ordered table, which is
processed recursively until it fits in one block. The number of blocks depends on the task count,
not on the id values.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column, columns
from airside.operators.joins import union_by_name
from airside.operators.spread import get_task_count
from airside.storage import checkpoint

# Blocks are hash-partitioned, so each task needs several of them to balance the load.
BLOCKS_PER_TASK = 8

# Number of ids sampled per block to estimate the block boundaries.
SAMPLES_PER_BLOCK = 20

# The aggregates of 2 ** SUMMARY_BITS blocks form one block at the next level.
SUMMARY_BITS = 12

# Largest per-key row limit that Spark applies map-side, before the shuffle.
MAP_SIDE_LIMIT = 1000

_BLOCK = "_block"
_POSITION = "_position"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame split into blocks 0 to ``last_block`` in ascending ``order_by`` order.

    ``tasks`` is the number of partitions to distribute the blocks over. If None, Spark chooses.
    """

    rows: DataFrame
    order_by: Sequence[Column]
    last_block: int
    tasks: int | None = None


@dataclass(frozen=True)
class _RunningAggregate:
    """A running window aggregate and its per-block equivalent, which also takes the sort key."""

    running: Callable[[Column], Column]
    per_block: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(F.sum, lambda value, _: F.sum(value))
_LAST_NON_NULL = _RunningAggregate(
    lambda value: F.last(value, ignorenulls=True),
    lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
)


def compute_id_bounds(
    df: DataFrame, id_column: str, row_count: int | None = None
) -> list[int]:
    """Return ascending id boundaries that split a DataFrame into blocks of similar size.

    The boundaries are deterministic for a given input, so their generated code is compiled only
    once. Pass ``row_count``, if known, to avoid a count.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, get_task_count(spark, row_count) or 1)
    num_blocks = 1 << (BLOCKS_PER_TASK * num_tasks - 1).bit_length()
    sample_size = SAMPLES_PER_BLOCK * num_blocks
    # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
    sample_df = df.select(column(id_column)).sample(
        fraction=sample_size / max(sample_size, row_count), seed=0
    )
    ids = sample_df.toArrow()[0].drop_null().sort()
    return [
        ids[block * len(ids) // num_blocks].as_py()
        for block in range(1, num_blocks)
        if len(ids)
    ]


def with_block_index(
    df: DataFrame, id_column: str, bounds: list[int], output_column: str
) -> DataFrame:
    """Add each row's block index by binary search over the :func:`compute_id_bounds` boundaries."""
    df = df.withColumns({_POSITION: column(id_column), _BLOCK: F.lit(0)})
    step = (len(bounds) + 1) // 2
    while step:
        pivot = (
            f"from_json('{bounds[step - 1 :: 2 * step]}', 'array<bigint>')[{_BLOCK}]"
        )
        df = df.withColumn(
            _BLOCK, F.expr(f"2 * {_BLOCK} + if({_POSITION} >= {pivot}, 1, 0)")
        )
        step //= 2
    return df.drop(_POSITION).withColumnRenamed(_BLOCK, output_column)


def repartition_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Range-partition rows by ascending id, scanning only the id column to find the boundaries."""
    bounds = compute_id_bounds(df, id_column)
    num_partitions = max(1, (len(bounds) + 1) // BLOCKS_PER_TASK)
    partition_id = F.expr(f"int({_BLOCK} DIV {BLOCKS_PER_TASK})")
    return (
        with_block_index(df, id_column, bounds, _BLOCK)
        .repartitionById(num_partitions, partition_id)
        .drop(_BLOCK)
    )


def order_by_id(
    df: DataFrame, id_column: str, *then_by: str, spread_like: DataFrame | None = None
) -> OrderedRows:
    """Order rows by a non-null, possibly sparse integer id, without a sort or checkpoint.

    The ids are scanned eagerly. Pass ``spread_like`` to scan a cheaper DataFrame with a similar id
    distribution instead.
    """
    reference_df = df if spread_like is None else spread_like
    row_count = reference_df.count()
    bounds = compute_id_bounds(reference_df, id_column, row_count)
    indexed_df = with_block_index(df, id_column, bounds, _BLOCK)
    num_tasks = get_task_count(df.sparkSession, row_count)
    return OrderedRows(
        indexed_df, columns([id_column, *then_by]), len(bounds), num_tasks
    )


def order_by_columns(df: DataFrame, *order_by: ColumnOrName) -> OrderedRows:
    """Order rows by columns of any type that together form a unique key, with nulls first.

    Each block is a range partition. The result is checkpointed because the boundaries are sampled.
    """
    partitioned_df = df.repartitionByRange(*columns(order_by))
    indexed_df = checkpoint(partitioned_df.withColumn(_BLOCK, F.spark_partition_id()))
    return OrderedRows(
        indexed_df, columns(order_by), indexed_df.rdd.getNumPartitions() - 1
    )


def with_row_numbers(
    ordered: OrderedRows, keys_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add consecutive zero-based row numbers. All output columns share one shuffle of the rows.

    ``keys_by_column`` maps each new column to its partition keys; empty keys number rows globally.
    """
    ones_df = ordered.rows.withColumns(
        dict.fromkeys(keys_by_column, F.lit(1).cast("bigint"))
    )
    return with_exclusive_prefix_sums(replace(ordered, rows=ones_df), keys_by_column)


def with_exclusive_prefix_sums(
    ordered: OrderedRows, keys_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each given column with its sum over preceding rows with the same partition keys."""
    sums_df = _accumulate(ordered, keys_by_column, _SUM, last_row=-1)
    return sums_df.withColumns(
        {name: F.coalesce(column(name), F.lit(0)) for name in keys_by_column}
    )


def forward_fill(
    ordered: OrderedRows, names: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls within each key. Leading nulls are preserved."""
    return _accumulate(ordered, dict.fromkeys(names, keys), _LAST_NON_NULL, last_row=0)


def with_previous_non_null(
    ordered: OrderedRows, names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Replace each value with the last non-null value from preceding rows with the same key."""
    return _accumulate(ordered, dict.fromkeys(names, keys), _LAST_NON_NULL, last_row=-1)


def rank_distinct_values(
    df: DataFrame, value_column: str, rank_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank distinct values within each key as 1 plus the number of rows with a lower value."""
    counts_df = df.groupBy(columns([*keys, value_column])).agg(
        F.count("*").alias(rank_column)
    )
    prefix_sums_df = with_exclusive_prefix_sums(
        order_by_columns(counts_df, *keys, value_column), {rank_column: keys}
    )
    return prefix_sums_df.withColumn(rank_column, column(rank_column) + 1)


def slice_rows(
    df: DataFrame, keys: Sequence[str], id_column: str, start: int, stop: int
) -> DataFrame:
    """Add a zero-based ``row_pos`` per key in id order, and keep the rows in ``[start, stop)``."""
    if stop <= MAP_SIDE_LIMIT:
        id_window = Window.partitionBy(columns(keys)).orderBy(column(id_column))
        numbered_df = (
            df.withColumn("row_pos", F.row_number().over(id_window))
            .filter(F.col("row_pos") <= stop)
            .withColumn("row_pos", F.col("row_pos").cast("bigint") - 1)
        )
    else:
        numbered_df = with_row_numbers(order_by_id(df, id_column), {"row_pos": keys})
    return numbered_df.filter(F.col("row_pos").between(start, stop - 1))


def _accumulate(
    ordered: OrderedRows,
    keys_by_column: Mapping[str, Sequence[str]],
    aggregate: _RunningAggregate,
    last_row: int,
) -> DataFrame:
    """Replace each given column with its running aggregate up to frame offset ``last_row``."""
    df = ordered.rows.withColumn(_IS_ROW, F.lit(True))
    if ordered.last_block > 0:
        # Aggregate columns that share partition keys in a single scan.
        names_by_keys = defaultdict(list)
        for name, keys in keys_by_column.items():
            names_by_keys[tuple(keys)].append(name)
        prefix_dfs = (
            _compute_block_prefixes(ordered, names_by_keys[keys], keys, aggregate)
            for keys in names_by_keys
        )
        df = union_by_name(df, *prefix_dfs, widen=True)
    running_aggs = {
        name: aggregate.running(column(name)).over(
            Window.partitionBy(columns([_BLOCK, *keys]))
            .orderBy(_IS_ROW, *ordered.order_by)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        for name, keys in keys_by_column.items()
    }
    shared_keys = sorted(set.intersection(*map(set, keys_by_column.values())))
    partition_cols = columns([_BLOCK, *shared_keys])
    partitioned_df = (
        df.repartition(ordered.tasks, *partition_cols)
        if ordered.tasks
        else df.repartition(*partition_cols)
    )
    return (
        partitioned_df.withColumns(running_aggs).filter(_IS_ROW).drop(_BLOCK, _IS_ROW)
    )


def _compute_block_prefixes(
    ordered: OrderedRows,
    names: Sequence[str],
    keys: Sequence[str],
    aggregate: _RunningAggregate,
) -> DataFrame:
    """For each block and key, aggregate that key's rows across all preceding blocks."""
    block_aggs_df = ordered.rows.groupBy(
        F.col(_BLOCK).alias(_POSITION), *columns(keys)
    ).agg(
        *(
            aggregate.per_block(column(name), F.struct(*ordered.order_by)).alias(name)
            for name in names
        )
    )
    next_level_df = block_aggs_df.withColumn(
        _BLOCK, F.shiftright(_POSITION, SUMMARY_BITS)
    )
    ordered_aggs = OrderedRows(
        next_level_df, [F.col(_POSITION)], ordered.last_block >> SUMMARY_BITS
    )
    prefixes_df = _accumulate(
        ordered_aggs, dict.fromkeys(names, keys), aggregate, last_row=-1
    )
    return prefixes_df.withColumnRenamed(_POSITION, _BLOCK)
