import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from airside.operators import ordering
from tests.support.plans import executed_nodes, get_output_row_counts

SCHEMA = pa.schema({"id": pa.int64(), "key": pa.string(), "value": pa.int64()})

tables = st.dictionaries(
    st.integers(-40_000, 40_000) | st.integers(-(2**63), 2**63 - 1),
    st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 9)),
    min_size=8,
    max_size=40,
)
few_examples = settings(max_examples=3, deadline=None, derandomize=True, database=None)


def make_df(spark, rows_by_id):
    records = [
        dict(zip(SCHEMA.names, (row_id, *row))) for row_id, row in rows_by_id.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def test_row_numbering_spreads_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(300_000).selectExpr("id", "'hot' AS key")
    numbered_df = ordering.with_row_numbers(
        ordering.order_by_id(df, "id"), {"position": ["key"]}
    )
    checked_df = numbered_df.selectExpr(
        "position = id AS is_right", "spark_partition_id() AS task"
    )
    partition_counts = checked_df.groupBy("is_right", "task").count().collect()
    assert all(row.is_right and row["count"] < 120_000 for row in partition_counts)


def test_sparse_and_dense_ids_produce_same_plan_and_block_count(spark, many_partitions):
    def run_numbering(spacing):
        df = spark.range(20_000).selectExpr(f"id * {spacing} AS id")
        numbered_df = ordering.with_row_numbers(
            ordering.order_by_id(df, "id"), {"position": []}
        )
        return [node.nodeName() for node in executed_nodes(numbered_df)], numbered_df

    (dense_plan, dense_df), (sparse_plan, sparse_df) = run_numbering(2), run_numbering(
        2**48
    )
    assert dense_plan == sparse_plan
    assert (
        get_output_row_counts("HashAggregate", dense_df)[0]
        == get_output_row_counts("HashAggregate", sparse_df)[0]
    )


def test_id_bounds_are_balanced_and_deterministic(spark):
    df = spark.range(64_000).selectExpr("id * id * id AS id")
    bounds = ordering.compute_id_bounds(df, "id")
    assert bounds == ordering.compute_id_bounds(df, "id") and len(bounds) == 63
    assert all(
        abs(bound ** (1 / 3) - 1000 * i) < 3000 for i, bound in enumerate(bounds, 1)
    )
