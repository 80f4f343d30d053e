import pytest
from pyspark.sql import functions as F
from airside.operators.tiled_joins import salted_merge
from airside.storage import materialize
from tests.support.plans import get_output_row_counts

# (left, right) row counts for each join key.
SIZES = {
    "both": (40, 30),
    "wide": (1, 200),
    "tall": (200, 2),
    "cold": (2, 2),
    None: (20, 15),
}
SIZES |= {
    "left only": (150, 0),
    "right only": (0, 150),
    "lone": (1, 0),
    "stray": (0, 1),
}
LEFT, RIGHT = (
    [(key, n // 2) for key in SIZES for n in range(SIZES[key][side])] for side in (0, 1)
)


def nested_loop_join(how, null_safe):
    def keys_match(left_key, right_key):
        return left_key == right_key and (null_safe or left_key is not None)

    rows = [
        (key, x, y)
        for key, x in LEFT
        for right_key, y in RIGHT
        if keys_match(key, right_key)
    ]
    if how != "inner":
        rows += [
            (key, x, None)
            for key, x in LEFT
            if not any(keys_match(key, k) for k, _ in RIGHT)
        ]
    if how == "full":
        rows += [
            (key, None, y)
            for key, y in RIGHT
            if not any(keys_match(key, k) for k, _ in LEFT)
        ]
    return rows


@pytest.mark.parametrize(
    ("lefts", "rights", "copies"), [(1, 6000, 6064), (300, 300, 4800)]
)
def test_hot_key_with_identical_rows_is_spread_across_partitions(
    spark, many_partitions, lefts, rights, copies
):
    left_df, right_df = (
        materialize(
            spark.range(-size, 100).selectExpr("greatest(id, -1) AS key"), "side"
        )
        for size in (lefts, rights)
    )
    joined_df = salted_merge(left_df, right_df, ["key"])
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert sum(get_output_row_counts("Generate", partition_counts_df)) == copies + 200
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert sum(partition_sizes) == lefts * rights + 100 and max(
        partition_sizes
    ) < 0.3 * sum(partition_sizes)
