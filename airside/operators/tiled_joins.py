"""Salted joins for tables with hot keys on either or both sides.

Adaptive query execution splits a skewed partition only on a preserved side of the join, and
one-sided salting only helps when the other side has one row per key. This module salts both sides,
forming a grid of buckets per hot key. Each left row is hashed to a grid row (``bands``) and
replicated across it, and each right row to a grid column (``lanes``), so every matching pair shares
exactly one bucket (``tile``). The salt factors follow the sizes of the two sides to minimize
replication.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import columns, unique_column_name
from airside.operators.joins import (
    HOT_KEY_ROWS,
    HOT_KEYS_PER_TASK,
    resolve_join_keys,
    merge,
    union_by_name,
)
from airside.storage import checkpoint, is_parquet_scan

# Salt buckets are hash-partitioned, so a hot key needs several per task to be distributed evenly.
SALT_BUCKETS_PER_TASK = 8


def salted_merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Return the same result as :func:`merge`, salting hot keys to join them across many tasks.

    Keys are counted on both sides first. Only rows with hot keys are replicated. Unmatched rows,
    including those with null keys, are also distributed but never replicated.
    """
    join_keys = resolve_join_keys(on)
    left_key = _pack_join_key(join_keys.keys(), null_safe)
    right_key = _pack_join_key(join_keys.values(), null_safe)
    factors_col, hash_col, bucket_col, left_flag_col, right_flag_col = (
        unique_column_name(name, left, right)
        for name in ("grid", "draw", "tile", "left", "right")
    )
    salt_factors = _compute_salt_factors(left.select(left_key), right.select(right_key))
    salt_factors = F.broadcast(
        checkpoint(salt_factors.select(F.struct("*").alias(factors_col)))
    )
    left_factor, right_factor = (
        F.coalesce(F.col(factors_col)[field], F.lit(1)) for field in ("bands", "lanes")
    )

    def add_salt(
        df: DataFrame, key: Column, buckets: Column, flag_col: str
    ) -> DataFrame:
        return (
            df.withColumn(hash_col, _deterministic_row_hash(df))
            .join(salt_factors, key == F.col(factors_col)["key"], "left")
            .withColumn(
                bucket_col,
                F.explode(F.when(key.isNull(), F.array(hash_col)).otherwise(buckets)),
            )
            .withColumn(flag_col, F.col(factors_col)["has_pairs"])
            .drop(factors_col, hash_col)
        )

    left_salt = F.pmod(F.col(hash_col), left_factor)
    right_salt = F.pmod(F.col(hash_col), right_factor)
    joined = merge(
        add_salt(
            left,
            left_key,
            F.sequence(
                left_salt * right_factor, left_salt * right_factor + right_factor - 1
            ),
            left_flag_col,
        ),
        add_salt(
            right,
            right_key,
            F.sequence(right_salt, left_factor * right_factor - 1, right_factor),
            right_flag_col,
        ),
        join_keys | {bucket_col: bucket_col},
        how,
        null_safe,
    )
    # Drop replicas whose bucket is empty on the other side, as their matches are in other buckets.
    is_valid = F.col(left_flag_col).eqNullSafe(True) == F.col(
        right_flag_col
    ).eqNullSafe(True)
    return joined.filter(is_valid).drop(bucket_col, left_flag_col, right_flag_col)


def _compute_salt_factors(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Compute the salt factors (``bands``, ``lanes``) of the hottest keys, up to a few per task."""
    num_partitions = int(
        left_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = SALT_BUCKETS_PER_TASK * num_partitions
    all_keys = union_by_name(
        left_keys.toDF("key").selectExpr("key", "1D AS lefts", "0D AS rights"),
        right_keys.toDF("key").selectExpr("key", "0D AS lefts", "1D AS rights"),
    )
    return (
        all_keys.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights"))
        .withColumn("work", F.expr("lefts * rights + lefts + rights"))
        .filter(F.col("work") >= HOT_KEY_ROWS)
        .orderBy(F.desc("work"), "key")
        .limit(HOT_KEYS_PER_TASK * num_partitions)
        .withColumn(
            "ideal", F.expr(f"try_divide(sqrt({num_buckets} * lefts), sqrt(rights))")
        )
        .withColumn(
            "bands", F.expr(f"bigint(greatest(1, least(ideal, lefts, {num_buckets})))")
        )
        .withColumn(
            "lanes",
            F.expr(f"bigint(greatest(1, least({num_buckets} DIV bands, rights)))"),
        )
        .selectExpr("key", "bands", "lanes", "lefts * rights > 0 AS has_pairs")
    )


def _pack_join_key(names: Iterable[str], null_safe: bool) -> Column:
    """Pack the join keys into a struct, which is null if any key is null, unless ``null_safe``."""
    key_cols = columns(names)
    packed = F.struct(
        *(col.alias(f"key_{index}") for index, col in enumerate(key_cols))
    )
    return (
        packed
        if null_safe
        else F.when(reduce(and_, map(F.isnotnull, key_cols)), packed)
    )


def _deterministic_row_hash(df: DataFrame) -> Column:
    """Hash rows consistently across retries: by file position for Parquet scans, else by value."""
    if is_parquet_scan(df):
        metadata = df.metadataColumn("_metadata")
        return F.xxhash64(metadata["file_name"], metadata["row_index"])
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(*columns(hashable_cols))
