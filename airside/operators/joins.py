"""Join and union operators, including salted joins for skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.names import column, columns, unique_column_name
from airside.operators.spread import DEFAULT_PARTITIONING, Spread

# Number of salt buckets per key. The buckets in use must fit in a 64-bit bitmask.
NUM_SALTS = 64

# A key is hot if it has at least HOT_KEY_ROWS rows and ranks in the top HOT_KEYS_PER_TASK * shuffle
# partitions. Lower-ranked keys hold at most 1 / HOT_KEYS_PER_TASK of an average task's rows.
HOT_KEY_ROWS = 1000
HOT_KEYS_PER_TASK = 2

# Maximum row count for broadcasting a table of fixed-width rows.
MAX_BROADCAST_ROWS = 500_000


def union_by_name(*dfs: DataFrame, widen: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``widen`` is set, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=widen), dfs)


def resolve_join_keys(on: Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    """Return a left-to-right join key mapping from a mapping or a list of shared key names."""
    return dict(on) if isinstance(on, Mapping) else {key: key for key in on}


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join two DataFrames (``left``, ``inner`` or ``full``), disambiguating duplicate column names.

    ``on`` lists the shared join keys or maps left keys to right keys. Shared keys appear once;
    other duplicate names get ``_x`` and ``_y`` suffixes. Null keys match only with ``null_safe``.
    """
    if how not in ("left", "inner", "full"):
        raise ValueError(f"Unsupported join type: {how}")
    key_map = resolve_join_keys(on)
    key_aliases = {
        key: unique_column_name(f"right_{key}", left, right)
        for key in key_map
        if key == key_map[key]
    }
    duplicate_names = (
        set(left.columns).intersection(right.columns).difference(key_aliases)
    )
    left_renames = {name: f"{name}_x" for name in duplicate_names}
    right_renames = {name: f"{name}_y" for name in duplicate_names} | key_aliases
    conditions = []
    for key, right_key in key_map.items():
        left_col = column(left_renames.get(key, key))
        right_col = column(right_renames.get(right_key, right_key))
        conditions.append(
            left_col.eqNullSafe(right_col) if null_safe else left_col == right_col
        )
    joined_df = left.withColumnsRenamed(left_renames).join(
        right.withColumnsRenamed(right_renames), conditions, how
    )
    if how == "full":
        coalesced_keys = {
            key: F.coalesce(column(key), column(right_key))
            for key, right_key in key_aliases.items()
        }
        joined_df = joined_df.withColumns(coalesced_keys)
    return joined_df.drop(*key_aliases.values())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a narrow, materialised table is small enough to broadcast. Runs a count."""
    return table.count() <= MAX_BROADCAST_ROWS


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys to avoid skew.

    Hot keys are salted on ``spread_by``, a column that varies within the key, and only their rows
    in ``table`` are replicated. Null keys never match, but are also salted. Detecting hot keys
    takes an extra scan of ``df``, or of ``keyed_like`` if given: a cheaper DataFrame with some or
    all of the key columns and the same hot values.
    """
    salt_name = unique_column_name("salt", df, table)
    salted_df, replicated_df = with_salts(
        df, table, keys, spread_by, salt_name, keyed_like
    )
    return salted_df.join(replicated_df, [*keys, salt_name], how).drop(salt_name)


def with_salts(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    name: str,
    keyed_like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a :func:`lookup`, ready to join on the keys and salt column ``name``."""
    reference_df = df if keyed_like is None else keyed_like
    available_keys = [key for key in keys if key in reference_df.columns]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count_name = unique_column_name("rows", df, table)
    hot_keys_df = F.broadcast(
        reference_df.groupBy(columns(available_keys))
        .agg(F.count("*").alias(count_name))
        .filter(F.col(count_name) >= HOT_KEY_ROWS)
        .orderBy(F.desc(count_name), *columns(available_keys))
        .limit(HOT_KEYS_PER_TASK * num_partitions)
    )
    is_hot = F.isnotnull(count_name)
    needs_salt = reduce(or_, (key.isNull() for key in columns(keys)), is_hot)
    salt = F.when(needs_salt, _salt(spread_by)).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))
    )
    salted_df = (
        df.join(hot_keys_df, available_keys, "left")
        .withColumn(name, salt)
        .drop(count_name)
    )
    return salted_df, table.join(hot_keys_df, available_keys, "left").withColumn(
        name, all_salts
    ).drop(count_name)


def adaptive_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if ``table`` passes :func:`fits_broadcast`, otherwise :func:`lookup`."""
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    return lookup(df, table, keys, spread_by, how)


def fan_out(
    df: DataFrame, details_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join each row to all of its key's detail rows, using salting to avoid skew.

    ``df`` is scanned twice so that detail rows are replicated only to the salts their key uses.
    """
    salt_name = unique_column_name("salt", df, details_df)
    salted_df = df.withColumn(salt_name, _salt(spread_by))
    replicated_df = details_df.join(
        salted_df.select(columns([*keys, salt_name])).distinct(), list(keys)
    )
    return salted_df.join(replicated_df, [*keys, salt_name]).drop(salt_name)


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row, as a skew-tolerant alternative to a window.

    Groups are partially aggregated before the shuffle, then joined back on the keys and a salt
    derived from ``spread_by``. Null keys form a group, and empty ``keys`` aggregates the whole
    table. If ``having`` is given, only rows in groups that satisfy it are returned.
    """
    salt_name = unique_column_name("salt", df)
    salted_df = df.withColumn(salt_name, _salt(spread_by))
    stats_df = salted_df.groupBy(columns(keys)).agg(
        *(value.alias(name) for name, value in stats.items()),
        F.expr(f"bit_or(shiftleft(1L, {salt_name})) AS _salts"),
    )
    replicated_df = (
        stats_df.withColumn(salt_name, F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))"))
        .filter(f"getbit(_salts, {salt_name}) = 1")
        .drop("_salts")
    )
    if having is None:
        return merge(salted_df, replicated_df, [*keys, salt_name], null_safe=True).drop(
            salt_name
        )
    # Without the hint, Spark may estimate the input to be the smaller side and broadcast it.
    replicated_df = replicated_df.filter(having).hint("merge")
    return merge(
        salted_df, replicated_df, [*keys, salt_name], "inner", null_safe=True
    ).drop(salt_name)


def lookup_override(
    df: DataFrame,
    corrections: DataFrame,
    keys: Sequence[str],
    name: str,
    keep_old_as: str,
    spread_by: str,
) -> DataFrame:
    """Overwrite column ``name`` where ``corrections`` has a non-null value for the row's key.

    The original value is stored in ``keep_old_as``, which is null for uncorrected rows. Any other
    columns in ``corrections`` are added unchanged.
    """
    corrected = F.col("_corrected")
    return (
        lookup(df, corrections.withColumnRenamed(name, "_corrected"), keys, spread_by)
        .withColumns(
            {
                keep_old_as: F.when(corrected.isNotNull(), column(name)),
                name: F.coalesce(corrected, column(name)),
            }
        )
        .drop("_corrected")
    )


def patch_rows(df: DataFrame, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates_df`` into ``df``, replacing entire rows where the keys match."""
    return df.join(updates_df, list(keys), "left_anti").unionByName(updates_df)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    date: str,
    history_date: str,
    spread: Spread = DEFAULT_PARTITIONING,
) -> DataFrame:
    """Join each row to the latest history record on or before its date, with no lookback limit.

    ``history_df`` must have one row per key and date. It is forward-filled onto the distinct dates
    in ``df``, so the date range bounds each key's window, and joining back on date distributes hot
    keys across tasks. Keys that ``spread`` considers small enough are forward-filled directly onto
    their rows in a single shuffle. ``df`` is scanned more than once.
    """
    values = F.struct(
        columns(name for name in history_df.columns if name not in keys)
    ).alias("_then")
    versions_df = history_df.select(
        *columns(keys), column(history_date).alias(date), values
    )
    running_window = (
        Window.partitionBy(columns(keys))
        .orderBy(column(date), "_is_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def forward_fill_history(combined_df: DataFrame) -> DataFrame:
        latest = F.last("_then", ignorenulls=True).over(running_window)
        return (
            combined_df.withColumn("_then", latest)
            .filter("_is_asked")
            .drop("_is_asked")
        )

    def join_on_distinct_dates(lookup_df: DataFrame, query_df: DataFrame) -> DataFrame:
        dates_df = query_df.select(columns([*keys, date, "_is_asked"])).distinct()
        filled_df = forward_fill_history(union_by_name(lookup_df, dates_df, widen=True))
        return query_df.drop("_is_asked").join(
            filled_df.hint("merge"), [*keys, date], "left"
        )

    has_null_key = reduce(or_, (key.isNull() for key in columns([*keys, date])))
    input_dfs = versions_df.filter(~has_null_key), df.withColumn(
        "_is_asked", F.lit(True)
    )
    joined_df = spread.apply(
        forward_fill_history, *input_dfs, ungathered=join_on_distinct_dates
    )
    return joined_df.select(*columns(df.columns), "_then.*")


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    spread: Spread = DEFAULT_PARTITIONING,
) -> DataFrame:
    """Compare two snapshots of a keyed table using null-safe equality.

    Returns the changed keys, a ``change_kind`` (``inserted``, ``updated`` or ``deleted``) and each
    snapshot's non-key columns as the structs ``old`` and ``new``. If the keys are unique and
    non-null, a ``spread`` on a subset of them co-locates similar rows, improving compression.
    """
    values = F.struct(columns(name for name in new_df.columns if name not in keys))
    before_df = old_df.select(*columns(keys), values.alias("old"))
    after_df = new_df.select(*columns(keys), values.alias("new"))
    version_aggs = [
        F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")
    ]
    versions_df = spread.apply(
        lambda combined_df: combined_df.groupBy(columns(keys)).agg(*version_aggs),
        before_df,
        after_df,
        ungathered=lambda left, right: left.join(right, list(keys), "full"),
    )
    return classify_changes(versions_df)


def classify_changes(versions_df: DataFrame) -> DataFrame:
    """Filter to rows whose ``old`` and ``new`` structs differ, and add their ``change_kind``."""
    change_kind = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    return versions_df.filter("NOT old <=> new").withColumn(
        "change_kind", change_kind.otherwise("updated")
    )


def _salt(spread_by: str) -> Column:
    return F.pmod(F.hash(column(spread_by)), NUM_SALTS)
