"""Merkle trees stored as append-only logs in postorder: each node is written after its children.

Each level hashes groups of ``FANOUT`` consecutive siblings (the last may be smaller) until one node
remains. Digests are lower-case hex SHA-256 strings, and parents hash the hex text.

A full subtree of height ``h`` has ``(8 ** (h + 1) - 1) / 7`` nodes, so a node's log position can be
computed from its level and index alone. Tasks that process aligned spans of leaves can therefore
write their log segments in parallel, and proofs can look up siblings without traversing the
tree.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.operators.joins import union_by_name
from airside.storage import materialize

FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS

# Each span covers FANOUT ** SPAN_LEVELS nodes, and the span roots are the input to the next tier.
SPAN_LEVELS = 4

LOG_SCHEMA = (
    "tree bigint, position bigint, level int, index bigint, height int, digest string"
)

_DIGEST_LENGTH = 64


def tree_height(n_leaves: Column) -> Column:
    """Return the number of levels above the leaves, which is 0 for a single leaf."""
    return F.when(n_leaves > 1, F.length(F.conv(n_leaves - 1, 10, FANOUT))).otherwise(0)


def leaf_position(index: Column) -> Column:
    """Return a leaf's zero-based position in the log.

    Each octal digit of the index counts the preceding full subtrees of one height. Their sizes add
    up to ``index + (index - sum of the digits) / 7``.
    """
    low_bit_mask = sum(1 << bit for bit in range(0, 63, FANOUT_BITS))
    digit_sum = sum(
        2**bit * F.bit_count(index.bitwiseAND(low_bit_mask << bit))
        for bit in range(FANOUT_BITS)
    )
    return index + F.call_function("div", index - digit_sum, F.lit(FANOUT - 1))


def node_position(level: Column, index: Column, n_leaves: Column) -> Column:
    """Return a node's log position: the position of its last leaf plus its level."""
    return (
        leaf_position(F.least(_first_leaf_index(level, index + 1), n_leaves) - 1)
        + level
    )


def write_log(leaves: DataFrame, max_height: int, folder: str) -> DataFrame:
    """Write the logs for trees of height at most ``max_height`` and return their nodes.

    ``leaves`` must have ``tree``, that tree's ``height``, a zero-based ``index`` and ``digest``.
    """
    nodes, tiers = _with_leaf_positions(leaves), []
    for base_level in range(0, max(1, max_height), SPAN_LEVELS):
        spans = nodes.withColumn(
            "span", F.shiftright("index", FANOUT_BITS * SPAN_LEVELS)
        )
        tier_path = f"{folder}/from_level_{base_level}"
        spans.groupBy("tree", "span").applyInArrow(
            _build_span, LOG_SCHEMA
        ).write.parquet(tier_path)
        tiers.append(leaves.sparkSession.read.schema(LOG_SCHEMA).parquet(tier_path))
        nodes = tiers[-1].filter(
            f"level = {base_level + SPAN_LEVELS} AND level < height"
        )
    return union_by_name(*tiers)


def with_proofs(leaves: DataFrame, trees: DataFrame, log: DataFrame) -> DataFrame:
    """Add an inclusion ``proof`` for each stored row's leaf, keyed by ``tree`` and ``index``.

    A proof has one step per level, holding the concatenated sibling digests ``before`` and
    ``after`` the node on the path. ``trees`` provides each tree's ``n_leaves`` and an ``above``
    value to propagate to its leaves. The joins are keyed by sibling group (``run``), so even a very
    large tree does not become a hot key.
    """
    sibling_groups = materialize(_fetch_sibling_digests(leaves, log), "siblings")
    roots = trees.select(
        "tree",
        "above",
        F.lit(0).cast("bigint").alias("run"),
        F.array().cast("array<string>").alias("path"),
        tree_height(F.col("n_leaves")).alias("height"),
    )
    (max_height,) = roots.agg(F.zeroifnull(F.max("height"))).first()
    paths = roots.filter(f"height = {max_height}").drop("height")
    for level in reversed(range(max_height)):
        child_groups = sibling_groups.filter(f"level = {level}").withColumn(
            "parent", _parent_index("run")
        )
        child_paths = child_groups.join(
            paths.withColumnRenamed("run", "parent"), ["tree", "parent"]
        )
        paths = union_by_name(
            child_paths.selectExpr(
                "tree", "above", "run", "array_prepend(path, digests) AS path"
            ),
            roots.filter(f"height = {level}").drop("height"),
        )

    def build_proof_step(digests: Column, level: Column) -> Column:
        start = (_ancestor_index(F.col("index"), level) % FANOUT * _DIGEST_LENGTH).cast(
            "int"
        )
        after = F.substr(digests, start + _DIGEST_LENGTH + 1)
        return F.struct(F.left(digests, start).alias("before"), after.alias("after"))

    # Use a sort-merge join: paths repeat their upper levels, so disk size understates memory use.
    leaf_paths = leaves.withColumn("run", _parent_index("index")).join(
        paths.hint("merge"), ["tree", "run"]
    )
    return leaf_paths.withColumn("proof", F.transform("path", build_proof_step)).drop(
        "run", "path"
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Returns null for a null leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def compute_expected_nodes(leaves: DataFrame, log: DataFrame) -> DataFrame:
    """Return the expected nodes: the :func:`write_log` ``leaves`` and a parent per sibling group.

    Parents are hashed from the stored children, so all levels are checked in one pass. A log is
    valid if and only if it equals this result.
    """
    sorted_children = F.sort_array(F.collect_set(F.struct("index", "digest")))
    parent_keys = (F.col("level") + 1).alias("level"), _parent_index("index").alias(
        "index"
    )
    parents = (
        log.filter("level < height")
        .groupBy("tree", "height", *parent_keys)
        .agg(
            (F.max("position") + 1).alias("position"),
            F.sha2(F.array_join(sorted_children["digest"], ""), 256).alias("digest"),
        )
    )
    return union_by_name(_with_leaf_positions(leaves), parents)


def _with_leaf_positions(leaves: DataFrame) -> DataFrame:
    return leaves.withColumns(
        {"position": leaf_position(F.col("index")), "level": F.lit(0)}
    )


def _fetch_sibling_digests(leaves: DataFrame, log: DataFrame) -> DataFrame:
    """Fetch by position the concatenated ``digests`` of each sibling group (``run``) on a path."""
    level = F.col("level")
    index = F.col("index")
    n_leaves = F.col("n_leaves")
    levels = F.when(n_leaves > 1, F.sequence(F.lit(0), tree_height(n_leaves) - 1))
    sibling_indices = F.sequence(
        F.col("run") * FANOUT, F.col("run") * FANOUT + FANOUT - 1
    )
    sorted_siblings = F.sort_array(F.collect_list(F.struct("position", "digest")))
    return (
        leaves.select("tree", "n_leaves", "index", F.explode(levels).alias("level"))
        .select(
            "tree", "n_leaves", "level", _ancestor_index(index, level + 1).alias("run")
        )
        .distinct()
        .withColumn("index", F.explode(sibling_indices))
        .filter(_first_leaf_index(level, index) < n_leaves)
        .select(
            "tree",
            "level",
            "run",
            node_position(level, index, n_leaves).alias("position"),
        )
        .join(
            log.select("tree", "position", "digest").hint("merge"), ["tree", "position"]
        )
        .groupBy("tree", "level", "run")
        .agg(F.array_join(sorted_siblings["digest"], "").alias("digests"))
    )


def _build_span(span: pa.Table) -> pa.Table:
    """Build the subtree over an aligned span, including the input nodes only if they are leaves."""
    tree, base_level, height = (
        span[name][0].as_py() for name in ("tree", "level", "height")
    )
    input_nodes = (
        span.sort_by("index").select(["position", "index", "digest"]).to_pydict()
    )
    nodes = _append_nodes(
        zip(*input_nodes.values()),
        span.num_rows,
        base_level,
        min(height, base_level + SPAN_LEVELS),
    )
    positions, levels, indices, digests = zip(*nodes)
    return pa.table(
        {
            "tree": [tree] * len(digests),
            "position": positions,
            "level": pa.array(levels, pa.int32()),
            "index": indices,
            "height": pa.array([height] * len(digests), pa.int32()),
            "digest": digests,
        }
    )


def _append_nodes(
    nodes: Iterable[tuple[int, int, str]], n_nodes: int, base_level: int, top_level: int
) -> Iterator[tuple[int, int, int, str]]:
    """Buffer one sibling group per level and yield each parent right after its last child."""
    buffers = {level: [] for level in range(base_level, top_level)}
    for n_seen, (position, index, digest) in enumerate(nodes, 1):
        if base_level == 0:
            yield position, base_level, index, digest
        for level, siblings in buffers.items():
            siblings.append(digest)
            if len(siblings) < FANOUT and n_seen < n_nodes:
                break
            digest = hashlib.sha256("".join(siblings).encode()).hexdigest()
            position, index = position + 1, index // FANOUT
            siblings.clear()
            yield position, level + 1, index, digest


def _parent_index(index: str) -> Column:
    return F.shiftright(index, FANOUT_BITS)


def _ancestor_index(leaf_index: Column, level: Column) -> Column:
    return F.call_function("shiftright", leaf_index, FANOUT_BITS * level)


def _first_leaf_index(level: Column, index: Column) -> Column:
    return F.call_function("shiftleft", index, FANOUT_BITS * level)
