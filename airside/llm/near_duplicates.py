"""Group near-duplicate documents with MinHash LSH, verifying every match on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each signature band hashes the document to a bucket. A bucket is unresolved while its members
   span more than one connected component.
3. A nearest-neighbour pass compares each document only with its two most similar candidates from
   unresolved buckets. This merges even huge clusters at linear cost and resolves most buckets.
4. A bucket that is still hot holds distinct documents that share a common passage. Documents with
   too many exclusive shingles to reach the similarity threshold there are pruned from it.
5. The final pass is exhaustive: it compares the signatures of all cross-component pairs in each
   unresolved bucket and verifies the pairs that pass, each only in the first band that it shares.

Buckets are split into blocks of bounded load, and a task holds at most two blocks at a time. Pairs
exist only within a task, which emits at most two rows per input row.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import columns, unique_column_name
from airside.llm.batches import map_groups, map_texts
from airside.llm.corpus import whole_text
from airside.llm.forests import spanning_edges
from airside.llm.minhash import MinHash
from airside.operators.aggregates import total
from airside.operators.components import connected_components
from airside.operators.deletion_vectors import DeletionVectors
from airside.operators.joins import (
    fan_out,
    fits_broadcast,
    lookup,
    adaptive_lookup,
    with_group_stats,
)
from airside.storage import materialize

# Approximate block size within a bucket, in documents or shingles, whichever limit is hit first.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000

# A bucket is hot if the final pass would compare each document with more blocks than this.
HOT_BUCKET_BLOCKS = 4

# Nearest-neighbour passes repeat while each reduces hot-bucket comparisons by at least this factor.
SHORTCUT_GAIN = 2

_MEMBER_COLUMNS = ("bucket", "band", "doc_id", "component", "signature", "load")


def near_duplicate_groups(docs: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest id in the connected component, and that document is kept. Texts
    without words never match. Neither do rows with a null id, which are kept with a null component.
    Rows that share an id are treated as one document, with the matches of all its texts.
    """
    scheme = scheme or MinHash()
    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    sketch = map_texts(
        scheme.sketch,
        "n_shingles bigint, digest binary, signature binary",
        F.col("text"),
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = with_group_stats(
        valid_sketches.select("doc_id", "digest"),
        ["digest"],
        {"first": F.min("doc_id")},
        "doc_id",
    ).filter("doc_id != first")

    edges = exact_duplicates.select("doc_id", "first").toDF("node", "neighbour")
    for merges in _run_merge_passes(
        _bucket_members(valid_sketches, scheme), texts, scheme
    ):
        edges = edges.union(merges)
    labels = materialize(
        connected_components(edges).toDF("doc_id", "component_id"), "groups"
    )
    return (
        adaptive_lookup(
            sketches.select("doc_id", "n_shingles"), labels, ["doc_id"], "n_shingles"
        )
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    If several rows share the kept id, the one whose text sorts first is retained. All rows with a
    null id are retained.
    """
    by_id = (
        near_duplicate_groups(docs, scheme).dropna(subset="doc_id").groupBy("doc_id")
    )
    id_stats = by_id.agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows"))
    duplicate_ids = materialize(id_stats.filter("NOT kept OR n_rows > 1"), "drops")
    vectors = DeletionVectors.of_listed(docs, duplicate_ids, ["doc_id"])
    if duplicate_ids.filter("kept").isEmpty():
        return vectors.remaining()
    repeated = DeletionVectors.of_listed(
        vectors.table, duplicate_ids.filter("kept"), ["doc_id"]
    )
    row_column = unique_column_name("row", docs)
    first_row = F.min_by(F.struct(columns(docs.columns)), whole_text()).alias(
        row_column
    )
    deduplicated = repeated.deleted().groupBy("doc_id").agg(first_row)
    return vectors.remaining().union(deduplicated.select(f"{row_column}.*"))


def _bucket_members(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Assign each distinct shingle set to its LSH buckets, dropping single-member buckets."""
    min_columns = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
    )
    sets = materialize(
        sketches.groupBy("digest").agg(*min_columns).drop("digest"), "sets"
    )
    band_key = F.substring(
        "signature", F.col("band") * scheme.band_rows + 1, scheme.band_rows
    )
    bands = sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(scheme.bands - 1)))
    )
    load = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)).alias(
        "load"
    )
    members = bands.select(
        F.xxhash64("band", band_key).alias("bucket"), "band", "doc_id", load
    )
    stats = {"size": F.count("*"), "blocks": _block_count(F.sum("load"))}
    collisions = with_group_stats(
        members, ["bucket"], stats, "doc_id", having=F.col("size") > 1
    )
    enriched = collisions.join(sets, "doc_id").withColumn("component", F.col("doc_id"))
    return materialize(enriched.select(*_MEMBER_COLUMNS, "blocks"), "members")


def _run_merge_passes(
    members: DataFrame, texts: DataFrame, scheme: MinHash
) -> list[DataFrame]:
    """Run the merge passes and return each one's mapping from old to merged component ids."""
    candidate_texts = DeletionVectors.of_listed(texts, members, ["doc_id"]).deleted()
    texts = materialize(candidate_texts.distinct(), "texts")
    mappings = []

    def merge_components(candidates: DataFrame) -> DataFrame:
        edges = _verify_candidates(materialize(candidates, "trials"), texts, scheme)
        mappings.append(materialize(connected_components(edges), "merged"))
        return mappings[-1].toDF("component", "merged_into")

    prev_cost = cost = math.inf
    while 0 < cost <= prev_cost / SHORTCUT_GAIN:
        merges = merge_components(_build_nearest_candidates(members, scheme))
        relabelled = adaptive_lookup(
            members, merges, ["component"], "doc_id"
        ).withColumn("component", F.coalesce("merged_into", "component"))
        members = _filter_unresolved_buckets(relabelled, F.col("component"))
        prev_cost, (cost,) = (
            cost,
            members.filter(_is_crowded()).agg(total("other_blocks")).first(),
        )
    if cost:
        members = _prune_hot_buckets(members, texts, scheme)
    if not members.isEmpty():
        merge_components(_build_block_candidates(members, scheme))
    return mappings


def _filter_unresolved_buckets(members: DataFrame, side: Column) -> DataFrame:
    """Keep buckets with more than one ``side``, a group whose members need no mutual comparison.

    Adds each bucket's largest side as ``main``, with block counts for that side and for the rest.
    """
    members = members.select(*_MEMBER_COLUMNS, side.alias("side"))
    side_loads = members.groupBy("bucket", "side").agg(F.sum("load").alias("load"))
    bucket_stats = side_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "side"))["side"].alias("main"),
        _block_count(F.max("load")).alias("main_blocks"),
        _block_count(F.sum("load") - F.max("load")).alias("other_blocks"),
        _block_count(F.sum("load")).alias("blocks"),
    )
    unresolved = bucket_stats.filter("other_blocks > 0")
    return materialize(fan_out(members, unresolved, ["bucket"], "doc_id"), "members")


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Prune candidates in hot buckets by counting shingles exclusive to one component there.

    The similarity threshold limits how many exclusive shingles a matching pair can have per shared
    shingle. A document that exceeds this budget on its own is dropped from hot buckets. Documents
    that use over half of it cannot match each other, so they are grouped into one side.
    """
    is_hot = _is_crowded()
    hot_docs = members.filter(is_hot).select("doc_id", "component").distinct()
    hashes = map_texts(
        lambda text: scheme.shingles(text).view("i8"), "array<long>", whole_text()
    )
    sets = texts.join(hot_docs, "doc_id").select(
        "doc_id", "component", hashes.alias("shingles")
    )
    enriched = sets.selectExpr(
        "*", "xxhash64(shingles) AS version", "size(shingles) AS size"
    )
    exploded = materialize(enriched, "sets").withColumn(
        "shingle", F.explode("shingles")
    )
    shingle_stats = {"is_own": F.min("component") == F.max("component")}
    n_exclusive = F.count_if("is_own")
    percent = scheme.percent
    flags = (
        with_group_stats(exploded, ["shingle"], shingle_stats, "doc_id")
        .groupBy("doc_id", "version", "size")
        .agg(
            (percent * n_exclusive).alias("used"),
            ((100 - percent) * (F.col("size") - n_exclusive)).alias("free"),
        )
        .groupBy("doc_id")
        .agg(
            F.expr("every(used > free) AS is_apart"),
            F.expr("every(2 * used > free) AS is_loose"),
        )
    )
    retained = members.join(flags, "doc_id", "left").filter(
        ~(is_hot & F.col("is_apart"))
    )
    over_half_budget = is_hot & F.expr("is_loose AND component != main")
    return _filter_unresolved_buckets(
        materialize(retained, "members"), F.when(~over_half_budget, F.col("component"))
    )


def _build_nearest_candidates(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Pair each document with its most similar lower-id and higher-id neighbours.

    Each pair forms its own candidate group, keyed by ``trial``.
    """

    def find_nearest(doc_id, component, signature, **_):
        agreement = scheme.verified_pairs(signature, component < component[:, None])
        agreement = agreement + agreement.T
        is_lower_id = doc_id < doc_id[:, None]
        scores = np.concatenate([agreement * is_lower_id, agreement * ~is_lower_id])
        best = scores.max(axis=1).astype(np.int64)
        left = np.flatnonzero(best) % len(doc_id)
        right = scores.argmax(axis=1)[best > 0]
        return (
            best[best > 0],
            doc_id[left],
            component[left],
            doc_id[right],
            component[right],
        )

    block = F.xxhash64("bucket", _assign_block("blocks")).alias("block")
    blocks = members.select(block, "doc_id", "component", "signature")
    neighbours = map_groups(
        blocks,
        "block",
        find_nearest,
        "agreement",
        "doc_id",
        "component",
        "partner",
        "its_component",
    )
    neighbour = F.expr("struct(partner AS doc_id, its_component AS component)")
    nearest = F.max_by(neighbour, F.struct("agreement", "partner"))
    pairs = (
        neighbours.groupBy("doc_id", "component", F.expr("partner < doc_id"))
        .agg(
            F.sort_array(F.array(F.struct("doc_id", "component"), nearest)).alias(
                "pair"
            )
        )
        .select("pair")
        .distinct()
    )
    return pairs.select(F.xxhash64("pair").alias("trial"), F.inline("pair"))


def _build_block_candidates(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Build a candidate group (``trial``) for each pair of blocks in a bucket.

    Documents with no signature match in a group are dropped from it. Blocks of the bucket's main
    side need not be compared with each other. Pairs within a block are handled by its first group;
    in the other groups, ``settled`` holds the block number so that they are skipped.
    """

    def filter_matched(trial, band, settled, doc_id, component, signature):
        verified = scheme.verified_pairs(
            signature, _unresolved_pair_mask(component, settled), band[0]
        )
        matched = verified.any(axis=0) | verified.any(axis=1)
        return (
            trial[matched],
            band[matched],
            settled[matched],
            doc_id[matched],
            component[matched],
        )

    is_main = F.expr("side <=> main")
    block = F.when(is_main, F.col("other_blocks") + _assign_block("main_blocks"))
    n_paired_blocks = F.col("other_blocks") + F.when(is_main, 0).otherwise(
        F.col("main_blocks")
    )
    block_pairs = (
        members.withColumn("block", block.otherwise(_assign_block("other_blocks")))
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .filter("met != block")
        .withColumn(
            "trial", F.expr("xxhash64(bucket, least(block, met), greatest(block, met))")
        )
        .withColumn("settled", F.expr("if(met = int(block = 0), -1, block)"))
    )
    names = "trial", "band", "settled", "doc_id", "component"
    return map_groups(
        block_pairs.select(*names, "signature"), "trial", filter_matched, *names
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Verify candidates on their full shingle sets and return edges spanning matched components.

    Signature matches for each block pair are recomputed here, which is cheaper than shuffling them.
    """

    def link_components(component, text, band=None, settled=None, **_):
        sets = list(map(scheme.shingles, text))
        pair_mask = _unresolved_pair_mask(component, settled)
        if band is not None:
            pair_mask = scheme.verified_pairs(
                list(map(scheme.signature, sets)), pair_mask, band[0]
            )
        left, right = np.nonzero(pair_mask)
        is_match = scheme.links(sets, left, right)
        return spanning_edges(component[left[is_match]], component[right[is_match]])

    if fits_broadcast(candidates):
        candidate_texts = texts.join(F.broadcast(candidates), "doc_id")
    else:
        candidate_texts = lookup(candidates, texts, ["doc_id"], "trial", "inner")
    return map_groups(candidate_texts, "trial", link_components, "node", "neighbour")


def _unresolved_pair_mask(
    component: np.ndarray, settled: np.ndarray | None
) -> np.ndarray:
    """Return a mask selecting each cross-component pair once, except within a ``settled`` block."""
    mask = component < component[:, None]
    return (
        mask
        if settled is None
        else mask & ((settled < 0) | (settled != settled[:, None]))
    )


def _is_crowded() -> Column:
    return F.col("other_blocks") > HOT_BUCKET_BLOCKS


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES)


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.col(block_count_column))
