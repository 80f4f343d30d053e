import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airside.llm import merkle_log, queries
from airside.llm.manifest import Manifest, write_manifest
from airside.llm.merkle_log import node_position
from tests.support.compare import as_tuples

SIZES = {None: 1, "": 2, "B": 8, "a": 9, "￿": 64, "😀": 65, "é": 600}
ROWS = [
    (7 * n * (-1) ** n + lang_index, f"Text {n}", lang, None if n % 5 else "", n)
    for lang_index, (lang, size) in enumerate(SIZES.items())
    for n in range(size)
]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text=None, lang=None, source=None, n_chars=None):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        levels.append(
            nodes := [sha256(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        )
    return levels


def iter_merkle_proof(levels, index):
    for nodes in levels[:-1]:
        group_start = index - index % 8
        yield "".join(nodes[group_start:index]), "".join(
            nodes[index + 1 : group_start + 8]
        )
        index //= 8


def brute_force(rows):
    """Build the Merkle trees in memory; return the root and each (id, leaf, subroot, proof)."""
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[(*row, None, None)[2]].append(
            (row[0] is not None, row[0], hash_leaf(*row))
        )
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [
        build_merkle_levels([leaf for *_, leaf in sorted(by_lang[lang])])
        for lang in langs
    ]
    top_tree = build_merkle_levels([levels[-1][0] for levels in trees])
    return top_tree[-1][0], [
        (
            doc_id,
            leaf,
            levels[-1][0],
            (
                *iter_merkle_proof(levels, leaf_index),
                *iter_merkle_proof(top_tree, tree_index),
            ),
        )
        for tree_index, (lang, levels) in enumerate(zip(langs, trees))
        for leaf_index, (_, doc_id, leaf) in enumerate(sorted(by_lang[lang]))
    ]


def collect_proofs(proofs_df):
    return [(*row[:3], tuple(map(tuple, row.proof))) for row in proofs_df.collect()]


def postorder(level, index, n_leaves):
    for child in range(8 * index, 8 * index + 8) if level else ():
        if child * 8 ** (level - 1) < n_leaves:
            yield from postorder(level - 1, child, n_leaves)
    yield level, index


@pytest.fixture(scope="module")
def manifest(frame, tmp_path_factory):
    """Write a manifest with 64 nodes per builder, so this small dataset needs two builder tiers."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merkle_log, "SPAN_LEVELS", 2)
        written = write_manifest(
            frame(ROWS), str(tmp_path_factory.mktemp("manifest") / "new")
        )
    return Manifest(written.spark, written.folder)


def test_root_position_equals_descendant_count_in_huge_tree(spark):
    n_leaves = 10**18 + 7
    position = node_position(F.lit(20), F.lit(0).cast("bigint"), F.lit(n_leaves))
    n_descendants = sum(-(-n_leaves // 8**level) for level in range(20))
    assert as_tuples(spark.range(1).select(position)) == [(n_descendants,)]


@pytest.mark.parametrize("rows", [[], [(None,)]], ids=["empty", "nulls"])
def test_root_is_leaf_for_single_row_and_none_for_empty_input(frame, rows):
    manifest = write_manifest(frame(rows))
    leaf = sha256("-----")
    assert manifest.root() == (leaf if rows else None)
    verified_rows = as_tuples(manifest.verify(frame(rows)))
    assert verified_rows == [(None, leaf, leaf, leaf, [], leaf, True)] * len(rows)
    assert manifest.faults().isEmpty() and manifest.changes_since(manifest).isEmpty()


def test_manifest_is_not_overwritten(frame, manifest):
    with pytest.raises(AnalysisException, match="already exists"):
        write_manifest(frame(ROWS[:1]), manifest.folder)
