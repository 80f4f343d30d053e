"""Corpus manifests with a Merkle root and an inclusion proof for each document.

Each row is a leaf. Each language's leaves form a Merkle tree, ordered by ascending ``doc_id``. The
per-language subroots, null language first and then in byte order, form a top-level tree whose root
identifies the corpus. Texts are hashed map-side, so only digests are shuffled.

Null is distinct from the empty string in every field. Null IDs sort first, and rows with the same
or a null ID are ordered by leaf digest. Duplicate rows each get a leaf. Columns outside ``FIELDS``
are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm.merkle_log import (
    LOG_SCHEMA,
    compute_expected_nodes,
    root_from_proof,
    tree_height,
    with_proofs,
    write_log,
)
from airside.operators.joins import lookup, adaptive_lookup, merge, union_by_name
from airside.operators.ordering import order_by_id, order_by_columns, with_row_numbers
from airside.storage import materialize, generate_temp_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TABLE_SCHEMAS = {
    "languages": "tree bigint, lang string, n_leaves bigint",
    "entries": "doc_id bigint, leaf string, tree bigint, index bigint, n_leaves bigint",
    "log": LOG_SCHEMA,
    "subroots": "tree bigint, index bigint, n_leaves bigint, n_documents bigint, subroot string",
    "top_log": LOG_SCHEMA,
}


def leaf_digest() -> Column:
    """Hash a row's ``FIELDS``, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in FIELDS)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest directory written by :func:`write_manifest`."""

    spark: SparkSession
    folder: str

    def root(self) -> str | None:
        """Return the Merkle root of the corpus, or ``None`` if the corpus is empty."""
        root_node = self.read("top_log").filter("level = height").first()
        return root_node and root_node.digest

    def read(self, table_name: str) -> DataFrame:
        """Read a table: ``languages``, ``entries``, ``log``, ``subroots`` or ``top_log``."""
        reader = self.spark.read.schema(_TABLE_SCHEMAS[table_name])
        return reader.parquet(f"{self.folder}/{table_name}", recursiveFileLookup=True)

    def proofs(self, condition: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and ``proof`` per entry, optionally filtered."""
        entries = self.read("entries").filter(condition)
        return self._with_proofs(entries).select("doc_id", "leaf", "subroot", "proof")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning all :meth:`proofs` with a ``verified`` flag.

        An entry is verified if ``folded_root``, recomputed from the row in ``docs`` and the stored
        siblings, equals ``root``. ``folded_root`` is null if the ID is missing from ``docs``. If
        several rows share the ID, an exact match is preferred, then the smallest leaf digest. The
        manifest itself is assumed to be valid; use :meth:`faults` to check it.
        """
        input_leaves = docs.select("doc_id", leaf_digest().alias("leaf")).distinct()
        input_leaves = materialize(input_leaves, "leaves").hint("merge")
        leaf_lookup = input_leaves.selectExpr("leaf", "leaf AS intact")
        min_leaves = (
            input_leaves.groupBy("doc_id")
            .agg(F.min("leaf").alias("least"))
            .hint("merge")
        )
        entries = self.read("entries").join(leaf_lookup, "leaf", "left")
        matched = merge(entries, min_leaves, ["doc_id"], null_safe=True).selectExpr(
            "* EXCEPT (intact, least)", "coalesce(intact, least) AS offered"
        )
        entries_with_proofs = self._with_proofs(materialize(matched, "entries"))
        return entries_with_proofs.select(
            "doc_id",
            "leaf",
            "subroot",
            F.lit(self.root()).cast("string").alias("root"),
            "proof",
            root_from_proof(F.col("offered"), F.col("proof")).alias("folded_root"),
        ).withColumn("verified", F.expr("folded_root <=> root"))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` of rows added or changed since the manifest was built."""
        input_leaves = docs.select("doc_id", leaf_digest().alias("leaf"))
        return input_leaves.join(self.read("entries"), "leaf", "left_anti").select(
            "doc_id", "leaf"
        )

    def faults(self) -> DataFrame:
        """Return the ``part``, ``tree``, ``level`` and ``index`` of each inconsistent node.

        ``fault`` is ``missing``, ``surplus`` or ``wrong``. If there are none, :meth:`root` commits
        to exactly the entries' leaves, so no document can have been deleted along with its entry.
        """
        entries, log, subroots, top_log = map(
            self.read, ("entries", "log", "subroots", "top_log")
        )
        log_roots = log.filter("level = height").selectExpr(
            "0L AS tree", "tree AS index", "digest"
        )
        stored_roots = subroots.selectExpr("tree", "index", "subroot AS digest")
        return union_by_name(
            _find_mismatches(
                "log", compute_expected_nodes(_to_nodes(entries, "leaf"), log), log
            ),
            _find_mismatches(
                "subroots",
                *(
                    nodes.withColumn("level", F.lit(0))
                    for nodes in (log_roots, stored_roots)
                ),
            ),
            _find_mismatches(
                "top_log",
                compute_expected_nodes(_to_nodes(subroots, "subroot"), top_log),
                top_log,
            ),
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each differing ``doc_id`` and its ``change``: ``added``, ``removed`` or ``changed``.

        No text is read, and languages with equal subroots are skipped. Rows with the same ID,
        including null, count as one document, so duplicating a row also counts as a change.
        """
        signed_entries = union_by_name(
            self._unshared(previous, 1), previous._unshared(self, -1)
        )
        leaf_deltas = signed_entries.groupBy("doc_id", "leaf").agg(
            F.sum("sign").alias("gain")
        )
        changed_ids = materialize(
            leaf_deltas.filter("gain != 0").select("doc_id").distinct(), "changes"
        )
        signed_ids = (
            union_by_name(self._entries(1), previous._entries(-1))
            .select("doc_id", "sign")
            .distinct()
        )
        change_type = F.when(F.min("sign") > 0, "added").when(
            F.max("sign") < 0, "removed"
        )
        changes = merge(signed_ids, changed_ids, ["doc_id"], "inner", null_safe=True)
        return changes.groupBy("doc_id").agg(
            change_type.otherwise("changed").alias("change")
        )

    def _entries(self, sign: int) -> DataFrame:
        return self.read("entries").withColumn("sign", F.lit(sign))

    def _unshared(self, other: "Manifest", sign: int) -> DataFrame:
        unmatched_subroots = self.read("subroots").join(
            other.read("subroots"), "subroot", "left_anti"
        )
        tree_ids = unmatched_subroots.selectExpr("index AS tree")
        return adaptive_lookup(self._entries(sign), tree_ids, ["tree"], "leaf", "inner")

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        subroots = self.read("subroots")
        top_tree = subroots.select("tree", "n_leaves", F.lit(0).alias("above")).limit(1)
        trees = with_proofs(subroots, top_tree, self.read("top_log")).selectExpr(
            "index AS tree",
            "n_documents AS n_leaves",
            "struct(subroot, proof) AS above",
        )
        return with_proofs(
            entries, materialize(trees, "trees"), self.read("log")
        ).withColumns(
            {
                "subroot": F.col("above.subroot"),
                "proof": F.concat("proof", "above.proof"),
            }
        )


def write_manifest(docs: DataFrame, folder: str | None = None) -> Manifest:
    """Write a corpus manifest to a new directory, by default under the shared temp directory."""
    manifest = Manifest(
        docs.sparkSession, folder or generate_temp_path(docs.sparkSession, "manifest")
    )
    keys = F.col("doc_id").cast("bigint"), F.col("lang").cast("string")
    leaves = materialize(docs.select(*keys, leaf_digest().alias("leaf")), "leaves")

    def write_table(table_name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{manifest.folder}/{table_name}")
        return manifest.read(table_name)

    leaf_counts = leaves.groupBy("lang").agg(F.count("*").alias("n_leaves"))
    languages = write_table(
        "languages",
        with_row_numbers(order_by_columns(leaf_counts, "lang"), {"tree": []}),
    )
    n_trees, top_height, max_height = languages.agg(
        F.count("*"), tree_height(F.count("*")), tree_height(F.max("n_leaves"))
    ).first()

    # Wrap the join key in an array so that null languages match.
    join_inputs = (df.withColumn("lang", F.array("lang")) for df in (leaves, languages))
    leaves_with_tree = lookup(*join_inputs, ["lang"], spread_by="leaf").drop("lang")
    ordered_leaves = order_by_id(leaves_with_tree, "doc_id", "leaf", spread_like=leaves)
    entries = write_table(
        "entries", with_row_numbers(ordered_leaves, {"index": ["tree"]})
    )

    log = write_log(_to_nodes(entries, "leaf"), max_height, f"{manifest.folder}/log")
    subroots = languages.join(log.filter("level = height"), "tree").selectExpr(
        "0L AS tree",
        "tree AS index",
        f"{n_trees}L AS n_leaves",
        "n_leaves AS n_documents",
        "digest AS subroot",
    )
    top_leaves = _to_nodes(write_table("subroots", subroots), "subroot")
    write_log(top_leaves, top_height, f"{manifest.folder}/top_log")
    return manifest


def _to_nodes(df: DataFrame, digest_col: str) -> DataFrame:
    height = tree_height(F.col("n_leaves")).alias("height")
    return df.select("tree", "index", height, F.col(digest_col).alias("digest"))


def _find_mismatches(
    table_name: str, expected: DataFrame, stored: DataFrame
) -> DataFrame:
    key_cols = ["tree", "level", "index"]
    payload = F.struct(*(name for name in stored.columns if name not in key_cols))
    sides = expected.select(*key_cols, payload.alias("due")), stored.select(
        *key_cols, payload.alias("stored")
    )
    fault = (
        F.when(F.count("stored") < F.count("due"), "missing")
        .when(F.count("stored") > F.least(F.count("due"), F.lit(1)), "surplus")
        .when(F.max("stored") != F.max("due"), "wrong")
    )
    comparison = (
        union_by_name(*sides, widen=True).groupBy(key_cols).agg(fault.alias("fault"))
    )
    return comparison.dropna(subset="fault").select(
        F.lit(table_name).alias("part"), *key_cols, "fault"
    )
