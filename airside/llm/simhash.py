"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so any number of exact
duplicates enters the :mod:`airside.llm.pivot_tables` search as a single row.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airside.llm.batches import map_texts
from airside.llm.corpus import document_key, whole_text
from airside.llm.pivot_tables import find_hamming_edges
from airside.operators.components import connected_components
from airside.operators.deletion_vectors import DeletionVectors
from airside.operators.joins import lookup, with_group_stats
from airside.storage import materialize

SHINGLE_WORDS = 5
MAX_BITS = 3
SEED = 42

# The largest batch of hashes whose per-bit counts fit in a 16-bit counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return, as a signed long, the bits that are set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text with too few words forms one shingle, and one without words returns 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's :func:`simhash` as ``fingerprint``."""
    fingerprint = map_texts(
        lambda text: simhash(text, shingle_words), "bigint", whole_text()
    )
    return docs.withColumn("fingerprint", fingerprint)


def simhash_groups(
    docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the ``component_id`` of its cluster.

    Null and empty texts have the fingerprint 0, which is clustered like any other.
    """
    fingerprints = with_simhash(docs, shingle_words).select("doc_id", "fingerprint")
    return cluster_fingerprints(materialize(fingerprints, "fingerprints"), max_bits)


def drop_simhash_duplicates(
    docs: DataFrame,
    existing: DataFrame | None = None,
    max_bits: int = MAX_BITS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    ``existing`` holds the ``fingerprint`` of documents already in the corpus; their texts are not
    needed. A cluster containing one of those is dropped entirely. Null and empty texts form one
    cluster, null ids sort first, and rows with the same id and text are kept or dropped together.
    """
    hashed_docs = with_simhash(docs.select("doc_id", "text"), shingle_words)
    fingerprints = hashed_docs.select(document_key(), "fingerprint")
    if existing is not None:
        fingerprints = fingerprints.unionByName(
            existing.select("fingerprint").distinct(), allowMissingColumns=True
        )
    # An existing fingerprint has a null document key, so it sorts first in its cluster.
    keyed = fingerprints.select(
        F.struct("document", "fingerprint").alias("doc_id"), "fingerprint"
    )
    clusters = cluster_fingerprints(materialize(keyed, "fingerprints"), max_bits)
    duplicates = clusters.filter("doc_id != component_id").select("doc_id.document")
    return DeletionVectors.of_listed(docs, duplicates, [document_key()]).remaining()


def cluster_fingerprints(
    fingerprints: DataFrame, max_bits: int = MAX_BITS
) -> DataFrame:
    """Cluster materialized ``(doc_id, fingerprint)`` rows by Hamming distance up to ``max_bits``.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Rows that share an id are each clustered by their own fingerprint. Null fingerprints have no
    edges.
    """
    rows = fingerprints.select("doc_id", "fingerprint")
    by_fingerprint = rows.dropna(subset="fingerprint").groupBy("fingerprint")
    stats = by_fingerprint.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_rows")
    )
    vertices = materialize(stats, "classes")
    labels = connected_components(find_hamming_edges(vertices, max_bits)).toDF(
        "fingerprint", "root"
    )
    # Most documents have no exact or near duplicates, so exclude them from the lookup table.
    duplicates = vertices.join(labels, "fingerprint", "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    roots = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    components = with_group_stats(
        roots, ["root"], {"component_id": F.min("first")}, "fingerprint"
    )
    component_ids = components.select("fingerprint", "component_id")
    return lookup(rows, component_ids, ["fingerprint"], spread_by="doc_id").selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )
