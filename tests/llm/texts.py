"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el in or us".split()

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed, count=120, syllables=SYLLABLES):
    """Generate text of `count` random words, grouped into 12-word sentences."""
    tokens = words(seed, count, syllables)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


# Nulls, empty and very long texts, duplicate rows, one id with two texts, and special characters.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (2**63 - 1, ""),
    (None, "A row that has no id at all, but some words."),
    (None, None),
    (9001, " \t\r\n\x0b\x0c"),
    (9002, "Sent twice, word for word."),
    (9002, "Sent twice, word for word."),
    (9003, "One id"),
    (9003, "with two texts"),
    (9004, "\ufeffÉ\u0301 ǅ İ ß ΟΔΟΣ 漢字かな 👩\u200d👩\u200d👧"),
    (9008, "\x00\x1c\x85\u00a0\u2028 ▁<unk> it's <|endoftext|>"),
    (9005, prose("long", 200_000)),
    (9006, "x" * 30_000),
    (9007, "1234 5678 ... !!!"),
]


def table(rows, schema=DOCUMENTS_SCHEMA):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(corpus_dir, documents, labels=(), benchmark=(), embeddings=()):
    corpus_dir.mkdir(exist_ok=True)
    pq.write_table(table(documents), corpus_dir / "documents.parquet")
    pq.write_table(table(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet")
    pq.write_table(table(benchmark, BENCHMARK_SCHEMA), corpus_dir / "benchmark.parquet")
    pq.write_table(
        table(embeddings, EMBEDDINGS_SCHEMA), corpus_dir / "embeddings.parquet"
    )
    return str(corpus_dir)
