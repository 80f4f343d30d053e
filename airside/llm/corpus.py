"""Corpus tables, the train/holdout split and sampling for model training."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.storage import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def whole_text(text: Column | str = "text") -> Column:
    """Sanitise text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Build a ``document`` key from the id and a text hash, as ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold. False if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def sample_texts(docs: DataFrame, size: int, strata: Sequence[str] = ()) -> DataFrame:
    """Sample up to ``size`` distinct texts, overall or per group of low-cardinality ``strata``.

    Selects the texts with the lowest hashes, regardless of row order, partitioning or duplicates.
    An approximate distinct count sets the hash threshold, so few extra texts are shuffled.
    """
    texts = docs.select(*strata, whole_text().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    counts = texts.groupBy(*strata).agg(F.approx_count_distinct("key").alias("n_texts"))
    if strata:
        texts = texts.join(F.broadcast(counts), list(strata))
    else:
        texts = texts.withColumn("n_texts", counts.scalar())
    expected_rank = (F.col("key") / 2.0**64 + 0.5) * F.col("n_texts")
    candidates = materialize(
        texts.filter(expected_rank <= 1.5 * size + 20).distinct(), "sample"
    )

    rank = F.row_number().over(Window.partitionBy(*strata, "n_texts").orderBy("key"))
    sampled = candidates.select(*strata, "key", rank.alias("rank")).filter(
        F.col("rank") <= size
    )
    return candidates.join(F.broadcast(sampled), [*strata, "key"], "left_semi").select(
        *strata, "text"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, size: int
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` pairs of up to ``size`` labelled documents.

    Null labels are ignored. If a document has several labels, the maximum is used.
    """
    max_labels = labels.groupBy("doc_id").agg(F.max(label).alias(label)).dropna()
    matched_labels = max_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    texts = docs.select("doc_id", whole_text().alias("text"))
    return materialize(
        texts.join(sampled, "doc_id").select("text", label).distinct(), "labelled"
    )
