"""Turn raw documents into token ids for training.

The stages drop low-quality, near-duplicate and benchmark-contaminated documents, then redact
secrets and tokenize the rest. Each takes the session, the previous stage's output and the directory
containing the ``labels`` and ``benchmark`` tables. The three filtering stages use deletion vectors,
so dropping documents never shuffles the retained text, however many are dropped.

Usage: ``spark-submit corpus_pipeline.py <data folder> <new output folder> [--stages <folder>]``
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.names import unique_column_name
from airside.llm.byte_bpe import encode_documents
from airside.llm.corpus import read_table, resolve_tokenizer_path, whole_text
from airside.llm.decontamination import drop_contaminated
from airside.llm.near_duplicates import drop_near_duplicates
from airside.llm.quality import drop_low_quality_documents
from airside.llm.queries import BYTE_BPE_RANKS, MIN_QUALITY, sample_trusted_texts
from airside.llm.secret_samples import samples_from_corpus
from airside.llm.secret_scan import redact_secrets, train_secret_model
from airside.session import build_session
from airside.sources.documents import repartition_for_decoding
from airside.sources.lineage import (
    list_current_source_files,
    source_digests,
    why_outdated,
)
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are dropped. All others are scored in full, even with a null ID, and the
    threshold is inclusive. Duplicate rows are kept or dropped together. If there are no trusted
    texts, every document containing words is kept. Empty input gives empty output, and all columns
    pass through unchanged, regardless of name.
    """
    return drop_low_quality_documents(
        sample_trusted_texts(docs, sf_dir), repartition_for_decoding(docs), MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingle similarity >= 80%).

    Texts are compared in full. Null and empty texts never match, and rows with a null ID are always
    kept. Among rows sharing an ID, including exact duplicates, the one with the minimum text is
    kept. Empty input gives empty output, and all columns pass through unchanged, regardless of name.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage.

    Each row is checked independently on its full text, even if its ID is null or duplicated. Null
    and empty texts are kept. Empty input gives empty output, and all columns pass through
    unchanged, regardless of name.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted rows.

    Returns one row per input row, including duplicates. Texts are scanned in full. Null and empty
    texts pass through unchanged, as do all other columns, regardless of name.
    """
    model = train_secret_model(samples_from_corpus(docs))
    original_column = unique_column_name("original", docs)
    redacted = redact_secrets(docs.withColumn(original_column, F.col("text")), model)
    n_chars = F.when(
        F.col("text") != F.col(original_column), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_column)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip flag ``restores_text``.

    Returns one row per input row, including duplicates. Texts are encoded in full, and null and
    empty texts produce no tokens. Existing columns with those three names are overwritten, and all
    others pass through unchanged.
    """
    decoded_column = unique_column_name("decoded", docs)
    encoded = encode_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_RANKS), decode_as=decoded_column
    )
    return encoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "restores_text": F.col(decoded_column) == whole_text().cast("binary"),
        }
    ).drop("text", decoded_column)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``folder`` or the shared directory.

    Passing the folder of an interrupted run resumes from its first unfinished stage. If the source
    files have changed since then, all stages are rerun.
    """
    warehouse = Warehouse(spark, folder) if folder else Warehouse.scratch(spark)
    input_digests = source_digests(list_current_source_files(spark, sf_dir, SOURCES))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if why_outdated(warehouse, name, input_digests):
            warehouse.replace_table(name, stage(spark, docs, sf_dir))
            warehouse.write_note(name, "inputs", input_digests)
        log.info("Stage %s left %d documents", name, warehouse.row_count(name))
        docs = warehouse.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--stages", help="folder for the stages' results; reuse it to resume a run"
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), arguments.data, arguments.stages).write.parquet(
        arguments.output
    )
