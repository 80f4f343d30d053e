"""Test that every operator handles empty tables, all-null tables and column name conflicts."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from airside.concurrency import run_concurrently
from airside.llm import queries
from airside.llm.__main__ import main
from airside.llm.byte_bpe import encode_documents
from airside.llm.corpus import resolve_tokenizer_path
from airside.llm.decontamination import flag_contamination
from airside.llm.fingerprints import with_fingerprints
from airside.llm.language import identify_languages, train_dictionaries
from airside.llm.manifest import write_manifest
from airside.llm.near_duplicates import near_duplicate_groups
from airside.llm.quality import score_quality, train_quality_model
from airside.llm.secret_samples import samples_from_corpus
from airside.llm.secret_scan import find_secrets, train_secret_model
from airside.llm.simhash import simhash_groups
from airside.llm.token_counts import with_token_counts
from airside.llm.token_files import read_token_files, write_token_files
from airside.llm.toxicity import score_toxicity, train_toxicity_model
from airside.storage import generate_temp_path
from tests.llm.texts import prose, write_corpus
from tests.support.compare import as_tuples

RANKS_PATH = resolve_tokenizer_path(queries.BYTE_BPE_RANKS)

CONFLICTING_COLUMNS = """
    key rank count words position seed around n_words slot bits document features tokens pos col
    is_marked sketch digest signature band result _result ____result a.b score secrets n_tokens
    fingerprint contaminated n_items log_ratio best_lang margin token_ids kept component_id start
    cell distances root first leaf tree index n_leaves proof _rows _salt _block _metadata
""".split()


def through_token_files(docs):
    output_dir = generate_temp_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(queries.WORD_BPE), end_id=2
    )
    return read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "secrets": lambda docs: find_secrets(
        docs, train_secret_model(samples_from_corpus(docs))
    ),
    "token_counts": lambda docs: with_token_counts(docs, RANKS_PATH),
    "near_duplicates": near_duplicate_groups,
    "fingerprints": with_fingerprints,
    "quality": lambda docs: score_quality(docs, train_quality_model(docs, docs)),
    "leaks": lambda docs: flag_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs.withColumn("toxic", F.col("doc_id") % 2))
    ),
    "languages": lambda docs: identify_languages(docs, train_dictionaries(docs)),
    "byte_bpe": lambda docs: encode_documents(docs, RANKS_PATH),
    "token_files": through_token_files,
    "simhash": simhash_groups,
    "manifest": lambda docs: write_manifest(docs)
    .verify(docs)
    .select("doc_id", "verified"),
}


@pytest.mark.parametrize("size", [0, 1], ids=["empty", "nulls"])
def test_reports_handle_empty_and_all_null_tables(spark, tmp_path, size):
    corpus_dir = write_corpus(tmp_path, *[[(None,)] * size] * 4)

    def count_rows(report):
        return len(report(spark, corpus_dir).collect())

    counts = run_concurrently(
        spark, *(partial(count_rows, report) for report in queries.REPORTS)
    )
    # A row with a null embedding cannot be whitened.
    assert counts == [
        size * (report != queries.whitened_embeddings) for report in queries.REPORTS
    ]


def test_cli_writes_report(spark, tmp_path):
    main(
        ["fingerprints", write_corpus(tmp_path, [(1, None)]), str(tmp_path / "report")]
    )
    assert as_tuples(spark.read.parquet(str(tmp_path / "report"))) == [(1, "")]


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_and_invalid_utf8_do_not_affect_results(frame, name):
    docs = frame(
        [(1, prose(1), "aa"), (2, prose(1), "aa"), (3, "cut �", None), (4, None, "b")]
    )
    # Simulate invalid UTF-8 by replacing the third text's last character with a lone lead byte.
    malformed_text = F.expr("if(doc_id = 3, string(X'63757420C3'), text)")
    dirty_df = docs.withColumns(
        {"text": malformed_text, **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))}
    )

    def run(df):
        return OPERATORS[name](df).drop("text").orderBy("doc_id").toArrow()

    expected, actual = run_concurrently(
        docs.sparkSession, partial(run, docs), partial(run, dirty_df)
    )
    assert as_tuples(actual.select(expected.column_names)) == as_tuples(expected)
    passthrough_values = as_tuples(actual.drop_columns(expected.column_names))
    assert {value for row in passthrough_values for value in row} <= {"theirs"}
