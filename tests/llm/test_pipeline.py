"""Tests for the corpus pipeline. The credential used here is fake."""

import pytest

import corpus_pipeline
from airside.llm.corpus import read_table
from tests.llm.texts import prose, words, write_corpus

BENCHMARK_ITEM = prose("item", 24)
CLEAN_DOCS = [(n, prose(n)) for n in range(150)] + [
    (None, prose("no id")),
    (150, prose("long", 50_000)),
]
LOW_QUALITY_DOCS = [(200 + n, " | ".join(words(n, 99))) for n in range(30)] + [
    (230, None),
    (231, ""),
]
DUPLICATE_DOCS = [(300, prose(1)), (301, prose(2) + " And three more."), CLEAN_DOCS[3]]
CONTAMINATED_DOCS = [(400, f"{prose(400)} {BENCHMARK_ITEM}")]
SECRET_DOC = (500, f"{prose(500)} Its password: made.up.for.tests")
REDACTED_DOC = (500, f"{prose(500)} Its password: <SECRET>")


def test_resumes_from_failed_stage_unless_sources_changed(spark, tmp_path, monkeypatch):
    def make_stage(name):
        def apply(spark, docs, corpus_dir):
            started_stages.append(name)
            if started_stages == ["a", "b"]:
                raise OSError("crash staged by the test")
            return docs

        return name, apply

    started_stages = []
    checkpoint_dir = str(tmp_path / "stages")
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    corpus_dir = write_corpus(tmp_path / "corpus", CLEAN_DOCS[:1])
    with pytest.raises(OSError, match="staged"):
        corpus_pipeline.run(spark, corpus_dir, checkpoint_dir)
    assert corpus_pipeline.run(
        spark, corpus_dir, checkpoint_dir
    ).count() == 1 and started_stages == list("abbc")
    write_corpus(tmp_path / "corpus", CLEAN_DOCS[:2])
    assert corpus_pipeline.run(
        spark, corpus_dir, checkpoint_dir
    ).count() == 2 and started_stages == list("abbcabc")
