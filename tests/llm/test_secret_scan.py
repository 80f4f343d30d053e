"""Tests for secret detection and redaction. All credentials used here are fake."""

import base64
import hashlib
import math
import random
import re
from statistics import mean

import pytest

from airside.llm import queries
from airside.llm.corpus import read_table
from airside.llm.secret_samples import samples_from_corpus
from airside.llm.secret_scan import find_secrets, redact_secrets, train_secret_model

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
TEXT_FRAGMENTS = [
    *"password PassWd secret ſecret toKen to\u212aen api_key APIKEY = : \" ' AKIA . 😀 é".split(),
    *(" ", "\n", "abcdef01", "0123456789ab", "QWERTY1", "x-y_z/+"),
]


def reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(findings, key=lambda x: x[1])
    ]


def random_tokens(seed, count):
    rng = random.Random(seed)
    encoders = (base64.b64encode, base64.b32encode, base64.urlsafe_b64encode)
    return [rng.choice(encoders)(rng.randbytes(20)).decode() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return train_secret_model(
        samples_from_corpus(read_table(spark, corpus_dir, "documents"))
    )


def test_model_flags_random_tokens_but_not_corpus_words(frame, texts, model):
    corpus_words = sorted(
        {word for _, text in texts[:1000] for word in re.findall("[a-z]{16,}", text)}
    )
    tokens = random_tokens("held out", 200)
    rows = [
        (int(token in tokens), f"see {token} here")
        for token in [*tokens, *corpus_words]
    ]
    counts_df = (
        find_secrets(frame(rows), model).groupBy("doc_id", "secrets.kind").count()
    )
    counts = {
        (is_random, tuple(kinds)): count
        for is_random, kinds, count in counts_df.collect()
    }
    assert counts[1, ("random",)] >= 196 and counts[0, ()] == len(corpus_words) > 0


def test_training_requires_samples_from_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        train_secret_model(spark.sql("SELECT 'name' AS sample, false AS is_random"))


def test_redacts_all_secrets_in_long_text(frame, model):
    redacted_df = redact_secrets(frame([(1, "é 0123456789abcdef " * 30_000)]), model)
    assert redacted_df.first().text == "é <SECRET> " * 30_000


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, corpus_dir, model, capsys):
    find_secrets(read_table(spark, corpus_dir, "documents"), model).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
