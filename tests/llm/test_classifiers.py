"""Tests for the quality, toxicity and language classifiers. All insults are synthetic."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard

from airside.llm import queries
from airside.llm.kneser_ney import KneserNeyPair
from airside.llm.language import train_dictionaries
from airside.llm.quality import (
    estimate_prior,
    fit_positive_unlabelled,
    score_quality,
    train_quality_model,
)
from airside.llm.toxicity import score_toxicity, text_ngrams, train_toxicity_model
from tests.llm.texts import prose, words, write_corpus
from tests.support.compare import as_tuples

OTHER_SYLLABLES = "zky qwo xja czy ämp öth sch ngl yrr".split()


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def with_insults(seed, insult):
    return " ".join(
        insult if i % 25 == 9 else word for i, word in enumerate(words(seed, 120))
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(4000) < prior
    positives = np.column_stack([rng.exponential(0.3, 1000), np.ones(1000)])
    unlabelled = np.column_stack(
        [rng.exponential(0.3, 4000) + 3 * ~is_positive, np.ones(4000)]
    )
    weights, estimated_prior = fit_positive_unlabelled(positives, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ weights > 0) == is_positive) > 0.98


def test_prior_is_one_when_scores_are_indistinguishable():
    assert estimate_prior(np.zeros(5), np.zeros(9)) == 1


def test_sharded_model_detects_unlabelled_low_quality_docs(frame, monkeypatch):
    monkeypatch.setattr("airside.llm.quality.SHARD_DOCUMENTS", 150)
    negatives = [
        (0, sep.join(words(n, 90))) for n in range(50) for sep in (" | ", "$$$ ")
    ]
    unlabelled_df = frame(
        [
            *((1, prose(n)) for n in range(300)),
            *negatives,
            *negatives[:1] * 200,
            (0, None),
        ]
    )
    model = train_quality_model(
        frame([(1, prose(-n - 1000)) for n in range(100)]), unlabelled_df
    )
    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert (
        score_quality(unlabelled_df, model)
        .filter("int(score >= 0.7) != doc_id")
        .isEmpty()
    )


def reference_kneser_ney(texts, vocab_size):
    """Return the probability function of a dict-based interpolated Kneser-Ney trigram model."""
    counts, counts_by_order = (
        Counter(ngram for text in texts for ngram in trigrams(text)),
        [],
    )
    for _ in range(3):
        counts_by_order.insert(0, counts_by_context := defaultdict(Counter))
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        prob = 1 / (vocab_size + 1)
        for context_length, counts_by_context in enumerate(counts_by_order):
            if successors := counts_by_context[ngram[2 - context_length : 2]]:
                prob = (
                    max(successors[ngram[2]] - 0.75, 0) + 0.75 * len(successors) * prob
                ) / successors.total()
        return prob

    return probability


def trigrams(text):
    tokens = [None, None, *text.split()]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def embed_in_filler(seed, *phrases):
    """Interleave phrases with filler words that are short enough to be one token each."""
    filler = [" ".join(word[:4] for word in words(f"{seed} {i}", 9)) for i in range(3)]
    return " ".join(part for pair in zip(filler, [*phrases, "end"]) for part in pair)


def test_toxicity_model_keeps_all_ngrams_and_separates_classes_by_trigrams(
    spark, frame
):
    toxic = [embed_in_filler(n, "you are trash", "bins are great") for n in range(200)]
    non_toxic = [
        embed_in_filler(-n, "you are great", "bins are trash") for n in range(1, 801)
    ]
    rows = [
        (text, int(texts is toxic)) for texts in (toxic, non_toxic) for text in texts
    ]
    model = train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    distinct = [
        {ngram[-n:] for text, _ in rows for ngram in trigrams(text)} for n in (1, 2, 3)
    ]
    assert list(map(len, model.ngrams)) == list(map(len, distinct))

    held_out = [
        (1, embed_in_filler("new", "you are trash")),
        (0, embed_in_filler("new", "you are great")),
    ]
    assert (
        score_toxicity(frame(held_out), model)
        .filter("abs(score - doc_id) > 0.2")
        .isEmpty()
    )

    references = [
        reference_kneser_ney(texts, len(distinct[0])) for texts in (toxic, non_toxic)
    ]
    text = f"{held_out[0][1]} novel {non_toxic[0]}"
    actual = KneserNeyPair(model.ngrams, telling_rate=1).log_chances(text_ngrams(text))
    expected = np.log(
        [[prob_fn(ngram) for prob_fn in references] for ngram in trigrams(text)]
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_predicts_held_out_languages_without_label_leakage(spark, sample, tmp_path):
    masked_rows = [
        (*row[:2], "leak") if is_held_out(row[0]) else row
        for row in sample["documents"]
    ]
    rows = as_tuples(queries.languages(spark, write_corpus(tmp_path, masked_rows)))
    labels = {row[0]: row[2] for row in sample["documents"] if len(row) > 2}
    is_correct = [
        lang == labels[n] for n, held_out, lang, *_ in rows if held_out and n in labels
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.97
    assert all(0 <= row[3] <= 1 and row[2] != "leak" for row in rows)
    assert {row[0] for row in rows if row[2] == "und"} == {
        doc_id
        for doc_id, text, *_ in masked_rows
        if not any(map(str.isalpha, text or ""))
    }


def test_spurious_language_tags_do_not_displace_valid_language(frame, caplog):
    rows = [(n, prose(n), "zz") for n in range(9)] + [
        (n, "", f"tag {n}") for n in range(800)
    ]
    assert list(train_dictionaries(frame(rows))) == ["zz"]
    assert list(
        train_dictionaries(frame([*rows, (0, "Text", "aa")]), max_languages=1)
    ) == ["zz"]
    assert "Not learning 'aa'" in caplog.text
