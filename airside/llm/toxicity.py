"""Score toxicity by the likelihood ratio between toxic and non-toxic language models.

Words are lowercased and split into subword tokens of up to five characters, so that inflected forms
of a word share its stem.
"""

import math
import re
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from airside.llm.batches import (
    map_text_slices,
    map_texts,
    broadcast_with_worker_cache,
    with_struct_fields,
)
from airside.llm.corpus import whole_text
from airside.llm.kneser_ney import (
    TOKEN_BITS,
    KneserNeyPair,
    encode_ngrams,
    count_ngrams,
)
from airside.operators.joins import adaptive_lookup
from airside.operators.ordering import order_by_id, with_exclusive_prefix_sums
from airside.storage import materialize

# Each class is trained on whole texts totalling at most this many characters, which bounds the
# model size.
MAX_CHARACTERS = 4_000_000

# Cap on the effective number of tokens that count towards a score, however long the text is.
EVIDENCE_TOKENS = 300

_TOKEN_PATTERN = re.compile(" ?[^ ]{1,5}")
_SEPARATORS = (string.whitespace + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class ToxicityModel:
    """The n-gram counts of the labelled texts, and the prior log-odds that a text is toxic."""

    ngrams: list[pd.DataFrame]
    prior_log_odds: float


def text_ngrams(text: str) -> np.ndarray:
    """Hash each subword of a text to a token id, and return the n-gram ending at each token."""
    subwords = _TOKEN_PATTERN.findall(
        f" {text.lower()}".encode().translate(_TO_SPACES).decode()
    )
    hashes = np.fromiter(map(xxh32_intdigest, subwords), np.int64, len(subwords))
    return encode_ngrams(hashes >> (32 - TOKEN_BITS))


def train_toxicity_model(
    labelled_docs: DataFrame, max_characters: int = MAX_CHARACTERS
) -> ToxicityModel:
    """Count every n-gram in a sample of the texts whose ``toxic`` label is 1 or 0.

    Each class's distinct texts are sampled in hash order up to a total of ``max_characters``. The
    prior is computed before sampling. If either class has no texts, the models are identical and
    every text scores the prior.
    """
    valid_docs = labelled_docs.where("toxic IN (0, 1)")
    deduplicated = valid_docs.select(
        whole_text().alias("text"), F.expr("toxic = 1 AS is_marked")
    ).distinct()
    keyed = deduplicated.selectExpr(
        "*", "xxhash64(text) AS key", "bigint(length(text)) AS size"
    )
    texts = materialize(keyed, "labelled")
    class_counts = dict(texts.groupBy("is_marked").count().collect())
    # The pseudocounts assume that toxic text is rare unless the labels show otherwise.
    prior_odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 9)

    candidates = texts.where(F.col("size") <= max_characters).withColumn(
        "used", F.col("size")
    )
    prefix_sums = with_exclusive_prefix_sums(
        order_by_id(candidates.drop("text"), "key"), {"used": ["is_marked"]}
    )
    sample_keys = materialize(
        prefix_sums.where(F.expr("used + size") <= max_characters), "sample"
    )
    sample = adaptive_lookup(
        texts, sample_keys, ["is_marked", "key"], "key", "left_semi"
    )
    ngrams = map_texts(text_ngrams, "array<bigint>", F.col("text")).alias("ngrams")
    return ToxicityModel(
        count_ngrams(sample.select(ngrams, "is_marked")), math.log(prior_odds)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio``, the toxic minus the non-toxic log-likelihood per token, and a ``score``.

    The score, from 0 to 1, is the prior updated by that ratio. A text without words scores the prior.
    """
    get_models = broadcast_with_worker_cache(
        docs.sparkSession, KneserNeyPair, model.ngrams
    )
    prior_log_odds = model.prior_log_odds

    def score_slice(texts: pa.Array) -> pa.Array:
        ngrams = [text_ngrams(text) for text in texts.to_pylist()]
        lengths = np.array([len(doc_ngrams) for doc_ngrams in ngrams])
        logp_toxic, logp_nontoxic = get_models().log_chances(np.concatenate(ngrams)).T
        log_ratio_sums = np.bincount(
            np.arange(len(ngrams)).repeat(lengths),
            logp_toxic - logp_nontoxic,
            len(ngrams),
        )
        log_odds = prior_log_odds + log_ratio_sums * EVIDENCE_TOKENS / (
            lengths + EVIDENCE_TOKENS
        )
        fields = [
            log_ratio_sums / np.maximum(lengths, 1),
            0.5 + 0.5 * np.tanh(log_odds / 2),
        ]
        return pa.StructArray.from_arrays(fields, ["log_ratio", "score"])

    return with_struct_fields(
        docs,
        map_text_slices(score_slice, "log_ratio double, score double", whole_text()),
    )
