"""Score text quality with positive-unlabelled (PU) learning, using trusted texts as positives.

Unlabelled text is a mixture of positives (good) and negatives (bad). Given the positive fraction
(the class prior), the risk on negatives is the unlabelled risk minus the positives' contribution.
That estimate is unbiased but can go negative as a model overfits, so it is clamped at zero (Kiryo
et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The prior is
estimated from the top-scoring texts, where the mixture contains only positives (Garg et al.,
"Mixture Proportion Estimation and PU Learning", 2021).
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import unique_column_name
from airside.llm.batches import map_texts, limit_arrow_batch_size
from airside.llm.corpus import document_key, sample_texts, whole_text
from airside.operators.deletion_vectors import DeletionVectors
from airside.storage import materialize

# Maximum number of positives to train on. All unlabelled text is used, in shards of the given size.
MAX_POSITIVES = 10_000
SHARD_DOCUMENTS = 20_000

# Language-agnostic signals of boilerplate, spam and broken extraction. The last one is learnt:
# the surprisal of each letter given the previous one, under a bigram model of the positives.
FEATURES = (
    "symbols",
    "capitals",
    "digits",
    "stuttered_words",
    "commonest_word",
    "words_without_letters",
    "word_length",
    "sentence_length",
    "repeated_lines",
    "redundancy",
    "strange_spelling",
)

_SYMBOLS = list(b"!#$%&*+<=>@[\\]^_`{|}~")
_UPPERCASE_LETTERS = list(string.ascii_uppercase.encode())
_DIGITS = list(string.digits.encode())
_SENTENCE_TERMINATORS = list(b".!?\n")
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()

_IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_L2_PENALTY = 3e-3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the deviation of a text's features from those of the positives."""

    surprise: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if its features are null."""
        *coefficients, log_odds = self.weights.tolist()
        for i, (coefficient, mean, std) in enumerate(
            zip(coefficients, self.centre, self.spread)
        ):
            excess = (features[i] - float(mean)) / float(std) - 1
            log_odds += coefficient * F.log1p(F.greatest(excess, F.lit(0.0)))
        return F.when(features.isNull(), 0.0).otherwise(
            0.5 + 0.5 * F.tanh(log_odds / 2)
        )


def extract_text_features(text: str, surprisal: np.ndarray) -> np.ndarray | None:
    """Compute the ``FEATURES`` of a text, or return None if it has no words.

    The ratios are smoothed because short texts provide little evidence.
    """
    if not text or text.isspace():
        return None
    data = text.encode()
    words = data.lower().split()
    lines = data.splitlines()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n_bytes = len(data) + 100
    n_words = len(words) + 20
    ratios = [
        counts[_SYMBOLS].sum() / n_bytes,
        counts[_UPPERCASE_LETTERS].sum() / n_bytes,
        counts[_DIGITS].sum() / n_bytes,
        sum(map(eq, words, words[1:])) / n_words,
        max(Counter(words).values(), default=0) / n_words,
        (len(words) - len(data.translate(None, _NON_LETTER_BYTES).split())) / n_words,
        n_bytes / (n_bytes + 10 * n_words),
        n_words / (n_words + 100 * (counts[_SENTENCE_TERMINATORS].sum() + 2)),
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        max(0.0, 1 - 3 * len(zstandard.compress(data, 1)) / n_bytes),
        surprisal.take(_byte_bigrams(data)).sum() / n_bytes,
    ]
    return np.sqrt(ratios)


def train_quality_model(
    positives: DataFrame, unlabelled: DataFrame, max_positives: int = MAX_POSITIVES
) -> QualityModel:
    """Train a quality model on up to ``max_positives`` positives and all unlabelled texts.

    Each unlabelled shard estimates the prior and minimises the risk against the same positives, and
    the results are averaged. Duplicates count once and texts without words are ignored. If either
    input has no texts, there is no evidence of low quality, so the model accepts everything.
    """
    return _train(positives, unlabelled, max_positives)[0]


def score_quality(
    docs: DataFrame, model: QualityModel, output_column: str = "score"
) -> DataFrame:
    """Add the probability that each text is high quality. Texts without words score 0."""
    features_column = unique_column_name("features", docs)
    featurised = docs.withColumn(features_column, _features_column(model.surprise))
    return featurised.withColumn(
        output_column, model.score(F.col(features_column))
    ).drop(features_column)


def score_corpus(
    positives: DataFrame, docs: DataFrame, max_positives: int = MAX_POSITIVES
) -> DataFrame:
    """Train with ``docs`` as the unlabelled set and return a ``score`` for each ``document``.

    Combines :func:`train_quality_model` and :func:`score_quality`, extracting features only once.
    """
    model, featurised = _train(positives, docs, max_positives, document_key())
    return featurised.select("document", model.score(F.col("features")).alias("score"))


def drop_low_quality_documents(
    positives: DataFrame, docs: DataFrame, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score`` in :func:`score_corpus`, unchanged."""
    low_quality = score_corpus(positives, docs).filter(F.col("score") < min_score)
    return DeletionVectors.of_listed(docs, low_quality, [document_key()]).remaining()


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights that minimise the non-negative logistic risk, and the class prior used."""

    def compute_gradients(
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return loss gradients for positives labelled 1 and 0, and unlabelled texts labelled 0."""
        grad_as_negative = _sigmoid(positives @ weights) @ positives / len(positives)
        grad_unlabelled = _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return (
            grad_as_negative - positives.mean(axis=0),
            grad_as_negative,
            grad_unlabelled,
        )

    def positive_vs_unlabelled_gradient(weights: np.ndarray) -> np.ndarray:
        grad_as_positive, _, grad_unlabelled = compute_gradients(weights)
        return grad_as_positive + grad_unlabelled

    def non_negative_risk_gradient(weights: np.ndarray) -> np.ndarray:
        grad_as_positive, grad_as_negative, grad_unlabelled = compute_gradients(weights)
        losses = [
            np.logaddexp(0, inputs @ weights).mean()
            for inputs in (unlabelled, positives)
        ]
        if losses[0] < prior * losses[1]:
            return prior * grad_as_positive
        return prior * grad_as_positive + grad_unlabelled - prior * grad_as_negative

    # Estimate the prior from an initial ranking, then re-estimate it with the improved model.
    weights = _minimise_with_adam(
        positive_vs_unlabelled_gradient, np.zeros(positives.shape[1])
    )
    for _ in range(2):
        prior = estimate_prior(positives @ weights, unlabelled @ weights)
        weights = _minimise_with_adam(non_negative_risk_gradient, weights)
    return weights, prior


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the class prior as the ratio of unlabelled to positive upper-tail fractions.

    Uses the score threshold that gives the tightest upper bound on the prior.
    """
    thresholds = np.sort(positive_scores)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = 1 - np.searchsorted(np.sort(unlabelled_scores), thresholds) / len(
        unlabelled_scores
    )
    error_margin = len(thresholds) ** -0.5 + len(unlabelled_scores) ** -0.5
    best = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(min(1.0, unlabelled_tail[best] / positive_tail[best]))


def _train(
    positives: DataFrame, unlabelled: DataFrame, max_positives: int, *keys: Column
) -> tuple[QualityModel, DataFrame]:
    """Return the model and the materialized ``keys`` and ``features`` of the unlabelled rows."""
    sample = sample_texts(positives, max_positives)
    surprisal = _compute_bigram_surprisal(sample)
    positive_features = _to_feature_matrix(
        sample.select(_features_column(surprisal)).toArrow()
    )
    featurised = materialize(
        unlabelled.select(*keys, _features_column(surprisal)), "features"
    )
    zeros = np.zeros(len(FEATURES))
    model = QualityModel(
        surprisal, zeros, zeros + 1, np.append(zeros, np.inf), prior=1.0
    )
    if len(positive_features):
        mean = positive_features.mean(axis=0)
        std = positive_features.std(axis=0) + 0.02
        if params := _fit_shards(positive_features, featurised, mean, std):
            model = QualityModel(
                surprisal, mean, std, np.array(params[:-1]), params[-1]
            )
    return model, featurised


def _fit_shards(
    positive_features: np.ndarray,
    featurised: DataFrame,
    mean: np.ndarray,
    std: np.ndarray,
) -> list[float]:
    """Fit each unlabelled shard and return the averaged weights, followed by the averaged prior."""
    broadcast_positives = featurised.sparkSession.sparkContext.broadcast(
        _inputs(positive_features, mean, std)
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights, prior = fit_positive_unlabelled(
            broadcast_positives.value, _inputs(_to_feature_matrix(shard), mean, std)
        )
        return pa.table(
            {"size": [shard.num_rows], "fitted": [np.append(weights, prior)]}
        )

    n_shards = max(1, math.ceil(featurised.count() / SHARD_DOCUMENTS))
    averages = (
        featurised.select("features")
        .dropna()
        .distinct()
        .withColumn("shard", F.pmod(F.xxhash64("features"), n_shards))
        .groupBy("shard")
        .applyInArrow(fit_shard, "size bigint, fitted array<double>")
        .select("size", F.posexplode("fitted"))
        .groupBy("pos")
        .agg(F.expr("sum(size * col) / sum(size)"))
    )
    return [value for _, value in sorted(averages.collect())]


def _compute_bigram_surprisal(texts: DataFrame) -> np.ndarray:
    """Return the surprisal of the second letter of each bigram, as a fraction of eight bits."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256 * 256, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(
                    counts, _byte_bigrams(text.as_py().encode()).astype(np.intp), 1
                )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_bigrams, "pair bigint, count bigint")
    total_counts = partial_counts.groupBy("pair").sum("count")
    counts = 1 + np.bincount(*map(np.array, total_counts.toArrow()), 256 * 256).reshape(
        256, 256
    )
    bits = np.log2(counts[:, _IS_LETTER].sum(axis=1, keepdims=True) / counts)
    return (bits / 8 * np.outer(_IS_LETTER, _IS_LETTER)).astype(np.float32).ravel()


def _byte_bigrams(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data.lower(), np.uint8).astype(np.uint16)
    return codes[:-1] << 8 | codes[1:]


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Optimise the weights with Adam. The last weight is the intercept.

    The other weights are L2-regularised and constrained to be non-positive, so that a low-quality
    signal can never raise a score.
    """
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(weights) + _L2_PENALTY * np.append(weights[:-1], 0)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def _features_column(surprisal: np.ndarray) -> Column:
    features = map_texts(
        lambda text: extract_text_features(text, surprisal),
        "array<double>",
        whole_text(),
    )
    return features.alias("features")


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    """Stack the distinct feature vectors into a matrix, sorted for a deterministic row order."""
    values = table["features"].combine_chunks().flatten().to_numpy()
    return np.unique(values.reshape(-1, len(FEATURES)), axis=0)


def _inputs(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Build the design matrix: ``log1p`` of each z-score's excess over 1, plus an intercept."""
    excess = np.maximum((features - mean) / std - 1, 0)
    return np.hstack([np.log1p(excess), np.ones((len(features), 1))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
