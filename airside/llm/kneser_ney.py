"""Interpolated Kneser-Ney models of marked and ordinary text, with pooled counts for rare n-grams.

Each class has its own counts at every order: raw counts at the highest order, and continuation
counts (distinct preceding tokens) below it. Models trained on those alone differ by chance on every
rare n-gram, and that noise masks the few discriminative ones. Each per-class count is therefore
weighted by the probability that the n-gram is characteristic of marked text. The remainder is
pooled across both classes and split in the class proportions of the backoff n-gram. That
probability is estimated from distinct contexts, so a duplicated passage counts only once.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import runs
from airside.storage import materialize

# Token IDs take TOKEN_BITS bits, so an n-gram packs into one long, last token in the lowest bits.
ORDER = 3
TOKEN_BITS = 21

DISCOUNT = 0.75

# The marked fraction of an n-gram's contexts has a beta prior. The rare discriminative n-grams use
# this shape; all others use a prior centred on the overall fraction, with this concentration.
DISCRIMINATIVE_RATE = 0.002
DISCRIMINATIVE_BETA_SHAPE = (6.0, 0.5)
NEUTRAL_CONCENTRATION = 20.0

CLASSES = ["marked", "ordinary"]
_CONTEXT_COUNT_COLUMNS = [f"{label}_contexts" for label in CLASSES]

# To limit memory, n-grams are weighted in 2 ** _PARTITION_BITS partitions. No context is split.
_PARTITION_BITS = 5


class _NgramTable(NamedTuple):
    """Sorted n-grams of one order and their contexts, with a probability mass column per class."""

    ngrams: np.ndarray
    own_mass: np.ndarray
    contexts: np.ndarray
    backoff_mass: np.ndarray


# Sentinel first row of each order, used for unseen n-grams and contexts.
_EMPTY_NGRAM_TABLE = _NgramTable(
    np.array([-1]), np.float32([[0, 0]]), np.array([-1]), np.float32([[1, 1]])
)


class KneserNeyPair:
    """The marked and ordinary language models, built from the output of :func:`count_ngrams`.

    A ``telling_rate`` of 1 disables pooling, giving a standard Kneser-Ney model for each class.
    """

    def __init__(
        self, tables: list[pd.DataFrame], telling_rate: float = DISCRIMINATIVE_RATE
    ):
        class_totals = tables[0][CLASSES].sum().to_numpy()
        class_priors = ((class_totals + 1) / (class_totals.sum() + 2)).astype(
            np.float32
        )
        self._uniform = 1 / (len(tables[0]) + 1)
        self._orders = []
        lower_order = _EMPTY_NGRAM_TABLE
        class_shares = class_priors[None]
        for length, table in enumerate(tables, 1):
            partition_tables = [_EMPTY_NGRAM_TABLE]
            next_shares = [class_priors[None]]
            shift = max(TOKEN_BITS, length * TOKEN_BITS - _PARTITION_BITS)
            for partition in (
                table[rows] for rows in runs(table["ngram"].to_numpy() >> shift)
            ):
                ngrams = partition["ngram"].to_numpy()
                class_counts = partition[CLASSES].to_numpy(np.float32)
                pooled_counts = class_counts.sum(axis=1, keepdims=True)
                posterior = _discriminative_posterior(
                    partition, float(class_priors[0]), telling_rate * all(class_totals)
                )
                pooled_weights = (1 - posterior) * class_shares[
                    _find_indices(lower_order.ngrams, ngrams & _ngram_mask(length - 1))
                ]
                counts = posterior * class_counts + pooled_weights * pooled_counts
                discounts = (
                    posterior * np.minimum(class_counts, DISCOUNT)
                    + pooled_weights * DISCOUNT
                )
                partition_tables.append(_normalise_counts(ngrams, counts, discounts))
                if length < ORDER:
                    next_shares.append(counts / pooled_counts)
            lower_order = _NgramTable(*map(np.concatenate, zip(*partition_tables)))
            class_shares = np.concatenate(next_shares)
            self._orders.append(lower_order)

    def log_chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram's last token in marked and in ordinary text."""
        probs = np.full((len(ngrams), 2), self._uniform)
        for length, table in enumerate(self._orders, 1):
            suffixes, inverse = np.unique(
                ngrams & _ngram_mask(length), return_inverse=True
            )
            probs *= table.backoff_mass.take(
                _find_indices(table.contexts, suffixes >> TOKEN_BITS)[inverse], 0
            )
            probs += table.own_mass.take(
                _find_indices(table.ngrams, suffixes)[inverse], 0
            )
        return np.log(probs)


def encode_ngrams(tokens: np.ndarray) -> np.ndarray:
    """Return the packed n-gram ending at each token, zero-padded at the start of the text."""
    ngrams = tokens.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= tokens[:-lag] << (lag * TOKEN_BITS)
    return ngrams


def count_ngrams(texts: DataFrame) -> list[pd.DataFrame]:
    """Count the n-grams in the ``ngrams`` array column, by the boolean class label ``is_marked``.

    Returns one table per order, lowest first, with per-class counts and distinct context counts.
    Each table has at most one row per input token, so the caller must limit the number of tokens.
    """
    # At the highest order, an n-gram's context is its preceding and following token.
    context_tokens = [
        F.expr(f"get(ngrams, pos + {offset}) & {_ngram_mask(1)}")
        for offset in (-ORDER, 1)
    ]
    occurrences = texts.select("*", F.posexplode("ngrams").alias("pos", "ngram"))
    higher_order = occurrences.groupBy("ngram", F.hash(*context_tokens)).agg(
        F.count_if("is_marked").alias("marked"),
        F.count_if(~F.col("is_marked")).alias("ordinary"),
    )
    tables = []
    for length in range(ORDER, 0, -1):
        context_counts = [F.count_if(F.col(label) > 0) for label in CLASSES]
        counts = (
            [F.sum(label) for label in CLASSES] if length == ORDER else context_counts
        )
        ngram_counts = higher_order.groupBy(
            F.col("ngram").bitwiseAND(_ngram_mask(length)).alias("ngram")
        ).agg(
            *(
                count.cast("int").alias(name)
                for name, count in zip(
                    CLASSES + _CONTEXT_COUNT_COLUMNS, counts + context_counts
                )
            )
        )
        higher_order = materialize(ngram_counts, "ngrams")
        tables.insert(0, _sort_and_downcast(higher_order.toArrow()))
    return tables


def _sort_and_downcast(table: pa.Table) -> pd.DataFrame:
    """Sort by n-gram and downcast each count column to the smallest dtype that fits."""
    sort_indices = table["ngram"].to_numpy().argsort()
    columns = {"ngram": table["ngram"].to_numpy()[sort_indices]}
    for name in CLASSES + _CONTEXT_COUNT_COLUMNS:
        counts = table[name].to_numpy()
        columns[name] = counts.astype(np.min_scalar_type(counts.max(initial=0)))[
            sort_indices
        ]
    return pd.DataFrame(columns, copy=False)


def _find_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or 0 if it is missing."""
    indices = np.searchsorted(keys, values, "right") - 1
    return indices * (keys[indices] == values)


def _ngram_mask(length: int) -> int:
    return (1 << (length * TOKEN_BITS)) - 1


def _discriminative_posterior(
    table: pd.DataFrame, marked_prior: float, telling_rate: float
) -> np.ndarray:
    """Return the probability that each n-gram is discriminative, given per-class context counts."""
    neutral_shape = (
        NEUTRAL_CONCENTRATION * marked_prior,
        NEUTRAL_CONCENTRATION * (1 - marked_prior),
    )

    def compute_posterior(n_marked: int, n_ordinary: int) -> float:
        discriminative_loglik, neutral_loglik = (
            _log_beta(alpha + n_marked, beta + n_ordinary) - _log_beta(alpha, beta)
            for alpha, beta in (DISCRIMINATIVE_BETA_SHAPE, neutral_shape)
        )
        neutral_weight = (1 - telling_rate) * math.exp(
            neutral_loglik - discriminative_loglik
        )
        return telling_rate / (telling_rate + neutral_weight)

    n_marked, n_ordinary = (
        table[name].to_numpy(np.int64) for name in _CONTEXT_COUNT_COLUMNS
    )
    inverse, unique_pairs = pd.factorize(n_marked << 32 | n_ordinary)
    posteriors = [
        compute_posterior(*divmod(pair, 1 << 32)) for pair in unique_pairs.tolist()
    ]
    return np.array(posteriors, np.float32)[inverse, None]


def _log_beta(alpha: float, beta: float) -> float:
    return math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)


def _normalise_counts(
    ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray
) -> _NgramTable:
    """Normalise each class's counts per context, assigning the discounted mass to the backoff."""
    contexts, starts, context_indices = np.unique(ngrams >> TOKEN_BITS, True, True)
    totals, discount_totals = (
        np.add.reduceat(values, starts, dtype=float) for values in (counts, discounts)
    )
    scale = np.divide(1, totals, out=np.zeros_like(totals), where=totals > 0)
    own_mass = (counts - discounts) * scale[context_indices]
    backoff_mass = discount_totals * scale + (totals == 0)
    return _NgramTable(
        ngrams, own_mass.astype(np.float32), contexts, backoff_mass.astype(np.float32)
    )
