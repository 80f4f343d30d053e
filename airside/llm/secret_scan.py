"""Detect and redact credentials using only built-in Spark functions.

Three regexes match well-known formats. Any other long token is scored by two character-level Markov
models, one of random strings and one of ordinary identifiers. It is flagged as a secret if their
mean log-likelihood ratio reaches a threshold.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.corpus import whole_text
from airside.llm.spans import find_spans, let, replace_spans
from airside.sources.literals import literal_array


@dataclass(frozen=True)
class Rule:
    """Flags a capture ``group`` of ``pattern`` that has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


# Values assigned to a credential-like name, access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# The candidate tokens scored by the models, and their alphabet.
MODEL_CANDIDATE_RULE = Rule("random", "[A-Za-z0-9+/_-]{16,}={0,2}")
ALPHABET = string.ascii_letters + string.digits + "+/_-="

# Uniform smoothing weight for each model, so that no single unseen bigram dominates the score.
UNIFORM_WEIGHT = 0.03

# Maximum total weight, in bigrams, per origin and class, so that a corpus's many words do not
# outweigh the few identifier samples.
ORIGIN_WEIGHT = 100_000


@dataclass(frozen=True)
class SecretModel:
    """Per character bigram, log P(second | first) in random strings minus that in identifiers."""

    log_ratios: Sequence[float]

    def mean_log_ratio(self, token: Column) -> Column:
        """Return a candidate token's mean log-likelihood ratio per bigram, ignoring padding."""
        ratio_table = literal_array(self.log_ratios, "double")

        def average_ratios(indices: Column) -> Column:
            next_indices = F.slice(indices, 2, F.size(indices))
            ratios = F.transform(
                next_indices,
                lambda second, i: ratio_table[_bigram_index(indices[i], second)],
            )
            return F.aggregate(ratios, F.lit(0.0), lambda acc, x: acc + x) / F.size(
                next_indices
            )

        return let(
            F.transform(F.split(F.rtrim(token, F.lit("=")), ""), _place), average_ratios
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both models to all the strings in ``sample``, as labelled by the boolean ``is_random``.

    The optional ``origin`` column identifies each sample's source and must have low cardinality.
    Nulls and characters outside the alphabet are ignored. Raises ``ValueError`` if either class has
    no samples, since the model could not detect anything.
    """
    origin = (
        F.col("origin") if "origin" in samples.columns else F.lit("").alias("origin")
    )
    tokens = F.regexp_extract_all("sample", F.lit(r"[A-Za-z0-9+/_=-]{2,}"), 0)
    bigram_counts = (
        samples.filter("is_random IS NOT NULL")
        .select("is_random", origin, F.explode(tokens).alias("token"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("token") - 1)))
        .groupBy("is_random", "origin", F.expr("substring(token, at, 2)"))
        .count()
    )
    counts_by_origin = defaultdict(Counter)
    for is_random, origin_name, bigram, count in bigram_counts.collect():
        counts_by_origin[is_random, origin_name][
            _bigram_index(*map(ALPHABET.index, bigram))
        ] = count
    class_counts = {True: Counter(), False: Counter()}
    for (is_random, _), origin_counts in counts_by_origin.items():
        weight = min(1, ORIGIN_WEIGHT / origin_counts.total())
        class_counts[is_random].update(
            {bigram: weight * count for bigram, count in origin_counts.items()}
        )
    if not all(class_counts.values()):
        raise ValueError("The secret models need both random and ordinary samples")
    probs = zip(
        _transition_probabilities(class_counts[True]),
        _transition_probabilities(class_counts[False]),
    )
    return SecretModel(
        [round(math.log(p_random / p_ordinary), 3) for p_random, p_ordinary in probs]
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = 0.5,
    rules: Sequence[Rule] = RULES,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end`` (0-based code point offsets).

    Findings are sorted by start, then by rule order, with the models' ``random`` kind last. Rules
    are applied independently, so findings may overlap. A null or empty text has none. A finding
    covers its rule's capture group or, with ``whole_matches``, the full match, such as both name
    and value.
    """
    return docs.withColumn(
        "secrets", _secrets_column(model, min_log_ratio, rules, whole_matches)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = 0.5,
    rules: Sequence[Rule] = RULES,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Redact :func:`find_secrets` findings in ``text``. Null and secret-free texts are unchanged."""

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, replace_spans(whole_text(), spans, placeholder)
        )

    secrets = _secrets_column(model, min_log_ratio, rules)
    return docs.withColumn("text", F.coalesce(let(secrets, redact), "text"))


def _secrets_column(
    model: SecretModel,
    min_log_ratio: float,
    rules: Sequence[Rule],
    whole_matches: bool = False,
) -> Column:
    def apply_rule(text: Column, rule_index: int, rule: Rule) -> Column:
        def is_secret(span: Column) -> Column:
            if rule is MODEL_CANDIDATE_RULE:
                return model.mean_log_ratio(span["value"]) >= min_log_ratio
            return F.length(span["value"]) >= rule.min_length

        def with_sort_key(span: Column) -> Column:
            start = span["start"].alias("start")
            end = span["end"].alias("end")
            finding = F.struct(F.lit(rule.kind).alias("kind"), start, end)
            return F.struct(
                start, F.lit(rule_index).alias("place"), finding.alias("find")
            )

        spans = find_spans(text, rule.pattern, rule.group, whole_matches)
        return F.transform(F.filter(spans, is_secret), with_sort_key)

    def apply_all_rules(text: Column) -> Column:
        findings_by_rule = [
            apply_rule(text, i, rule)
            for i, rule in enumerate([*rules, MODEL_CANDIDATE_RULE])
        ]
        return F.sort_array(F.concat(*findings_by_rule))["find"]

    return let(whole_text(), apply_all_rules)


def _place(character: Column) -> Column:
    ascii_to_index = literal_array(
        (ALPHABET.find(chr(code)) for code in range(128)), "int"
    )
    return ascii_to_index[F.ascii(character)]


def _bigram_index(first: Column | int, second: Column | int) -> Column | int:
    """Return a bigram's flat index from the alphabet indices of its two characters."""
    return first * len(ALPHABET) + second


def _transition_probabilities(counts: Counter) -> list[float]:
    """Convert bigram counts to P(second | first), backing off to unigram frequencies."""
    indices = range(len(ALPHABET))
    count_matrix = [
        [counts[first * len(indices) + second] for second in indices]
        for first in indices
    ]
    unigram_probs = _normalise_weights(
        [sum(column) + 1 for column in zip(*count_matrix)]
    )
    return [
        (1 - UNIFORM_WEIGHT) * prob + UNIFORM_WEIGHT / len(indices)
        for row in count_matrix
        for prob in _normalise_weights(
            [count + len(indices) * prior for count, prior in zip(row, unigram_probs)]
        )
    ]


def _normalise_weights(weights: Sequence[float]) -> list[float]:
    total = sum(weights)
    return [weight / total for weight in weights]
