"""Count corpus tokens once, and derive statistics for any context limit from a length histogram.

The histogram is exact and small: n distinct lengths require at least n * (n - 1) / 2 tokens.
"""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import map_text_slices
from airside.llm.byte_bpe import SPLIT_PATTERN, broadcast_codec
from airside.llm.corpus import whole_text
from airside.operators.ordering import order_by_id, with_exclusive_prefix_sums
from airside.sources.literals import literal_array, literal_table
from airside.storage import materialize


def with_token_counts(
    docs: DataFrame, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add each text's ``n_tokens`` using a byte-level BPE rank file, excluding special tokens."""
    get_codec = broadcast_codec(docs.sparkSession, ranks_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return get_codec().encode(texts, pattern).value_lengths().cast(pa.int64())

    return docs.withColumn(
        "n_tokens", map_text_slices(count_tokens, "bigint", whole_text())
    )


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` (null counts as 0), with its ``n_docs`` and:

    - ``docs_longer`` and ``tokens_longer``, the suffix sums over all longer documents;
    - ``total_docs`` and ``total_tokens`` of the corpus;
    - ``share_within``, the fraction of documents of at most this length;
    - ``truncated_tokens``, the tokens that remain if every document is truncated to this length.
    """
    by_length = token_counts.groupBy(
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")
    )
    histogram = materialize(
        by_length.agg(F.count("*").alias("n_docs")), "lengths"
    ).selectExpr(
        "*",
        "n_docs AS docs_longer",
        "n_docs * n_tokens AS tokens_longer",
        "-n_tokens AS place",
    )
    totals = {
        f"total_{unit}": histogram.agg(F.sum(f"{unit}_longer")).scalar()
        for unit in ("docs", "tokens")
    }
    suffix_sums = with_exclusive_prefix_sums(
        order_by_id(histogram, "place"), {"docs_longer": [], "tokens_longer": []}
    )
    return suffix_sums.withColumns(totals).selectExpr(
        "* EXCEPT (place)",
        "(total_docs - docs_longer) / total_docs AS share_within",
        "total_tokens - tokens_longer + n_tokens * docs_longer AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` for each distinct ``context_limit``.

    Totals come from the suffix sums at the first length above the limit. An empty corpus returns
    zeros.
    """
    requested_limits = literal_table(
        histogram.sparkSession,
        ({"context_limit": n} for n in limits),
        "context_limit bigint",
    )
    exploded = histogram.withColumn(
        "context_limit", F.explode(literal_array(limits, "bigint"))
    )
    return (
        exploded.unionByName(requested_limits, allowMissingColumns=True)
        .withColumn("is_cut", F.expr("n_tokens > context_limit"))
        .groupBy("context_limit")
        .agg(
            F.expr("max(if(is_cut, docs_longer + n_docs, 0)) AS docs_cut"),
            F.expr("max(if(is_cut, tokens_longer + n_docs * n_tokens, 0)) AS held"),
            F.expr("coalesce(max(total_tokens), 0) AS total_tokens"),
        )
        .withColumn("tokens_cut", F.expr("held - context_limit * docs_cut"))
        .selectExpr(
            "context_limit",
            "docs_cut",
            "tokens_cut",
            "total_tokens - tokens_cut AS tokens_kept",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per distinct ``share``, the smallest ``n_tokens`` covering that fraction of documents.

    An empty corpus has no quantiles.
    """
    return (
        histogram.withColumn("share", F.explode(literal_array(probabilities, "double")))
        .filter("share_within >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
