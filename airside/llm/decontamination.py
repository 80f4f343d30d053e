"""Detect benchmark contamination in training documents using only built-in Spark functions.

Texts are split into lowercase alphanumeric words; in scripts without spaces, each character is a
word. A document overlaps a benchmark item if at least 13 words match in an aligned 16-word window.
Items under 16 words are compared in full, allowing two mismatches for 12 or more words, one for 9
or more, and none below that.

Each position is hashed with three spaced seed masks that skip some of the words. At least one mask
avoids all mismatches in any overlap, so joining on the hashes has no false negatives. Items too
short for the masks are hashed in full. Each candidate match is then verified against its context.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import unique_column_name
from airside.llm.corpus import document_key, whole_text
from airside.llm.spans import let
from airside.operators.deletion_vectors import DeletionVectors
from airside.operators.joins import lookup, adaptive_lookup
from airside.storage import materialize

log = logging.getLogger(__name__)

# Unicode blocks for Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\x{20000}-\x{3ffff}"
WORD_PATTERN = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]"

# Items with fewer words than this, such as "True", would cause false positives in clean text.
MIN_WORDS = 3

# Spaced seed masks (1: hashed, 0: ignored), and the mismatches tolerated by minimum window length.
SEED_MASKS = ("1011111", "11101011", "1100100111")
MAX_MISMATCHES_BY_WINDOW = {16: 3, 12: 2, 9: 1, 7: 0}

# Benchmark seeds are broadcast as a Bloom filter of at most 2 ** BLOOM_INDEX_BITS longs, regardless
# of their number. Only corpus seeds that pass the filter are materialised and shuffled.
BLOOM_INDEX_BITS = 22

_MAX_WINDOW = max(MAX_MISMATCHES_BY_WINDOW)
_MIN_WINDOW = min(MAX_MISMATCHES_BY_WINDOW)
_CONTEXT_WORDS = _MAX_WINDOW - _MIN_WINDOW


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each overlapping pair of document and benchmark item (``item_id``, ``text``).

    ``document`` holds the ``doc_id`` and a text hash, so documents with null or duplicate ids stay
    distinct and duplicate rows appear once. ``first_word`` is the 0-based word offset of the first
    verified match in the document, and ``equal_words`` the maximum matching words in one window.
    Items shorter than ``min_words`` are skipped; their count is logged as a warning, and
    :func:`get_short_benchmark_items` returns them.
    """
    lengths = dict(
        benchmark.groupBy(F.least(F.size(_words()), F.lit(_MIN_WINDOW)))
        .count()
        .collect()
    )
    masks = [
        *SEED_MASKS,
        *("1" * n for n in sorted(lengths) if max(1, min_words) <= n < _MIN_WINDOW),
    ]
    if min(lengths, default=min_words) < min_words:
        n_skipped = get_short_benchmark_items(benchmark, min_words).count()
        log.warning("%d benchmark items are too short to be looked for", n_skipped)
    hits = _hits(docs, benchmark.filter(F.size(_words()) >= min_words), masks)
    return (
        hits.withColumn(
            "equal_words", _count_matching_words(F.col("around"), F.col("expected"))
        )
        .groupBy("document", "item_id")
        .agg(
            F.expr("min(position) FILTER (WHERE equal_words >= needed) AS first_word"),
            F.max("equal_words").alias("equal_words"),
        )
        .filter("first_word IS NOT NULL")
    )


def get_short_benchmark_items(
    benchmark: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the benchmark items that have too few words to search for."""
    return benchmark.filter(F.size(_words()) < max(1, min_words))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add a ``contaminated`` flag and ``n_items``, the number of overlapping benchmark items.

    Null and empty texts are clean, as is every text if the benchmark is empty. Items that share
    an id, including null, are counted once.
    """
    join_key = unique_column_name("document", docs)
    count_col = unique_column_name("overlaps", docs)
    overlaps = find_overlaps(docs, benchmark, min_words).groupBy(
        F.col("document").alias(join_key)
    )
    counts = materialize(overlaps.agg(F.count("*").alias(count_col)), "leaks")
    joined = adaptive_lookup(
        docs.withColumn(join_key, document_key()), counts, [join_key], "doc_id"
    )
    flags = {"n_items": F.zeroifnull(count_col), "contaminated": F.isnotnull(count_col)}
    return joined.withColumns(flags).drop(join_key, count_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` considers clean, unchanged and unshuffled."""
    overlaps = find_overlaps(docs, benchmark, min_words)
    return DeletionVectors.of_listed(docs, overlaps, [document_key()]).remaining()


def _hits(docs: DataFrame, benchmark: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Find candidate matches by joining on seed, deduplicating contexts within each text first."""
    is_valid = F.expr(
        f"position + width <= n_words AND (width >= {_MIN_WINDOW} OR width = n_words)"
    )
    item_seeds = _extract_spaced_seeds(benchmark, F.col("item_id"), masks).filter(
        is_valid
    )
    items = item_seeds.select(
        "seed", "item_id", F.col("around").alias("expected"), _min_matching_words()
    )
    items = materialize(items.distinct(), "benchmark-seeds")
    bloom = items.groupBy(_bloom_slot().alias("slot")).agg(
        F.bit_or(_bloom_mask()).alias("bits")
    )
    candidates = (
        _extract_spaced_seeds(docs, document_key(), masks)
        .join(F.broadcast(bloom), _bloom_slot() == F.col("slot"))
        .filter(F.col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask())
        .groupBy("document", "seed", "around")
        .agg(F.min("position").alias("position"))
        .withColumn("spread", F.hash("document", "around"))
    )
    return lookup(
        materialize(candidates, "seed-hits"), items, ["seed"], "spread", "inner"
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower(whole_text()), F.lit(WORD_PATTERN), 0)


def _extract_spaced_seeds(
    texts: DataFrame, id_col: Column, masks: Sequence[str]
) -> DataFrame:
    """Return one ``seed`` per ``position`` and mask, with hashed context words in ``around``."""
    padding = F.array_repeat(F.lit(None).cast("int"), _CONTEXT_WORDS)
    padded = F.concat(
        padding, F.transform(_words(), lambda word: F.hash(word)), padding
    )
    n_words = F.size("words") - 2 * _CONTEXT_WORDS
    widths = list(map(len, masks))
    positions = F.when(
        n_words >= min(widths), F.sequence(F.lit(0), n_words - min(widths))
    )

    def hash_seed(mask: str) -> Column:
        indices = (
            F.col("position") + offset
            for offset, bit in enumerate(mask, _CONTEXT_WORDS)
            if bit == "1"
        )
        return F.xxhash64(
            F.lit(int(mask, 2)), *(F.get("words", index) for index in indices)
        )

    return (
        texts.select(id_col, padded.alias("words"))
        .withColumn("position", F.explode(positions))
        .select(
            "*", F.posexplode(F.array(*map(hash_seed, masks))).alias("mask", "seed")
        )
        .withColumn(
            "around",
            F.slice("words", F.col("position") + 1, _CONTEXT_WORDS + _MAX_WINDOW),
        )
        .withColumns({"n_words": n_words, "width": F.lit(widths)[F.col("mask")]})
        .drop("words")
    )


def _bloom_slot() -> Column:
    return F.shiftrightunsigned("seed", 64 - BLOOM_INDEX_BITS)


def _bloom_mask() -> Column:
    """Return the bitmask of a seed's three bits within its Bloom filter slot."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )


def _min_matching_words() -> Column:
    """Return how many words must match within a window for an item of length ``n_words``."""
    length = F.least("n_words", F.lit(_MAX_WINDOW))
    max_mismatches = F.greatest(
        *(
            F.when(length >= min_length, limit)
            for min_length, limit in MAX_MISMATCHES_BY_WINDOW.items()
        )
    )
    return (length - F.zeroifnull(max_mismatches)).alias("needed")


def _count_matching_words(doc_words: Column, item_words: Column) -> Column:
    """Return the maximum number of matching words in any window around a seed hit."""
    flags = F.zip_with(
        doc_words, item_words, lambda a, b: F.when(a == b, 1).otherwise(0)
    )
    match_bits = F.aggregate(flags, F.lit(0), lambda acc, flag: 2 * acc + flag)
    window_masks = [
        ((1 << _MAX_WINDOW) - 1) << start for start in range(_CONTEXT_WORDS + 1)
    ]
    return let(
        match_bits,
        lambda bits: F.greatest(
            *(F.bit_count(bits.bitwiseAND(mask)) for mask in window_masks)
        ),
    )
