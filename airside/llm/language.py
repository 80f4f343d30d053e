"""Compression-based language identification.

Each language gets a zstandard dictionary of raw passages from its labelled texts. Most of a text's
words appear in the dictionary for its own language, so that dictionary compresses it best.
"""

import logging
import math
import string
from collections import defaultdict
from collections.abc import Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import (
    map_texts,
    broadcast_with_worker_cache,
    with_struct_fields,
)
from airside.llm.corpus import sample_texts, whole_text

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Model size limits: number of languages, passages per language and characters per passage.
MAX_LANGUAGES = 500
MAX_PASSAGES = 400
PASSAGE_LENGTH = 250

# Compress long texts in chunks, or matches would come from the text itself, not the dictionary.
CHUNK_BYTES = 2048

# The lowest level that tries several matches per position; lower levels double the error rate.
COMPRESSION_LEVEL = 5

_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))


def train_dictionaries(
    labelled_docs: DataFrame,
    max_passages: int = MAX_PASSAGES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang``, sampling at most ``max_passages`` texts and passages.

    Rows with no language or no letters are ignored, and duplicates count once. The result is
    ordered by descending language frequency. Only the ``max_languages`` most frequent languages are
    trained; a warning is logged if any are dropped.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = valid_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [lang for lang, _ in counts.take(max_languages + 1)]
    if len(languages) > max_languages:
        log.warning(
            "Not learning %r or rarer tags, as max_languages is reached",
            languages.pop(),
        )
        valid_docs = valid_docs.filter(F.col("lang").isin(languages))
    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{PASSAGE_LENGTH}}}"), 0
    )
    candidates = sample_texts(valid_docs, max_passages, ["lang"]).select(
        "lang", F.explode(passage_array).alias("text")
    )
    passages_by_lang = defaultdict(list)
    for lang, passage in sample_texts(candidates, max_passages, ["lang"]).collect():
        passages_by_lang[lang].append(passage)
    return {
        lang: _letters(" ".join(sorted(passages_by_lang[lang])))
        for lang in languages
        if lang in passages_by_lang
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add columns for each text's predicted language and the confidence of the prediction.

    - ``best_lang``: the language that compresses the text best, with ties going to the first
      listed. It is ``und`` if the text has no letters or there are no dictionaries.
    - ``margin``: the fraction of bytes saved relative to the second-best language, or to
      compression without a dictionary if there is only one language.
    - ``score``: the margin scaled to a confidence from 0 to 1, equal to 0.5 at ``min_margin``.
    - ``accepted_lang``: ``best_lang``, or ``und`` if the margin is below ``min_margin``.
    """
    get_compressors = broadcast_with_worker_cache(
        docs.sparkSession, _build_compressors, dict(dictionaries)
    )

    def identify(text: str) -> tuple[str, float, float, str]:
        if not get_compressors() or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, UNDETERMINED
        data = _letters(text)
        sizes = {
            lang: _compressed_size(data, compressor)
            for lang, compressor in get_compressors().items()
        }
        lang = min(sizes, key=sizes.get)
        best_size = sizes.pop(lang)
        second_best_size = (
            min(sizes.values())
            if sizes
            else _compressed_size(data, _build_compressor(b""))
        )
        margin = max(0.0, 1 - best_size / second_best_size)
        score = margin and margin / (margin + min_margin)
        return lang, margin, score, lang if margin >= min_margin else UNDETERMINED

    result_schema = (
        "best_lang string, margin double, score double, accepted_lang string"
    )
    return with_struct_fields(docs, map_texts(identify, result_schema, whole_text()))


def _letters(text: str) -> bytes:
    """Normalise case and whitespace and drop digits and punctuation, all weak language signals."""
    return f" {text.lower()} ".encode().translate(_TO_SPACES, _NON_LETTER_BYTES)


def _build_compressors(
    dictionaries: Mapping[str, bytes],
) -> dict[str, zstandard.ZstdCompressor]:
    return {lang: _build_compressor(content) for lang, content in dictionaries.items()}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=MAX_PASSAGES * PASSAGE_LENGTH,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunk_size = math.ceil(len(data) / math.ceil(len(data) / CHUNK_BYTES))
    return sum(
        len(compressor.compress(data[start : start + chunk_size]))
        for start in range(0, len(data), chunk_size)
    )
