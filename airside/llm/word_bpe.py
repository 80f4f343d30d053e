"""Encode text with the tokenizers library, caching the token ids of previously seen words."""

import json
import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Approximate size limit for each of a worker's two caches (letter sequences and other strings).
MEMO_BYTES = 64 << 20

# Tokenizer pipeline that lowercases, drops whitespace and splits letters from other characters.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_IDS = pa.list_(pa.int32())
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORDS_PER_BATCH = 256

# A byte-level vocabulary maps the bytes of lowercase Latin letters to Latin-1, except these three.
_UNPRINTABLE_BYTES = {"\x9f": "Ł", "\xa0": "ł", "\xad": "Ń"}


class TextEncoder:
    """Encode whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (_ids(self._tokenizer, text) for text in texts.to_pylist()), _IDS
        )


class WordEncoder(TextEncoder):
    """Encode each distinct word once, matching ``TextEncoder`` output for a wordwise tokenizer.

    Latin-letter words share a cache entry regardless of case or trailing punctuation.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        # After byte-level mapping, space-separated lowercase words need only the model.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._letters, self._others = _CachedEncoder(
            self._encode_letters
        ), _CachedEncoder(super().encode)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.values.dictionary_encode()
        return _concat_lists(
            self._encode_words(dict_array.dictionary).take(dict_array.indices),
            words.offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        prefixes = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        combined_length = pc.add(pc.binary_length(prefixes), pc.binary_length(suffixes))
        is_latin_word = pc.equal(combined_length, pc.binary_length(words))
        letter_ids = self._letters(
            pc.utf8_lower(pc.if_else(is_latin_word, prefixes, ""))
        )
        other_ids = self._others(pc.if_else(is_latin_word, suffixes, words))
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        word_parts = pa.concat_arrays([letter_ids, other_ids]).take(interleaved_indices)
        return _concat_lists(word_parts, np.arange(0, len(word_parts) + 1, 2))

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode letter sequences in batches, then split the ids at end-of-word tokens."""
        batch_offsets = pa.array(
            [*range(0, len(words), _WORDS_PER_BATCH), len(words)], pa.int32()
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, words), " "
        ).to_pylist()
        encoded = (_ids(self._bare, _to_byte_level(text)) for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def load_encoder(definition: str) -> TextEncoder:
    """Return the fastest encoder that exactly matches a tokenizer's JSON definition."""
    config = json.loads(definition)
    is_wordwise = (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix")
        and all(
            token["content"].startswith("<") and token["content"].strip("<|>").isalpha()
            for token in config["added_tokens"]
        )
    )
    return WordEncoder(definition) if is_wordwise else TextEncoder(definition)


class _CachedEncoder:
    """Encode string arrays, calling the wrapped encoder only on cache misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._known = pa.array([""])
        self._ids = pa.array([[]], _IDS)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        while (
            self._known.nbytes + self._ids.nbytes > MEMO_BYTES and len(self._known) > 1
        ):
            # Frequent strings tend to be cached early, so evict the newer half.
            older_half = slice(len(self._known) // 2)
            self._known, self._ids = self._known[older_half], self._ids[older_half]
        dict_array = strings.dictionary_encode()
        dict_indices = pc.index_in(self._known, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._known = pa.concat_arrays([self._known, misses])
        return self._ids.take(cache_indices[dict_array.indices.to_numpy()])


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _to_byte_level(letters: str) -> str:
    mapped = letters.encode().decode("latin-1")
    for byte, replacement in _UNPRINTABLE_BYTES.items():
        mapped = mapped.replace(byte, replacement)
    return mapped


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
