"""Batch text encoding with a `tokenizers` tokenizer and word-level caching.

Two fast paths are enabled if probe inputs show that they produce the same token ids. If the tokenizer
discards whitespace, each distinct word is encoded only once. If it also preprocesses alphabetic words
with just a per-character mapping, they go directly to the model, bypassing the slow regular expressions.
"""

import re
from array import array
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.common import arrays
from airtally.llm.common.workers import WordCache

_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's a  test,\tin\n\nten\r\n(10)\x0bor\x0cso wörds .\n"
# A plain word is a sequence of Latin letters with optional trailing punctuation from `_MARKS`.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_MARKS = ".,!?;:"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_MARKS}]*$"


class TextEncoder:
    """Encodes texts as token ids without special tokens, appending `end_id` to each text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        has_whitespace_tokens = any(
            re.search(r"\s", token, re.ASCII) for token in self._tokenizer.get_vocab()
        )
        can_cache_words = not has_whitespace_tokens and self._splits(
            _SPACING_PROBE, _SPACING_PROBE.split()
        )
        self._cache = WordCache(self._encode_units) if can_cache_words else None
        self._spelling = self._plain_spelling() if can_cache_words else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids."""
        if self._cache is None:
            encoded = pa.array(map(self._encode_whole, texts.to_pylist()))
            ends = np.arange(len(texts)) + 1
        else:
            words = arrays.split_words(texts)
            encoded = self._encode_vocabulary(words.vocabulary).take(words.ids)
            ends = np.cumsum(np.bincount(words.owners, minlength=len(texts)))
        data, offsets = arrays.string_bytes(encoded)
        ends = offsets[ends] // 4
        return np.diff(ends, prepend=0) + 1, np.insert(
            data.view(np.int32), ends, self._end_id
        )

    def _encode_vocabulary(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. "Word," and "word." share the cache entry for "word"."""
        if self._spelling is None:
            return arrays.binary_array(*self._cache.look_up(words))
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        units = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        encoded = arrays.binary_array(*self._cache.look_up(units.dictionary)).take(
            units.indices
        )
        return pc.binary_join_element_wise(
            encoded[: len(words)], encoded[len(words) :], b""
        )

    def _encode_units(self, units: list[str]) -> list[bytes]:
        is_stem = set(_LETTERS if self._spelling else "").issuperset
        fallback_units = [unit for unit in units if not (unit and is_stem(unit))]
        encoded = dict(zip(fallback_units, self._encode_words(fallback_units)))
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling

        def encode_stem(stem: str) -> bytes:
            tokens = tokenize(stem if stem.isascii() else stem.translate(char_map))
            return array("i", [token.id for token in tokens]).tobytes()

        return [
            encoded[unit] if unit in encoded else encode_stem(unit) for unit in units
        ]

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as `_encode_whole` would, but with batched tokenizer calls."""
        encoded = []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            data = array("i", encoding.ids).tobytes()
            offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded += [data[start:end] for start, end in pairwise(offsets.tolist())]
        return encoded

    def _splits(self, text: str, parts: list[str]) -> bool:
        return self._encode_whole(text) == b"".join(self._encode_words(parts))

    def _plain_spelling(self) -> dict[int, str] | None:
        """Return a translation table if plain words reach the model unsplit, lowercased and without punctuation."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(map({*_LETTERS, *_MARKS}.issuperset, added_tokens))
        ):
            return None

        def preprocess(text: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(char): char if char.isascii() else "".join(preprocess(char))
            for char in _LETTERS.lower()
        }
        all_pairs = "".join(map("".join, product(_LETTERS, repeat=2)))
        maps_per_char = preprocess(all_pairs) == [all_pairs.lower().translate(char_map)]
        splits_punctuation = all(
            self._splits(char + mark, [char, mark])
            for char, mark in product(_LETTERS, _MARKS)
        )
        return char_map if maps_per_char and splits_punctuation else None
