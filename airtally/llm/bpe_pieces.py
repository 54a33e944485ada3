"""Streaming pre-tokenization: split text into the pieces that byte-level BPE never merges across.

A piece is a run of letters, digits or other symbols with an optional leading space, a run of whitespace,
an English contraction or an added token. Whether a character starts a piece depends only on the four
characters before it and the one after it, so the state does not grow with the length of a piece.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

# Valid text has no surrogates, so they serve as markers: one for end of text, the rest for added tokens.
_FIRST_MARK, _LAST_MARK = 0xD800, 0xDFFF
END_OF_TEXT = chr(_LAST_MARK)

_OTHER, _LETTER, _DIGIT, _WHITE, _MARK = range(5)
_PATTERNS = {_LETTER: r"\p{L}+", _DIGIT: r"\p{N}+", _WHITE: r"\s+"}
# Suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LOOK_BEHIND = 4
# All Unicode scripts are in the first four planes.
_SCRIPT_CODE_POINT_LIMIT = 0x40000


@cache
def character_kinds() -> np.ndarray:
    """Classify every code point using the Unicode tables of `tokenizers`, which differ from Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_marker = (code_points >= _FIRST_MARK) & (code_points <= _LAST_MARK)
    alphabet = (
        np.where(is_marker, 0, code_points)[:_SCRIPT_CODE_POINT_LIMIT]
        .tobytes()
        .decode("utf-32-le")
    )
    kinds = np.where(is_marker, _MARK, _OTHER).astype(np.uint8)
    for kind, pattern in _PATTERNS.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(alphabet):
            kinds[start:end] = kind
    return kinds


def encode_marked_text(text: str) -> bytes:
    """Encode text as UTF-8, allowing the surrogates used as markers."""
    return text.encode("utf-8", "surrogatepass")


class AddedTokenMarker:
    """Replaces each added token with its marker from `marks`, using leftmost-longest matching."""

    def __init__(self, tokens: Iterable[str]):
        longest_first = sorted(tokens, key=len, reverse=True)
        if len(longest_first) > _LAST_MARK - _FIRST_MARK:
            raise ValueError(
                f"A tokenizer may have at most {_LAST_MARK - _FIRST_MARK} added tokens."
            )
        self.marks = {
            token: chr(_FIRST_MARK + index) for index, token in enumerate(longest_first)
        }
        self._pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._lookahead = max(map(len, longest_first), default=1) - 1
        self.held = ""

    def feed(self, text: str) -> str:
        """Return the marked text, buffering trailing characters that could still start an added token."""
        text, parts, cursor = self.held + text, [], 0
        stable_end = max(len(text) - self._lookahead, text.rfind(END_OF_TEXT) + 1)
        for match in self._pattern.finditer(text):
            if match.start() < stable_end:
                parts += [text[cursor : match.start()], self.marks[match.group()]]
                cursor = match.end()
        self.held = text[max(cursor, stable_end) :]
        return "".join([*parts, text[cursor:stable_end]])


class PreTokenizer:
    """Finds piece boundaries in marked text. `kinds` is the lookup table from `character_kinds()`."""

    def __init__(self, kinds: np.ndarray):
        self._kinds = kinds
        self._behind = END_OF_TEXT * _LOOK_BEHIND
        self.held = ""

    def feed(self, text: str) -> tuple[bytes, np.ndarray]:
        """Return the newly finalized bytes and their piece start offsets, which may include the end offset."""
        text = self._behind + self.held + text
        code_points = np.frombuffer(
            (text + END_OF_TEXT * 2).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        kinds = self._kinds[code_points]
        ends_with_marker = kinds[len(text) - 1] == _MARK
        stable_end = len(text) if ends_with_marker else len(text) - 1
        self._behind, self.held = (
            text[stable_end - _LOOK_BEHIND : stable_end],
            text[stable_end:],
        )
        data = encode_marked_text(text[_LOOK_BEHIND:stable_end])
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        starts = char_offsets[
            _starts_piece(code_points, kinds)[_LOOK_BEHIND:stable_end]
        ]
        return data, np.append(starts, len(data)) if ends_with_marker else starts


def _starts_piece(code_points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    is_visible = kinds < _WHITE
    is_start = kinds == _MARK
    is_start[1:] |= (kinds[1:] != kinds[:-1]) & ~(
        (code_points[:-1] == ord(" ")) & is_visible[1:]
    )
    # The last whitespace character before a visible character starts a new piece.
    is_start[:-1] |= (kinds[:-1] == _WHITE) & is_visible[1:]
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start
