"""Byte-level BPE vocabulary and merge rules, and the lookahead they require of a streaming encoder."""

import heapq
import json
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

# Byte-level vocabularies map these bytes to the same code point. All other bytes map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {
    0x100 + offset: byte
    for offset, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}

# Tokenizer options that would change the encoding and must therefore be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# A merge rule as (left, right, merged) token ids.
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class MergeList:
    """BPE lookup tables: id to bytes, byte to id, added token to id, and pair to (rank, merged id)."""

    spellings: list[bytes]
    byte_ids: list[int]
    added: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    lookahead: int

    @classmethod
    def of(
        cls,
        vocab: dict[bytes, int],
        pairs: list[tuple[bytes, bytes]],
        added_tokens: dict[str, int],
    ) -> Self:
        """Build from a vocabulary, merge pairs in rank order, and added tokens."""
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        token_bytes = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            token_bytes,
            [vocab[bytes([byte])] for byte in range(0x100)],
            added_tokens,
            {
                (left, right): (rank, merged)
                for rank, (left, right, merged) in enumerate(merges)
            },
            compute_lookahead_bytes(merges, token_bytes),
        )

    @classmethod
    def from_json(cls, content: bytes) -> Self:
        """Parse a `tokenizers` JSON file. Raises `ValueError` unless it is plain byte-level BPE."""
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and pre_tokenizer.get("use_regex", True)
            and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(model.get(option) for option in _MODEL_OPTIONS)
            and not any(
                token[option]
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
        )
        if not is_supported:
            raise ValueError(
                "The tokenizer must be byte-level BPE without a normaliser or a prefix space."
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls.of(
            {
                _token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def merge(self, window: bytes) -> list[int]:
        """Encode `window` in isolation, merging the lowest-rank pair first and the leftmost on ties."""
        tokens = [*map(self.byte_ids.__getitem__, window), None]
        merges = self.merges
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap = [
            (merges[pair], pos, pair)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            (_, merged), pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if (tokens[pos], tokens[right]) != pair:
                continue
            before, after = prev_pos[pos], next_pos[right]
            tokens[pos], tokens[right], next_pos[pos], prev_pos[after] = (
                merged,
                None,
                after,
                pos,
            )
            if (pair := (tokens[before], merged)) in merges:
                heapq.heappush(heap, (merges[pair], before, pair))
            if (pair := (merged, tokens[after])) in merges:
                heapq.heappush(heap, (merges[pair], pos, pair))
        return [token for token in tokens if token is not None]


def compute_lookahead_bytes(merges: list[Merge], token_bytes: list[bytes]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Apply the merges in order to a text and to an extension of it. The two tokenizations agree up to a boundary,
    initially the end of the text. A merge across the boundary moves it back by the length of its left token,
    and any token that later starts there is built from that token. Only a later merge whose right token can
    start that way moves the boundary further. The longest such chain is the lookahead (Berglund and van der
    Merwe, 2023). The bound exists only if every token is created before it is used, which training ensures.
    """
    prefix_tokens: dict[int, set[int]] = {}
    lookahead_by_token: dict[int, int] = {}
    used_tokens: set[int] = set()
    for left, right, merged in merges:
        if merged in used_tokens:
            raise ValueError(
                f"The token {token_bytes[merged]!r} is used before a merge that makes it."
            )
        used_tokens |= {left, right}
        right_lookahead = max(
            lookahead_by_token.get(token, 0)
            for token in prefix_tokens.get(right, {right})
        )
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), right_lookahead + len(token_bytes[left])
        )
        prefix_tokens[merged] = prefix_tokens.get(merged, {merged}) | prefix_tokens.get(
            left, {left}
        )
    return max(lookahead_by_token.values(), default=0)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
