"""Streaming byte-level BPE encoder and decoder, each with constant-size state."""

from array import array
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa

from airtally.llm.bpe_merges import MergeList
from airtally.llm.bpe_pieces import (
    END_OF_TEXT,
    AddedTokenMarker,
    PreTokenizer,
    encode_marked_text,
)
from airtally.llm.common.arrays import binary_array, string_bytes

END_ID = 0xFFFFFFFF

# Window size as a multiple of the lookahead. With a multiple of N, about 1/N of the bytes are merged again.
_LOOKAHEADS_PER_WINDOW = 8
_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 120

# UTF-8 state machine: a state lists the valid range of each remaining byte of a character. This table
# gives the state after a lead byte; any other byte is a complete character or an error by itself.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_STATE_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE0, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF0, 0xF5),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_MAX_INCOMPLETE_BYTES = 3


class StreamEncoder:
    """Encodes text in chunks of any size, emitting each token id once no further input can change it.

    A token is stable once its piece has ended or at least `merges.lookahead` bytes follow it.
    `END_OF_TEXT` in the input ends a text and is encoded as `END_ID`.
    """

    def __init__(self, merges: MergeList, kinds: np.ndarray):
        self._merges = merges
        self._window = _LOOKAHEADS_PER_WINDOW * merges.lookahead
        self._window += max(map(len, merges.spellings))
        self._marker = AddedTokenMarker(merges.added)
        self._splitter = PreTokenizer(kinds)
        mark_ids = {
            mark: merges.added[token] for token, mark in self._marker.marks.items()
        }
        self._mark_ids = {
            encode_marked_text(mark): [i]
            for mark, i in (mark_ids | {END_OF_TEXT: END_ID}).items()
        }
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0
        self._unstable = b""

    def held_bytes(self) -> int:
        """Return the number of buffered input bytes not yet emitted as token ids."""
        return len(
            self._unstable + encode_marked_text(self._splitter.held + self._marker.held)
        )

    def feed(self, text: str) -> np.ndarray:
        """Consume a chunk of text and return the token ids that are now stable."""
        data, starts = self._splitter.feed(self._marker.feed(text))
        data = self._unstable + data
        offsets = np.append(0, starts + len(self._unstable))
        pieces = binary_array(
            np.frombuffer(data, np.uint8), offsets
        ).dictionary_encode()
        get_cached = self._cache.get
        encoded_pieces = [
            get_cached(piece) or self._ended(piece)
            for piece in pieces.dictionary.to_numpy(False)
        ]
        complete_piece_ids, _ = string_bytes(
            pa.array(encoded_pieces, pa.binary()).take(pieces.indices)
        )
        stable_ids, self._unstable = self._advance(
            data[offsets[-1] :], self._merges.lookahead
        )
        return np.concatenate(
            [complete_piece_ids.view(np.uint32), np.frombuffer(stable_ids, np.uint32)]
        )

    def _ended(self, piece: bytes) -> bytes:
        stable_ids, remainder = self._advance(piece, self._window)
        return stable_ids + self._merged(remainder)

    def _advance(self, piece: bytes, max_pending_bytes: int) -> tuple[bytes, bytes]:
        """Encode a piece with a sliding window. Return the stable token ids and the remaining bytes."""
        emitted, start = [], 0
        while len(piece) - start > max_pending_bytes:
            window = piece[start : start + self._window]
            ids = array("I", self._merged(window))
            token_ends = list(
                accumulate(len(self._merges.spellings[token_id]) for token_id in ids)
            )
            if not (
                stable_count := bisect_right(
                    token_ends, len(window) - self._merges.lookahead
                )
            ):
                break
            emitted.append(ids[:stable_count])
            start += token_ends[stable_count - 1]
        return b"".join(emitted), piece[start:]

    def _merged(self, window: bytes) -> bytes:
        if window not in self._cache:
            if self._cache_bytes > _CACHE_BYTES:
                self._cache.clear()
                self._cache_bytes = 0
            ids = array(
                "I", self._mark_ids.get(window) or self._merges.merge(window)
            ).tobytes()
            self._cache[window] = ids
            self._cache_bytes += len(window) + len(ids) + _BYTES_PER_ENTRY
        return self._cache[window]


class StreamDecoder:
    """Decodes token ids in chunks of any size, emitting each character as soon as its last byte arrives.

    `token_bytes` holds the bytes of every token id. Unknown ids are skipped, and each maximal invalid
    UTF-8 subsequence is replaced with one U+FFFD.
    """

    def __init__(self, token_bytes: pa.Array):
        self._spellings = token_bytes
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume a chunk of token ids and return the characters they complete."""
        new_bytes, _ = string_bytes(
            self._spellings.take(ids[ids < len(self._spellings)])
        )
        data = self._unfinished + new_bytes.tobytes()
        # A lead byte is never a continuation byte, so the last few bytes alone determine the state.
        state, seq_len = (), 0
        for byte in data[-_MAX_INCOMPLETE_BYTES:]:
            continues = state and byte in state[0]
            state, seq_len = (
                (state[1:], seq_len + 1)
                if continues
                else (_UTF8_STATE_BY_LEAD_BYTE.get(byte, ()), 1)
            )
        complete_end = len(data) - seq_len if state else len(data)
        self._unfinished = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for the next text."""
        pending, self._unfinished = self._unfinished, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
