"""Vectorised helpers for processing Arrow batches within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound the size of intermediate arrays.
CHUNK_BYTES = 2 << 20
# Smaller chunks for multi-pass processing, where the arrays should stay in the CPU cache.
CACHED_CHUNK_BYTES = 256 << 10
_ROW_BYTES = 64
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about `chunk_bytes` bytes each, without splitting any text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = run_starts(lengths_to_offsets(row_sizes)[:-1] // chunk_bytes).tolist()
    return [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(texts)])]


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], chunk_bytes)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted input so that no `keys` group is split, yielding each batch with its group offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = run_starts(*(batch[key].to_numpy() for key in keys)).tolist()
        yield batch[: starts[-1]], starts
        pending = [batch[starts[-1] :]]
    yield from ((batch, [0, len(batch)]) for batch in pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal rows across the columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows across the columns."""
    return np.flatnonzero(run_start_mask(*columns))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start .. start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integer ids starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    block_counts = np.maximum((ends - starts + 7) >> 3, 1)
    offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], block_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, block_counts) - positions
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    values = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(values + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )


class TokenizedTexts(NamedTuple):
    """Words in input order, each with its index in `vocabulary` (`ids`) and its text's index (`owners`)."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word].astype(np.int64),
        text_ids[is_word],
    )
