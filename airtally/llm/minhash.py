"""Vectorized MinHash signatures and exact Jaccard similarity over character shingles of short texts.

Signatures use one permutation hashing (Li et al., 2012): the range of a single hash function is split
into bins, and each bin keeps its minimum. Densification (Shrivastava, 2017) fills each empty bin from
a non-empty one, using the same random probe order for every text. The probability that two texts
collide in a bin equals their Jaccard similarity. Every text must have at least `width` code points.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.common import arrays

_EMPTY_BIN = np.iinfo(np.uint32).max
_BIN_UPDATE_BATCH_SIZE = 1 << 17
_SHINGLE_BATCH_SIZE = 2048


class MinHasher:
    """Computes MinHash signatures of `bands * rows` values and hashes them to one LSH key per band.

    Texts with similarity s share a key with a probability of about 1 - (1 - s**rows)**bands.
    """

    def __init__(self, width: int, bands: int, rows: int):
        self.width = width
        self.bands = bands
        self.rows = rows
        n_bins = bands * rows
        draws = arrays.mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        ).reshape(n_bins, n_bins)
        self._lenders = np.argsort(draws, axis=0)
        self._weights = draws[:, :1] | 1

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return a signature matrix with one column per text.

        Fastest when short texts come first, since they need the most densification.
        """
        value_bits = _value_bits(len(self._lenders))
        minima = _bin_minima(texts, self.width, len(self._lenders))
        pending = signatures = minima.copy()
        # Store the probe rank in the high bits so that the minimum selects the first non-empty bin.
        probe_ranks = (
            np.arange(1, len(minima) + 1, dtype=np.uint32)[:, None, None] << value_bits
        )
        probes = slice(0, 0)
        while len(
            incomplete_indices := np.flatnonzero(pending.max(axis=0) == _EMPTY_BIN)
        ):
            minima = minima[:, : incomplete_indices[-1] + 1]
            pending = pending[:, : incomplete_indices[-1] + 1]
            probes = slice(
                probes.stop, probes.stop + 1 + _BIN_UPDATE_BATCH_SIZE // minima.size
            )
            candidates = minima.take(self._lenders[probes], axis=0)
            candidates |= probe_ranks[probes]
            np.minimum(pending, candidates.min(axis=0), out=pending)
        signatures &= (1 << value_bits) - 1
        return signatures

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return one row of 64-bit band keys per text. Keys from different bands are distinct."""
        order = np.argsort(pc.binary_length(texts))
        weighted = (self.signatures(texts.take(order)) * self._weights).reshape(
            self.rows, self.bands, -1
        )
        keys = np.empty((len(texts), self.bands), np.uint64)
        keys[order] = arrays.mix64(weighted.sum(axis=0)).T
        return keys.view(np.int64)


def similarity_matrix(
    texts: pa.Array, width: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the texts indexed by `rows` and by `columns`."""
    hashes, counts = _shingle_hashes(texts, width, arrays.GOLDEN_GAMMA)
    entries = np.sort(
        arrays.dense_ids(hashes) << 32 | np.repeat(np.arange(len(texts)), counts)
    )
    entries = entries[arrays.run_start_mask(entries)]
    text_indices = entries & 0xFFFFFFFF
    is_run_start = arrays.run_start_mask(entries >> 32)
    sizes = np.bincount(text_indices)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    text_indices = text_indices[is_shared]
    shingles = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(rows), len(columns)))
    batch_starts = arrays.run_starts(shingles // _SHINGLE_BATCH_SIZE).tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(shingles)]):
        incidence = np.zeros(
            (len(texts), shingles[end - 1] - shingles[start] + 1), np.float32
        )
        incidence[text_indices[start:end], shingles[start:end] - shingles[start]] = 1
        overlaps += incidence[rows] @ incidence[columns].T
    return np.where(
        rows[:, None] == columns,
        1,
        overlaps / (sizes[rows, None] + sizes[columns] - overlaps),
    )


def pair_similarities(texts: pa.Array, width: int) -> np.ndarray:
    """Return the Jaccard similarity of each consecutive pair of texts: (0, 1), (2, 3), and so on."""
    hashes, counts = _shingle_hashes(texts, width, arrays.GOLDEN_GAMMA)
    tagged_hashes = hashes << 1 | np.repeat(
        np.arange(len(texts), dtype=np.uint64) & 1, counts
    )
    offsets = arrays.lengths_to_offsets(counts)[::2]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tagged_hashes[start:end].sort()

    def count_distinct(values: np.ndarray) -> np.ndarray:
        is_run_start = arrays.run_start_mask(values)
        is_run_start[offsets[:-1]] = True
        return np.add.reduceat(is_run_start, offsets[:-1], dtype=np.int64)

    union_sizes = count_distinct(tagged_hashes >> 1)
    return (count_distinct(tagged_hashes) - union_sizes) / union_sizes


def _shingle_hashes(
    texts: pa.Array, width: int, base: np.unsignedinteger
) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial hash of every shingle of `width` code points, and the shingle count per text.

    The hashes have the same bit width as `base`.
    """
    code_points = np.frombuffer(
        str(arrays.string_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(texts).to_numpy()
    hashes = code_points[: len(code_points) - width + 1] * base
    for offset in range(1, width):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= base
    within_text = np.ones(len(hashes), bool)
    within_text[np.cumsum(lengths)[:-1, None] - np.arange(1, width)] = False
    return hashes[within_text], lengths - width + 1


def _bin_minima(texts: pa.Array, width: int, n_bins: int) -> np.ndarray:
    """Return the minimum hash values as a matrix with one row per bin and one column per text."""
    hashes, counts = _shingle_hashes(texts, width, np.uint32(0x9E3779B1))
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA6B)
    flat_indices = (hashes >> 16) * np.uint32(n_bins) >> 16
    flat_indices *= np.uint32(len(texts))
    flat_indices = np.repeat(np.arange(len(texts)), counts) + flat_indices
    hashes &= (1 << _value_bits(n_bins)) - 1
    minima = np.full(n_bins * len(texts), _EMPTY_BIN, np.uint32)
    np.minimum.at(minima, flat_indices, hashes)
    return minima.reshape(n_bins, len(texts))


def _value_bits(n_bins: int) -> int:
    return 32 - (n_bins + 1).bit_length()
