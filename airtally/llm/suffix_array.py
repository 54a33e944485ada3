"""Enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004), built with vectorised operations.

Input sequences are integer arrays whose first and last symbols are unique sentinels.
"""

from typing import NamedTuple, Self

import numpy as np

from airtally.llm.common.arrays import run_start_mask

# Maximum symbol comparisons per iteration, unless the number of active pairs exceeds it.
_COMPARISONS_PER_BATCH = 1 << 20


class ChildIntervals(NamedTuple):
    """Child intervals of all non-root LCP intervals, as half-open rank ranges.

    Each child covers ranks [`start`, `stop`). Its parent interval covers [`low`, `high`), and the
    parent's suffixes share a common prefix of length `depth`.
    """

    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    depth: np.ndarray

    def take(self, selector: np.ndarray | slice) -> Self:
        """Select child intervals by index array, boolean mask or slice."""
        return ChildIntervals(*(column[selector] for column in self))


class SuffixArray(NamedTuple):
    """A suffix array (`starts`), its inverse (`ranks`) and its longest common prefix (LCP) table.

    `lcp[r]` is the LCP length of the suffixes at ranks r - 1 and r. The first and last entries are 0.
    """

    starts: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, sequence: np.ndarray) -> Self:
        """Build the suffix array and LCP table for a sequence."""
        starts, ranks = _sort_suffixes(sequence)
        return cls(starts, ranks, _lcp_table(sequence, starts, ranks))

    def children(self) -> ChildIntervals:
        """Derive child intervals from the LCP table. Each positive entry separates two siblings at that depth."""
        splits = np.flatnonzero(self.lcp)
        depth, last = self.lcp[splits], len(self.lcp) - 1
        right_stop = _next_at_most(self.lcp, splits + 1, depth)
        high = _next_at_most(self.lcp, right_stop, depth - 1)
        left_start = last - _next_at_most(self.lcp[::-1], last - splits + 1, depth)
        low = last - _next_at_most(self.lcp[::-1], last - left_start, depth - 1)
        first_children = ChildIntervals(left_start, splits, low, high, depth).take(
            left_start == low
        )
        return ChildIntervals(
            *map(
                np.concatenate,
                zip(first_children, (splits, right_stop, low, high, depth)),
            )
        )


def match_lengths(
    sequence: np.ndarray, left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, scanning forward (`step` 1) or backward (-1)."""
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = step * (lengths[active, None] + np.arange(width))
        first, second = (
            sequence.take(positions[active, None] + offsets, mode="clip")
            for positions in (left, right)
        )
        mismatches = first != second
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
        width = min(2 * width, 1 + _COMPARISONS_PER_BATCH // (len(active) + 1))
    return lengths


def _sort_suffixes(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007)."""
    size = len(sequence)
    starts = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = sequence
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        starts[tied] = suffixes = starts[tied[order]]
        is_group_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return starts, ranks


def _lcp_table(
    sequence: np.ndarray, starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Build the LCP table from irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).

    Only rank-adjacent suffixes with different preceding symbols are compared. Every other match ends at
    the same position as the match of the suffix starting one symbol earlier. Takes O(n log n) comparisons.
    """
    predecessors = starts[ranks - 1]
    previous_symbols = np.roll(sequence, 1)
    irreducible = np.flatnonzero(previous_symbols != previous_symbols[predecessors])
    match_ends = np.arange(len(sequence))
    match_ends[irreducible] = irreducible + match_lengths(
        sequence, irreducible, predecessors[irreducible], 1
    )
    return np.append(np.maximum.accumulate(match_ends)[starts] - starts, 0)


def _next_at_most(
    values: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each position whose value is <= its limit. Such an index must exist."""
    indices = positions.copy()
    unresolved = np.flatnonzero(values[positions] > limits)
    if len(unresolved):
        minima = values[::2].copy()
        minima[: len(values) // 2] = np.minimum(values[:-1:2], values[1::2])
        pair_starts = 2 * _next_at_most(
            minima, (positions[unresolved] + 1) // 2, limits[unresolved]
        )
        indices[unresolved] = pair_starts + (values[pair_starts] > limits[unresolved])
    return indices
