"""Find all runs (maximal repetitions) in a sequence via branching tandem repeats (Stoye and Gusfield, 2002).

A square, or tandem repeat, is a substring with two equal halves. It is branching if the symbols following the
halves differ, i.e. the suffixes starting at the halves lie in different children of the LCP interval whose depth
equals the period. Every other square is a left rotation of a branching square, whose rotations form a run.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from airtally.llm.common.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from airtally.llm.suffix_array import SuffixArray, match_lengths

# Approximate batch size for candidate checks, since each suffix can be checked up to log n times.
_TESTED_AT_ONCE = 1 << 18


class Runs(NamedTuple):
    """Maximal repetitions as half-open ranges [`start`, `end`), each with its minimal `period`."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def find_runs(sequence: np.ndarray) -> Runs:
    """Return all maximal repetitions spanning at least two periods, sorted by start and then period.

    The first and last symbols of the sequence must be unique sentinels.
    """
    size, empty = len(sequence), np.zeros(0, np.int64)
    square_keys = [
        ends * size + periods
        for ends, periods in branching_squares(SuffixArray.of(sequence))
    ]
    ends, periods = np.divmod(np.sort(np.concatenate([empty, *square_keys])), size)
    run_batches = [(empty, empty, empty)]
    # Among squares with the same end, the shortest has a minimal period, and those contained in its run
    # have multiples of that period. Skip them, since rotating them takes quadratic time on a long run.
    while len(ends):
        is_shortest = run_start_mask(ends)
        end = ends[is_shortest]
        period = periods[is_shortest]
        start = end - 2 * period
        start -= match_lengths(sequence, start - 1, start + period - 1, -1)
        run_batches.append((start, end, period))
        starts_before_run = ends - 2 * periods < start[np.cumsum(is_shortest) - 1]
        ends, periods = ends[starts_before_run], periods[starts_before_run]
    runs = Runs(*map(np.concatenate, zip(*run_batches)))
    order = np.lexsort((runs.period, runs.start))
    return Runs(*(column[order] for column in runs))


def branching_squares(index: SuffixArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (ends, periods) for all branching squares. The output may contain duplicates.

    One of a square's two suffixes lies in a child covering at most half of its parent interval, so only those
    children are scanned. Each suffix is checked for a candidate at offset +/- depth in a sibling interval.
    """
    children = index.children()
    children = children.take(
        2 * (children.stop - children.start) <= children.high - children.low
    )
    sizes = children.stop - children.start
    for start, stop in pairwise(
        [*run_starts(lengths_to_offsets(sizes)[:-1] // _TESTED_AT_ONCE), len(sizes)]
    ):
        positions = index.starts[
            concat_ranges(children.start[start:stop], sizes[start:stop])
        ]
        child = children.take(np.repeat(np.arange(start, stop), sizes[start:stop]))
        for candidates in (positions + child.depth, positions - child.depth):
            # Negative positions are clipped to the first suffix, which is not in any interval.
            rank = index.ranks.take(candidates, mode="clip")
            is_branching = (
                (child.low <= rank)
                & (rank < child.high)
                & ((rank < child.start) | (child.stop <= rank))
            )
            yield (np.maximum(positions, candidates) + child.depth)[
                is_branching
            ], child.depth[is_branching]
