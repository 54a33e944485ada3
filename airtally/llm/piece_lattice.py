"""N-best subword segmentation using a forward Viterbi pass and a backward A* search (Nagata, 1994).

Costs are integers so that ties are exact and their order is deterministic.
"""

from array import array
from bisect import insort
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pandas as pd

from airtally.llm.common.arrays import lengths_to_offsets

NO_RIVAL = 2**31 - 1
_NO_PIECE_COST = 2**40
_UNREACHABLE_COST = 2**62
_CODE_POINT_BITS = 21

# (cost, token ids)
Piece = tuple[int, tuple[int, ...]]
# An incoming lattice edge: (cost of the best path ending in the piece, start position, token ids).
Arrival = tuple[int, int, tuple[int, ...]]


class PieceLattice:
    """Lattice search over `pieces`. Characters that are not pieces themselves are encoded by `fallback`."""

    def __init__(self, pieces: dict[str, Piece], fallback: Callable[[str], Piece]):
        splits = [
            (text[:pos], text[pos:]) for text in pieces for pos in range(1, len(text))
        ]
        # Index prefixes and suffixes so a scan in either direction continues while it has a partial match.
        self._pieces = {affix: () for affixes in splits for affix in affixes} | pieces
        self._fallback = fallback

    def best(self, unit: str) -> tuple[int, list[int]]:
        """Return the cost margin to the second-best path (`NO_RIVAL` if none) and the best path's ids."""
        scores = self._forward(unit)
        margin, ids, end = NO_RIVAL, [], len(unit)
        while end:
            (cost, end, piece_ids), *alternatives = self._arrivals(unit, scores, end)
            ids += piece_ids[::-1]
            if alternatives:
                margin = min(margin, alternatives[0][0] - cost)
        return margin, ids[::-1]

    def n_best(self, units: Sequence[str], n: int) -> list[list[list[int]]]:
        """Return the `n` lowest-cost paths through consecutive non-empty units, each as one id list per unit.

        A hypothesis is a partial path from some position to the end. The forward pass gives the exact
        minimum remaining cost, so the best hypothesis stays optimal as it is extended to the start, and
        the queue never needs more alternatives than there are paths left to find.
        """
        scores = [self._forward(unit) for unit in units]
        tie_breaker = count()
        paths = []
        # Entries: (extra cost, unit index, position, tie-breaker, parent path, shared id count, piece ids).
        queue = [(0, len(units), 0, next(tie_breaker), [[]] * (len(units) + 1), 0, ())]
        while queue:
            extra_cost, unit, end, _, parent_path, n_shared, piece_ids = queue.pop(0)
            reversed_ids = [
                *([] for _ in range(unit)),
                [*parent_path[unit][:n_shared], *piece_ids[::-1]],
            ]
            reversed_ids += parent_path[unit + 1 :]
            n_remaining = n - len(paths) - 1
            while unit or end:
                if not end:
                    unit, end = unit - 1, len(units[unit - 1])
                (min_cost, end, piece_ids), *alternatives = self._arrivals(
                    units[unit], scores[unit], end
                )
                for cost, start, alternative_ids in alternatives[:n_remaining]:
                    branch = reversed_ids, len(reversed_ids[unit]), alternative_ids
                    insort(
                        queue,
                        (
                            extra_cost + cost - min_cost,
                            unit,
                            start,
                            next(tie_breaker),
                            *branch,
                        ),
                    )
                del queue[n_remaining:]
                reversed_ids[unit] += piece_ids[::-1]
            paths.append([ids[::-1] for ids in reversed_ids[:-1]])
        return paths

    def _forward(self, unit: str) -> array:
        """Compute the minimum path cost at each position, storing only eight bytes per character."""
        get_piece, length = self._pieces.get, len(unit)
        scores = array("q", [0]) + array("q", [_UNREACHABLE_COST]) * length
        for start, character in enumerate(unit):
            prefix_cost = scores[start]
            end = start + 1
            piece = get_piece(character) or self._fallback(character)
            while piece is not None:
                if piece and prefix_cost + piece[0] < scores[end]:
                    scores[end] = prefix_cost + piece[0]
                end += 1
                piece = get_piece(unit[start:end]) if end <= length else None
        return scores

    def _arrivals(self, unit: str, scores: array, end: int) -> list[Arrival]:
        """Return the lattice edges ending at `end`, sorted by ascending path cost."""
        get_piece = self._pieces.get
        incoming_edges = []
        start = end - 1
        piece = get_piece(unit[start]) or self._fallback(unit[start])
        while piece is not None:
            if piece:
                incoming_edges.append((scores[start] + piece[0], start, piece[1]))
            start -= 1
            piece = get_piece(unit[start:end]) if start >= 0 else None
        return sorted(incoming_edges)


class BatchViterbi:
    """Vectorised `PieceLattice.best` for batches of short units. Every character must itself be a piece."""

    def __init__(self, pieces: dict[str, Piece]):
        prefixes = sorted(
            {text[:end] for text in pieces for end in range(1, len(text) + 1)}
        )
        node_ids = {"": -1} | {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self._trie = pd.Index(
            [
                node_ids[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
                for text in prefixes
            ]
        )
        entries = [
            pieces.get(prefix, (_NO_PIECE_COST, (-1,))) for prefix in [*prefixes, None]
        ]
        self._costs = np.array([cost for cost, _ in entries])
        self._ids = np.array([ids[0] for _, ids in entries], np.int32)
        self._longest = max(map(len, pieces))
        self.characters = {text for text in pieces if len(text) == 1}

    def best(self, units: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-unit margins, the concatenated best-path ids, and each path's offsets into them."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        unit_offsets = lengths_to_offsets(lengths)
        end_nodes = self._pieces_ending(
            "".join(units), np.repeat(unit_offsets[1:], lengths)
        )
        prefix_costs, backpointers, margins = (
            np.zeros(unit_offsets[-1] + 1, np.int64) for _ in range(3)
        )
        pos, remaining = unit_offsets[:-1], lengths
        for depth in range(lengths.max()):
            lookback = np.arange(min(depth, self._longest - 1), -1, -1)[:, None]
            path_costs = (
                prefix_costs[pos - lookback] + self._costs[end_nodes[lookback, pos]]
            )
            best_index = path_costs.argmin(axis=0), np.arange(len(pos))
            min_costs, path_costs[best_index] = (
                path_costs[best_index],
                2 * _NO_PIECE_COST,
            )
            backpointers[pos], margins[pos] = (
                lookback[best_index[0], 0],
                path_costs.min(axis=0) - min_costs,
            )
            pos = pos[remaining > 1] + 1
            min_costs = min_costs[remaining > 1]
            remaining = remaining[remaining > 1] - 1
            prefix_costs[pos] = min_costs

        on_path = np.zeros(unit_offsets[-1], bool)
        pos = unit_offsets[1:] - 1
        unit_starts = unit_offsets[:-1]
        while len(pos):
            on_path[pos] = True
            pos = pos - backpointers[pos] - 1
            pos, unit_starts = pos[pos >= unit_starts], unit_starts[pos >= unit_starts]
        piece_ends = np.flatnonzero(on_path)
        path_offsets = lengths_to_offsets(on_path)[unit_offsets]
        min_margins = np.minimum.reduceat(margins[piece_ends], path_offsets[:-1]).clip(
            max=NO_RIVAL
        )
        return (
            min_margins,
            self._ids[end_nodes[backpointers[piece_ends], piece_ends]],
            path_offsets,
        )

    def _pieces_ending(self, text: str, unit_ends: np.ndarray) -> np.ndarray:
        """Return a matrix where [n, i] is the trie node for the n + 1 characters ending at i, or -1."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        end_nodes = np.full((self._longest, len(code_points)), -1, np.int32)
        pos = np.arange(len(code_points))
        nodes = np.full(len(code_points), -1)
        for row in end_nodes:
            row[pos] = nodes = self._trie.get_indexer(
                nodes << _CODE_POINT_BITS | code_points[pos]
            )
            active = np.flatnonzero((nodes >= 0) & (pos + 1 < unit_ends[pos]))
            pos, nodes = pos[active] + 1, nodes[active]
        return end_nodes
