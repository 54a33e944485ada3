"""Jaccard similarity computed by summing partial overlaps across fragments of the n-gram ordering.

Each task receives one fragment's segments for a group of sets and counts the overlap of every candidate pair
in that group. It emits only (pair, partial overlap), and only if the pair could meet the threshold given the
maximum possible overlap in all other fragments. A pair pruned by one fragment is missing that fragment's
count from its sum, so it stays below the threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, posexplode, when, zeroifnull

from airtally.llm.common import arrays
from airtally.llm.common.linking import TILE_KEY, assign_tiles
from airtally.llm.common.staging import stored
from airtally.operators.salting import with_salt

_MEMBER_COLUMNS = [
    *TILE_KEY,
    "block",
    "id",
    "component",
    "outsider",
    "size",
    "remaining",
]
_STAR_KEY = ["a", "salt", "fragment"]
_FRAGMENT_TILE_KEY = [*TILE_KEY, "fragment"]
_PARTIAL_OVERLAP_SCHEMA = "a long, b long, sizes long, fragment int, overlap long"
_CLASS_BATCH_SIZE = 4096
_CROWDED_PAIRS_PER_MEMBER = 16

Batches = Iterator[pa.RecordBatch]


@dataclass
class FragmentOverlap:
    """Compares the `segmented` sets, which have an `id`, a `size`, `n_shared` and one segment per fragment.

    N-grams that occur in exactly the same sets form an equivalence class, and a segment lists `classes` with
    their `counts`. A passage shared by many documents therefore takes one entry, regardless of its length.
    """

    segmented: DataFrame
    threshold: Fraction
    fragments: int

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs (`a`, `b`) that meet the Jaccard threshold."""
        return self._summed(self._in_stars(pairs)).select("a", "b")

    def links_in_tiles(self, members: DataFrame) -> DataFrame:
        """Return the pairs in each tile that are from different components and meet the Jaccard threshold."""
        return self.measured(members).select("a", "b")

    def measured(self, members: DataFrame) -> DataFrame:
        """Return the same pairs as `links_in_tiles`, with their `overlap` and `jaccard`.

        Tiles are pruned before the segments are joined. Sparse tiles emit their candidate pairs for deduplication,
        since other buckets generate the same ones. Only dense tiles receive their members' segments.
        """
        tiled = (
            assign_tiles(members)
            .select(*_MEMBER_COLUMNS)
            .withColumn("partner", lit(None).cast("long"))
        )
        sorted_members = tiled.repartition(*TILE_KEY).sortWithinPartitions(
            *TILE_KEY, desc("outsider"), "id"
        )
        candidates = stored(
            sorted_members.mapInArrow(
                partial(_prune_tile_members, self.threshold), tiled.schema
            )
        )
        pairs = candidates.selectExpr("id AS a", "partner AS b").dropna().distinct()
        dense_tiles = candidates.filter("partner IS NULL").drop("size", "partner")
        return self._summed(
            self._in_stars(pairs).union(
                self._counted(dense_tiles, _FRAGMENT_TILE_KEY, [], _count_tile_overlaps)
            )
        )

    def _in_stars(self, pairs: DataFrame) -> DataFrame:
        """Count partial overlaps between each set `a` and its partners, replicating its segments once per salt."""
        pairs = stored(with_salt(pairs, "b"))
        centres = pairs.selectExpr("a", "salt", "a AS id").distinct()
        stars = centres.union(pairs.select("a", "salt", "b"))
        return self._counted(stars, _STAR_KEY, [expr("a != id")], _count_star_overlaps)

    def _counted(
        self, ids: DataFrame, group_key: list[str], order: list[Column], count: Callable
    ) -> DataFrame:
        sets = ids.join(self.segmented, "id")
        segments = sets.select("*", posexplode("segments").alias("fragment", "segment"))
        segments = segments.select(
            *sets.drop("segments").columns, "fragment", "segment.*"
        )
        partitioned = segments.repartition(*group_key).sortWithinPartitions(
            *group_key, *order
        )
        return partitioned.mapInArrow(
            partial(count, self.threshold), _PARTIAL_OVERLAP_SCHEMA
        )

    def _summed(self, partial_overlaps: DataFrame) -> DataFrame:
        # A pair may appear in several tiles that all report the same count, so deduplicate with max.
        per_fragment = (
            F.max(when(col("fragment") == i, col("overlap")))
            for i in range(self.fragments)
        )
        totals = partial_overlaps.groupBy("a", "b", "sizes").agg(
            sum(map(zeroifnull, per_fragment)).alias("overlap")
        )
        matches = totals.filter(
            _meets_jaccard_threshold(col("overlap"), col("sizes"), self.threshold)
        )
        return matches.selectExpr(
            "a", "b", "overlap", "overlap / (sizes - overlap) AS jaccard"
        )


class _Segments(NamedTuple):
    """A batch of segments. `elsewhere` counts the shared n-grams of each set in the other fragments."""

    id: np.ndarray
    size: np.ndarray
    fragment: np.ndarray
    elsewhere: np.ndarray
    offsets: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        offsets = arrays.lengths_to_offsets(batch["classes"].value_lengths().to_numpy())
        classes, counts = (
            batch[name].flatten().to_numpy() for name in ("classes", "counts")
        )
        shared_elsewhere = batch["n_shared"].to_numpy() - arrays.segment_sums(
            counts, offsets
        )
        return cls(
            *(batch[name].to_numpy() for name in cls._fields[:3]),
            shared_elsewhere,
            offsets,
            classes,
            counts,
        )

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of all entries in `rows`, and the position in `rows` that each belongs to."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return arrays.concat_ranges(self.offsets[rows], lengths), np.repeat(
            np.arange(len(rows)), lengths
        )

    def may_link(
        self,
        left: np.ndarray,
        right: np.ndarray,
        overlap: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        upper_bound = overlap + np.minimum(self.elsewhere[left], self.elsewhere[right])
        return _meets_jaccard_threshold(
            upper_bound, self.size[left] + self.size[right], threshold
        )

    def report(
        self, left: np.ndarray, right: np.ndarray, overlap: np.ndarray
    ) -> pa.RecordBatch:
        a, b = np.sort([self.id[left], self.id[right]], axis=0)
        pair_columns = {"a": a, "b": b, "sizes": self.size[left] + self.size[right]}
        return pa.record_batch(
            pair_columns | {"fragment": self.fragment[left], "overlap": overlap}
        )


def _count_star_overlaps(threshold: Fraction, batches: Batches) -> Batches:
    """Count each star centre's overlap with its partners, which must follow it and may span several batches."""
    last_centre = []
    for batch in batches:
        batch = pa.concat_batches([*last_centre, batch])
        segments = _Segments.of(batch)
        rows = np.arange(len(batch))
        is_centre = segments.id == batch["a"].to_numpy()
        lengths = np.diff(segments.offsets)
        centres = np.maximum.accumulate(np.where(is_centre, rows, 0))
        keys = np.repeat(centres, lengths) << 32 | arrays.dense_ids(segments.classes)
        is_common = np.asarray(
            pc.is_in(keys, pa.array(keys[np.repeat(is_centre, lengths)]))
        )
        overlap = arrays.segment_sums(segments.counts * is_common, segments.offsets)
        is_candidate = ~is_centre & segments.may_link(centres, rows, overlap, threshold)
        yield segments.report(
            centres[is_candidate], rows[is_candidate], overlap[is_candidate]
        )
        last_centre = [batch.slice(centres[-1], 1)]


def _find_candidate_pairs(
    batch: pa.RecordBatch, tile_offsets: list[int], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per tile, the rows of its two blocks that are in a candidate pair, and a mask of those pairs."""
    column_names = "block", "low", "high", "component", "size", "remaining"
    block, low, high, component, size, remaining = (
        batch[name].to_numpy() for name in column_names
    )
    for start, stop in pairwise(tile_offsets):
        left, right = (
            start + np.flatnonzero(block[start:stop] == side[start])
            for side in (low, high)
        )
        # If this bucket's n-gram is the rarest one a pair shares, `remaining` is an upper bound on its overlap.
        upper_bound = np.minimum.outer(remaining[left], remaining[right])
        is_candidate = _meets_jaccard_threshold(
            upper_bound, np.add.outer(size[left], size[right]), threshold
        )
        is_candidate &= np.not_equal.outer(component[left], component[right])
        if low[start] == high[start]:
            is_candidate &= np.less.outer(left, right)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        if row_mask.any():
            yield left[row_mask], right[column_mask], is_candidate[row_mask][
                :, column_mask
            ]


def _prune_tile_members(threshold: Fraction, batches: Batches) -> Batches:
    """Yield the members that have a candidate partner for dense tiles, and explicit pairs for sparse tiles."""
    for batch, tile_offsets in arrays.rebatch_by_group(batches, TILE_KEY):
        index_pairs = []
        for left, right, is_candidate in _find_candidate_pairs(
            batch, tile_offsets, threshold
        ):
            members = np.union1d(left, right)
            if np.count_nonzero(is_candidate) > _CROWDED_PAIRS_PER_MEMBER * len(
                members
            ):
                index_pairs.append(np.stack([members, members]))
            else:
                row, column = np.nonzero(is_candidate)
                index_pairs.append(np.sort([left[row], right[column]], axis=0))
        if index_pairs:
            member_rows, partner_rows = np.hstack(index_pairs)
            partners = batch["id"].take(
                pa.array(partner_rows, mask=member_rows == partner_rows)
            )
            yield batch.drop_columns("partner").take(member_rows).append_column(
                "partner", partners
            )


def _count_tile_overlaps(threshold: Fraction, batches: Batches) -> Batches:
    for batch, tile_offsets in arrays.rebatch_by_group(batches, _FRAGMENT_TILE_KEY):
        segments = _Segments.of(batch)
        for left, right, is_candidate in _find_candidate_pairs(
            batch, tile_offsets, threshold
        ):
            overlap = _overlap_matrix(segments, left, right)
            row, column = np.nonzero(
                is_candidate
                & segments.may_link(left[:, None], right, overlap, threshold)
            )
            if len(row):
                yield segments.report(left[row], right[column], overlap[row, column])


def _overlap_matrix(
    segments: _Segments, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute pairwise overlaps by multiplying incidence matrices over the classes common to both sides."""
    sides = [segments.entries(rows) for rows in (left_rows, right_rows)]
    common = pa.array(
        np.intersect1d(*(segments.classes[entries] for entries, _ in sides))
    )
    class_indices = [
        pc.index_in(segments.classes[entries], common).fill_null(-1).to_numpy()
        for entries, _ in sides
    ]
    overlap = np.zeros((len(left_rows), len(right_rows)))
    for start in range(0, len(common), _CLASS_BATCH_SIZE):
        width = min(_CLASS_BATCH_SIZE, len(common) - start)
        left = np.zeros((len(left_rows), width))
        right = np.zeros((len(right_rows), width))
        for matrix, (entries, rows), indices in zip(
            (left, right), sides, class_indices
        ):
            in_batch = (start <= indices) & (indices < start + width)
            matrix[rows[in_batch], indices[in_batch] - start] = (
                segments.counts[entries[in_batch]] if matrix is left else 1
            )
        overlap += left @ right.T
    return overlap.astype(np.int64)


def _meets_jaccard_threshold[Counts: (Column, np.ndarray)](
    overlap: Counts, sizes: Counts, threshold: Fraction
) -> Counts:
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= sizes * threshold.numerator
    )
