"""Near-duplicate detection using a vertically partitioned, exact Jaccard self-join on word n-grams.

Following FS-Join (Rong et al., 2017), n-grams are globally ordered (here by hash) and range-partitioned
into fragments. Each document is split into one segment per fragment. Segment overlaps are counted
independently within each fragment, then summed per pair.

Two lossless filters avoid quadratic growth in the corpus size. N-grams that occur in only one text are
dropped from the segments, and prefix filtering (Xiao et al., 2008) limits overlap counting to pairs
that share an n-gram early enough in rarest-first order to reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, pmod, struct

from airtally.llm.common import arrays
from airtally.llm.common.columns import (
    document_key,
    join_decisions,
    with_document_keys,
    text_or_empty,
)
from airtally.llm.common.linking import with_singleton_components, link_buckets
from airtally.llm.common.shared_keys import (
    Postings,
    pack_by_shard,
    shard_count,
    process_shared_keys,
    unpack_columns,
)
from airtally.llm.common.staging import stored
from airtally.llm.common.union_find import with_component_ids
from airtally.llm.fragment_overlap import FragmentOverlap
from airtally.operators.salting import join_salted, look_up, with_salt, collect_salts
from airtally.sources.scratch import tidy_but_for_result

_PACKED_POSTINGS_SCHEMA = (
    "shard int, ids binary, keys binary, holders binary, buckets binary"
)
_SEGMENTED_SETS_SCHEMA = """id long, size long, n_shared long,
    segments array<struct<classes array<long>, counts array<int>>>,
    prefix array<struct<bucket long, remaining long>>"""


@tidy_but_for_result
def ngram_components(
    documents: DataFrame,
    words: int = 5,
    min_jaccard: float = 0.8,
    fragments: int = 4,
    passes: int = 2,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least `min_jaccard`.

    Each document is represented by its set of shingles of `words` words, after ASCII lowercasing; a
    shorter text forms a single shingle. Shingles and sets are identified by 64-bit hashes. The shingle
    shuffle is split into `passes` passes; more passes use less disk but require more scans.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the lowest id in the component,
    possibly its own) and `doc_key`. Null or blank texts never match. Texts are never truncated, and the
    threshold is inclusive. Duplicate rows are treated like any other exact duplicates. Rows with a null
    id match normally but never supply the component id. Other columns are ignored. Empty input produces
    empty output.
    """
    index = _index_shingles(documents, words, min_jaccard, fragments, passes)
    roots = link_buckets(index.members, index.overlap)
    labelled = join_salted(
        index.rows, with_component_ids(index.sets, roots), "node", "left"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id, "doc_key")


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus. Documents with the same shingle set are represented by their lowest id."""

    # One row per matching pair of distinct sets: `doc_id` (the lower id), `other_id`, `overlap` and `jaccard`.
    pairs: DataFrame
    # One row per input row: `doc_id`, `representative_id` and `n_links` (including exact duplicates).
    members: DataFrame


def ngram_pairs(
    documents: DataFrame,
    words: int = 5,
    min_jaccard: float = 0.8,
    fragments: int = 4,
    passes: int = 2,
) -> SimilarPairs:
    """Return all matching pairs with their similarities. See `ngram_components` for matching rules and edge cases.

    Exact duplicates are never expanded into pairs. All matches between distinct texts are listed, so
    unlike `ngram_components`, the output is quadratic in the size of a near-duplicate cluster. A set
    whose rows all have null ids is represented by null, which sorts first within a pair.
    """
    index = _index_shingles(documents, words, min_jaccard, fragments, passes)
    sets = stored(index.sets)
    links = index.overlap.measured(with_singleton_components(index.members))
    for side, other_side in ("ab", "ba"):
        set_metadata = sets.select(
            col("node").alias(side), struct("first_id", "copies").alias(f"set_{side}")
        )
        links = look_up(stored(links), set_metadata, side, other_side)
    links = stored(links)

    endpoints = links.selectExpr(
        "stack(2, a, set_b.copies, b, set_a.copies) AS (node, partners)"
    )
    link_counts = sets.join(
        endpoints.groupBy("node").agg(F.sum("partners").alias("partners")),
        "node",
        "left",
    )
    members = join_salted(index.rows, link_counts, "node", "left").selectExpr(
        "doc_id",
        "nvl(first_id, doc_id) AS representative_id",
        "nvl(partners, 0) + nvl(copies, 1) - 1 AS n_links",
    )
    id_exprs = (
        "least(set_a, set_b).first_id AS doc_id",
        "greatest(set_a, set_b).first_id AS other_id",
    )
    return SimilarPairs(links.selectExpr(*id_exprs, "overlap", "jaccard"), members)


@tidy_but_for_result
def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    min_jaccard: float = 0.8,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the lowest id in each `ngram_components` component, with all its columns.

    Rows with the same id and text are deduplicated. A row with a null id is kept only if all ids in
    its component are null.

    `earlier` holds previous texts of documents that have since been shortened, keyed by `doc_id`. These
    are included in the join, and a document is also dropped if its previous text does not have the
    lowest id in its component.
    """
    texts = documents.select("doc_id", "text")
    if earlier is not None:
        earlier = stored(
            earlier.select("doc_id", "text", document_key().alias("doc_key"))
        )
        texts = texts.union(earlier.drop("doc_key"))
    components = ngram_components(texts, words, min_jaccard)
    flagged_docs = stored(
        components.selectExpr(
            "doc_id", "doc_key", "doc_id <=> component_id AS is_first"
        )
    )
    canonical_docs = flagged_docs.filter("is_first").drop("is_first")
    if earlier is not None:
        earlier_duplicates = flagged_docs.filter("NOT is_first").join(
            earlier, ["doc_id", "doc_key"], "left_semi"
        )
        canonical_docs = stored(
            canonical_docs.join(earlier_duplicates, "doc_id", "left_anti")
        )
    keyed_docs = with_document_keys(documents, document_key()).dropDuplicates(
        ["identity"]
    )
    return join_decisions(keyed_docs, canonical_docs, "left_semi").select("row.*")


class _ShingleIndex(NamedTuple):
    """Index of the distinct shingle sets in a corpus, keyed by set hash (`node`)."""

    # The `node` and `n_shingles` of each document.
    rows: DataFrame
    # The `size`, `first_id` and number of `copies` of each set.
    sets: DataFrame
    # Bucket assignments of each set. Matching sets share at least one bucket.
    members: DataFrame
    overlap: FragmentOverlap


def _index_shingles(
    documents: DataFrame, words: int, min_jaccard: float, fragments: int, passes: int
) -> _ShingleIndex:
    if not 0 < min_jaccard <= 1 or min(words, fragments, passes) < 1:
        raise ValueError(
            "min_jaccard must lie in (0, 1], and words, fragments and passes be positive."
        )
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    texts = documents.select(
        "doc_id", document_key().alias("doc_key"), text_or_empty().alias("text")
    )
    summaries = texts.mapInArrow(
        partial(_summarize_shingle_sets, words),
        texts.drop("text").schema.toDDL() + ", node long, n_shingles long",
    )
    rows = stored(with_salt(summaries, "doc_key"))
    sets = (
        rows.filter("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.max("n_shingles").alias("size"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            collect_salts(),
        )
    )

    shingle_count = rows.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = shard_count(documents.sparkSession, shingle_count)
    sizes = sets.select(
        "node", "size", pmod("node", lit(n_shards)).cast("int").alias("shard")
    )

    @tidy_but_for_result
    def build_segmented_sets() -> DataFrame:
        key_fn = partial(_distinct_sets, words)
        pack_fn = partial(_pack_postings_by_set, n_shards)
        packed_postings = process_shared_keys(
            texts.select("text"),
            key_fn,
            shingle_count,
            pack_fn,
            _PACKED_POSTINGS_SCHEMA,
            passes,
        )
        frequent_keys = documents.sparkSession.sparkContext.broadcast(
            _compute_frequent_key_classes(packed_postings)
        )

        def segment_shard(postings: pa.Table, set_sizes: pa.Table) -> pa.Table:
            return _segment_sets(
                _with_exact_classes(_unpack_postings(postings), frequent_keys.value),
                set_sizes,
                threshold,
                fragments,
            )

        by_shard = packed_postings.groupBy("shard").cogroup(sizes.groupBy("shard"))
        return stored(by_shard.applyInArrow(segment_shard, _SEGMENTED_SETS_SCHEMA))

    segmented = build_segmented_sets()
    members = segmented.selectExpr(
        "id", "size", "n_shared / size AS centrality", "inline(prefix)"
    )
    return _ShingleIndex(
        rows,
        sets,
        members,
        FragmentOverlap(segmented.drop("prefix"), threshold, fragments),
    )


def _shingle_sets(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and size of each text's shingle set, and a flat array of all sets' shingles."""
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, text_offsets = arrays.string_bytes(normalized)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, text_offsets))

    # Zero-pad short texts to the length of one shingle.
    padded_offsets = arrays.lengths_to_offsets(np.maximum(word_counts, words))
    word_hashes = np.zeros(padded_offsets[-1] + words, np.uint64)
    word_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.span_hashes(data, starts, ends)
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(words):
        window_hashes = (
            window_hashes * arrays.GOLDEN_GAMMA
            + word_hashes[i : i + len(window_hashes)]
        )
    counts = np.maximum(word_counts - words + 1, word_counts > 0)
    shingles = arrays.mix64(
        window_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    ).view(np.int64)

    offsets = arrays.lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = arrays.run_start_mask(shingles)
    is_run_start[offsets[:-1][counts > 0]] = True
    shingles = shingles[is_run_start]
    sizes = arrays.segment_sums(is_run_start, offsets)
    return (
        arrays.segment_sums(shingles, arrays.lengths_to_offsets(sizes)),
        sizes,
        shingles,
    )


def _summarize_shingle_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, arrays.CACHED_CHUNK_BYTES):
        nodes, sizes, _ = _shingle_sets(chunk["text"], words)
        summaries = chunk.drop_columns("text").append_column("node", pa.array(nodes))
        yield summaries.append_column("n_shingles", pa.array(sizes))


def _distinct_sets(
    words: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in arrays.text_chunks([batch], arrays.CACHED_CHUNK_BYTES):
        nodes, sizes, shingles = _shingle_sets(chunk["text"], words)
        nodes, first_indices = np.unique(nodes, return_index=True)
        shingle_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(sizes)[first_indices], sizes[first_indices]
        )
        yield np.repeat(nodes, sizes[first_indices]), shingles[shingle_indices]


def _pack_postings_by_set(shards: int, postings: Postings) -> pa.RecordBatch:
    return pack_by_shard(postings.ids % shards, **postings._asdict())


def _unpack_postings(packed_postings: pa.Table) -> Postings:
    return Postings(*unpack_columns(packed_postings.to_batches(), *Postings._fields))


def _compute_frequent_key_classes(packed_postings: DataFrame) -> pa.Table:
    """Collect the exact set count (`holders`) and equivalence class of each frequent `key`.

    `process_shared_keys` bounds the number of frequent keys.
    """

    def filter_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = _unpack_postings(pa.table(batch))
            shards = np.repeat(
                batch["shard"].to_numpy(),
                pc.binary_length(batch["ids"]).to_numpy() // 8,
            )
            if len(indices := np.flatnonzero(postings.buckets == postings.keys)):
                yield pack_by_shard(
                    shards[indices],
                    ids=postings.ids[indices],
                    keys=postings.keys[indices],
                )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        ids, keys = unpack_columns(shard.to_batches(), "ids", "keys")
        order = np.lexsort((ids, keys))
        order = order[arrays.run_start_mask(keys[order], ids[order])]
        starts = arrays.run_starts(keys[order])
        fingerprints = np.bitwise_xor.reduceat(
            arrays.mix64(ids[order].view(np.uint64)), starts
        ).view(np.int64)
        set_counts = np.diff(starts, append=len(order))
        return pa.table(
            {"key": keys[order[starts]], "sets": set_counts, "mark": fingerprints}
        )

    by_shard = packed_postings.mapInArrow(
        filter_frequent_keys, "shard int, ids binary, keys binary"
    ).groupBy("shard")
    by_key = by_shard.applyInArrow(
        aggregate_shard, "key long, sets long, mark long"
    ).groupBy("key")
    return by_key.agg(
        F.sum("sets").alias("holders"), bit_xor("mark").alias("buckets")
    ).toArrow()


def _with_exact_classes(postings: Postings, frequent_keys: pa.Table) -> Postings:
    """Replace `holders` and `buckets` with exact values for frequent keys; other keys are already exact."""
    indices = pc.index_in(postings.keys, frequent_keys["key"].combine_chunks())
    set_counts = np.asarray(
        pc.coalesce(frequent_keys["holders"].take(indices), postings.holders)
    )
    buckets = np.asarray(
        pc.coalesce(frequent_keys["buckets"].take(indices), postings.buckets)
    )
    return Postings(
        *(
            column[set_counts > 1]
            for column in (postings.ids, postings.keys, set_counts, buckets)
        )
    )


def _segment_sets(
    postings: Postings, sets: pa.Table, threshold: Fraction, fragments: int
) -> pa.Table:
    """Build the segments and prefix of each set that has enough shared shingles to reach the threshold."""
    nodes = sets["node"].to_numpy()
    sizes = sets["size"].to_numpy()
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    set_indices = pc.index_in(postings.ids, pa.array(nodes)).to_numpy().astype(np.int64)
    order = np.flatnonzero(
        (np.bincount(set_indices, minlength=len(nodes)) >= min_overlap)[set_indices]
    )
    order = order[
        np.lexsort(
            [
                column[order]
                for column in (
                    postings.keys,
                    postings.buckets,
                    postings.holders,
                    set_indices,
                )
            ]
        )
    ]
    order = order[arrays.run_start_mask(set_indices[order], postings.keys[order])]
    set_indices, keys, classes = (
        set_indices[order],
        postings.keys[order],
        postings.buckets[order],
    )
    n_shared = np.bincount(set_indices, minlength=len(nodes))
    columns = {
        "id": nodes,
        "size": sizes,
        "n_shared": n_shared,
        "segments": _build_segments(set_indices, keys, classes, len(nodes), fragments),
        "prefix": _prefix_classes(set_indices, classes, n_shared, min_overlap),
    }
    return pa.table(columns).filter(n_shared >= min_overlap)


def _build_segments(
    set_indices: np.ndarray,
    keys: np.ndarray,
    classes: np.ndarray,
    n_sets: int,
    fragments: int,
) -> pa.Array:
    """Return the shingle classes and their shingle counts for each set and fragment."""
    segment_ids = set_indices * fragments + (
        (keys.view(np.uint64) >> 32) * fragments >> 32
    ).view(np.int64)
    order = np.argsort(segment_ids, kind="stable")
    starts = arrays.run_starts(segment_ids[order], classes[order])
    lengths = np.bincount(segment_ids[order[starts]], minlength=n_sets * fragments)
    entries = classes[order[starts]], np.diff(starts, append=len(order)).astype(
        np.int32
    )
    lists = [arrays.list_array(column, lengths) for column in entries]
    segments = pa.StructArray.from_arrays(lists, ["classes", "counts"])
    return arrays.list_array(segments, np.full(n_sets, fragments))


def _prefix_classes(
    set_indices: np.ndarray,
    classes: np.ndarray,
    n_shared: np.ndarray,
    min_overlap: np.ndarray,
) -> pa.Array:
    """Return each set's prefix: the classes that could be the first it shares with a matching set.

    Each set's shingles must be sorted rarest first. `remaining` counts the shingles in that class and
    all later, more frequent classes, giving an upper bound on the overlap.
    """
    remaining = np.cumsum(n_shared)[set_indices] - np.arange(len(set_indices))
    in_prefix = arrays.run_start_mask(set_indices, classes) & (
        remaining >= min_overlap[set_indices]
    )
    entries = pa.StructArray.from_arrays(
        [classes[in_prefix], remaining[in_prefix]], ["bucket", "remaining"]
    )
    return arrays.list_array(
        entries, np.bincount(set_indices[in_prefix], minlength=len(n_shared))
    )
