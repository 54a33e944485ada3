"""Corpus-wide removal of exact and near-duplicate lines.

Identical lines are aggregated first, so even a very frequent line is a single item. MinHash LSH
generates candidates, exact Jaccard similarity verifies them, and union-find clusters the matches.
Texts are shuffled twice: to fetch the candidate lines, and to join with the line numbers to remove.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    inline_outer,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from airtally.llm.common import arrays
from airtally.llm.common.columns import (
    document_key,
    join_decisions,
    with_document_keys,
    let,
    text_or_empty,
)
from airtally.llm.common.linking import TILE_KEY, link_buckets, assign_tiles
from airtally.llm.common.shared_keys import Postings, process_shared_keys
from airtally.llm.common.staging import stored
from airtally.llm.common.union_find import find_roots
from airtally.llm.minhash import MinHasher, pair_similarities, similarity_matrix
from airtally.operators.salting import join_salted, look_up, with_salt, collect_salts
from airtally.sources.scratch import tidy_but_for_result


@tidy_but_for_result
def dedup_lines(
    documents: DataFrame,
    min_jaccard: float = 0.8,
    width: int = 5,
    bands: int = 24,
    rows: int = 7,
) -> DataFrame:
    """Deduplicate similar lines, keeping each cluster's first line in the document with the lowest id.

    Lines are split on "\\n". Two lines match if their sets of `width`-character shingles have a Jaccard
    similarity of at least `min_jaccard`; lines shorter than `width` match only if identical. The default
    `bands` and `rows` give 99.6% recall at similarity 0.8 and nearly 100% above 0.85. Lines and shingles
    are identified by 64-bit hashes.

    Returns all input rows and columns, with duplicate lines removed from `text`, plus `n_removed_lines`,
    which overwrites any existing column of that name. Blank lines and null texts are preserved, and
    texts and lines are never truncated. Null ids sort last. Rows with the same id and text are treated
    as one document and get the same result. Empty input produces empty output.
    """
    if not 0 < min_jaccard <= 1 or min(width, bands, rows) < 1:
        raise ValueError(
            "min_jaccard must lie in (0, 1], and width, bands and rows be positive."
        )
    keyed_docs = with_document_keys(documents, document_key())
    texts = documents.select(
        "doc_id", document_key().alias("doc_key"), text_or_empty().alias("text")
    )
    schema = (
        texts.drop("text").schema.toDDL() + ", line_no int, id long, band_keys binary"
    )
    lines = stored(
        texts.mapInArrow(
            partial(_compute_line_hashes, MinHasher(width, bands, rows)), schema
        )
    )
    band_keys = lines.select("id", "band_keys")
    occurrences = with_salt(lines.drop("band_keys"), "doc_key")

    members = process_shared_keys(
        band_keys,
        _band_keys,
        lines.count() * bands,
        _to_bucket_members,
        "bucket long, id long",
    )
    line_counts = occurrences.groupBy("id").agg(
        count("*").alias("copies"),
        F.min("doc_key").alias("doc_key"),
        min_by("line_no", "doc_key").alias("line_no"),
        collect_salts(),
    )
    by_line = members.repartition("id").distinct().groupBy("id")
    buckets = by_line.agg(collect_list("bucket").alias("buckets"))
    candidates = stored(
        line_counts.join(buckets, "id", "left").filter(
            "copies > 1 OR buckets IS NOT NULL"
        )
    )

    lsh_candidates = candidates.filter("buckets IS NOT NULL")
    similarity = _LineJaccard(
        stored(_fetch_lines(keyed_docs, lsh_candidates)), width, min_jaccard
    )
    members = lsh_candidates.selectExpr(
        "explode(buckets) AS bucket", "id", "copies AS centrality"
    )
    return _remove_lines(
        keyed_docs,
        stored(
            _find_duplicate_lines(
                occurrences, candidates, link_buckets(members, similarity)
            )
        ),
    )


def _compute_line_hashes(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line. Only a line's first occurrence in each chunk gets band keys."""
    for chunk in arrays.text_chunks(batches, arrays.CACHED_CHUNK_BYTES):
        doc_lines = pc.split_pattern(chunk["text"], "\n")
        lines = doc_lines.flatten()
        data, offsets = arrays.string_bytes(lines)
        nonblank_indices = np.flatnonzero(
            pc.binary_length(pc.ascii_trim_whitespace(lines))
        )
        ids = arrays.span_hashes(
            data, offsets[nonblank_indices], offsets[nonblank_indices + 1]
        ).view(np.int64)
        needs_signature = np.zeros(len(ids), bool)
        needs_signature[np.unique(ids, return_index=True)[1]] = True
        needs_signature &= (
            pc.utf8_length(lines).to_numpy()[nonblank_indices] >= hasher.width
        )
        keys = hasher.band_keys(lines.take(nonblank_indices[needs_signature])).ravel()
        doc_indices = pc.list_parent_indices(doc_lines).to_numpy()[nonblank_indices]
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(doc_indices)
                    for name in ("doc_id", "doc_key")
                },
                "line_no": (
                    nonblank_indices - doc_lines.offsets.to_numpy()[doc_indices]
                ).astype(np.int32),
                "id": ids,
                "band_keys": arrays.binary_array(
                    keys, arrays.lengths_to_offsets(needs_signature) * hasher.bands
                ),
            }
        )


def _band_keys(lines: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys, offsets = arrays.string_bytes(lines["band_keys"])
    yield np.repeat(lines["id"].to_numpy(), np.diff(offsets) // 8), keys.view(np.int64)


def _to_bucket_members(postings: Postings) -> pa.RecordBatch:
    return pa.record_batch({"bucket": postings.buckets, "id": postings.ids})


def _lines_at(text: Column, line_numbers: Column) -> Column:
    return let(
        split(text, "\n"),
        lambda lines: transform(line_numbers, lambda line_no: lines[line_no]),
    )


def _fetch_lines(keyed_docs: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Look up the `text` of each line `id` by `doc_key` and `line_no`."""
    refs_by_doc = line_refs.groupBy("doc_key").agg(
        collect_list(struct("id", "line_no")).alias("wanted")
    )
    texts = _lines_at(text_or_empty("row.text"), col("wanted.line_no")).alias("text")
    lines = keyed_docs.join(refs_by_doc.hint("shuffle_hash"), "doc_key")
    return lines.select(
        inline_outer(arrays_zip(col("wanted.id").alias("id"), texts))
    ).distinct()


def _find_duplicate_lines(
    occurrences: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the line numbers to remove per document: all but the first occurrence in each cluster."""
    clusters = roots.selectExpr(
        "stack(2, node, root, root, root) AS (id, root)"
    ).distinct()
    duplicates = candidates.join(clusters, "id", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates = duplicates.selectExpr("id", "salts", "nvl(root, id) AS root").hint(
        "shuffle_hash"
    )
    clustered_lines = stored(join_salted(occurrences, duplicates, "id").drop("id"))
    sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "doc_key", "line_no")
    canonical_lines = clustered_lines.groupBy("root").agg(
        F.min(sort_key).alias("first")
    )
    canonical_lines = canonical_lines.select(
        "first.doc_id", "first.doc_key", col("first.line_no").alias("stays")
    )
    lines_to_remove = array_except(collect_set("line_no"), collect_set("stays")).alias(
        "lost"
    )
    combined = clustered_lines.drop("root").unionByName(
        canonical_lines, allowMissingColumns=True
    )
    return (
        combined.groupBy("doc_id", "doc_key")
        .agg(lines_to_remove)
        .filter("size(lost) > 0")
    )


def _remove_lines(keyed_docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "lost")
        return array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = col("row.text")
    deduped_text = when(isnull("lost"), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    n_removed = zeroifnull(array_size("lost")).cast("long")
    row = (
        col("row")
        .withField("text", deduped_text)
        .withField("n_removed_lines", n_removed)
    )
    return (
        join_decisions(keyed_docs, lines_to_remove, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


@dataclass
class _LineJaccard:
    """Verifies candidates by exact Jaccard similarity. `lines` has `id` and `text` columns."""

    lines: DataFrame
    width: int
    threshold: float

    def links_in_tiles(self, members: DataFrame) -> DataFrame:
        """Link similar lines within each tile.

        Tiles are never expanded into pairs, since lines that share a passage almost all match or narrowly miss.
        """
        tiled = assign_tiles(members.join(self.lines, "id")).select(
            *TILE_KEY, "block", "component", "text"
        )
        sorted_tiles = tiled.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
        return sorted_tiles.mapInArrow(
            partial(_connect_tiles, self.width, self.threshold), "a long, b long"
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        endpoints = pairs.selectExpr(
            "a", "b", "a ^ b AS pair", "explode(array(a, b)) AS id"
        )
        texts = look_up(endpoints, self.lines.select("id", "text"), "id", "pair")
        pair_texts = (
            texts.repartition("a", "b")
            .groupBy("a", "b")
            .agg(collect_list("text").alias("texts"))
        )
        return pair_texts.mapInArrow(
            partial(_verify_candidate_pairs, self.width, self.threshold),
            "a long, b long",
        )


def _verify_candidate_pairs(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["texts"].cast(pa.list_(pa.string()))
        for rows in arrays.chunk_slices(
            pc.binary_join(texts, ""), arrays.CACHED_CHUNK_BYTES
        ):
            is_match = pair_similarities(texts[rows].flatten(), width) >= threshold
            yield batch[rows].select(["a", "b"]).filter(is_match)


def _connect_tiles(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a link for each component that merges into one with a lower id within a tile."""
    for batch, bounds in arrays.rebatch_by_group(batches, TILE_KEY):
        block, low, high, components = (
            batch[name].to_numpy() for name in ("block", "low", "high", "component")
        )
        roots = components.copy()
        for tile in map(slice, bounds, bounds[1:]):
            rows, columns = (
                np.flatnonzero(block[tile] == side[tile]) for side in (low, high)
            )
            row_idx, col_idx = np.nonzero(
                similarity_matrix(batch["text"][tile], width, rows, columns)
                >= threshold
            )
            left = components[tile][rows[row_idx]]
            right = components[tile][columns[col_idx]]
            if (left != right).any():
                ids, inverse = np.unique(components[tile], return_inverse=True)
                roots[tile] = ids[
                    find_roots(
                        len(ids), inverse[rows[row_idx]], inverse[columns[col_idx]]
                    )
                ][inverse]
        yield pa.record_batch({"a": components, "b": roots}).filter(components != roots)
