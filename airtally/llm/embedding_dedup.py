"""Near-duplicate embedding detection using range search on a robust-pruned flat graph.

Identical vectors are deduplicated into one node. Each node is assigned to a few overlapping clusters, a
graph is built per cluster shard, and each node's adjacency lists are merged. Every node is then queried
against its shards, starting from their medoids, and the candidates are verified in double precision. A
brute-force audit measures recall, and the search is widened until the recall target is met.

A cluster too large for one task is split into parts, and each pair of parts (a tile) gets its own task.
Vectors are shuffled to those tasks only once: graph construction and search reuse the same shuffle. Tasks
return a count and one link per node, so large near-duplicate groups are never emitted as pairs.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.llm import recall_audit
from airtally.llm.common.arrays import list_array
from airtally.llm.common.staging import bounded_sample, stored
from airtally.llm.common.union_find import find_roots, union_find, with_component_ids
from airtally.llm.flat_graph import build_graph, range_search, build_adjacency_table
from airtally.llm.vector_clusters import ClustersByLength, unit_vectors
from airtally.operators.salting import join_salted, with_salt, collect_salts

# The search runs in single precision, so it uses a slightly lower threshold than the verification.
_SEARCH_TOLERANCE = 1e-4

# A tile pairs two parts of a cluster. A part paired with itself is a shard.
_TILE_KEY = ["length", "cluster", "low", "high"]
_ADJACENCY_SCHEMA = pa.schema(
    {
        "length": pa.int32(),
        "cluster": pa.int64(),
        "node": pa.int64(),
        "neighbours": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class GraphIndexConfig:
    """Parameters for building and searching the graph index."""

    # Number of clusters each vector is assigned to.
    overlap: int = 3
    # Target number of vectors per cluster part. Clusters are sized to hold half as many on average.
    shard_rows: int = 1536
    # Maximum sample size for fitting the centroids. All vectors are still indexed.
    max_training_rows: int = 32_768
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16
    # Compare all pairs of vectors, tile by tile. This is exact but takes quadratic time.
    exhaustive: bool = False

    def widened(self) -> Self:
        """Double the overlap and beam width, switching to exhaustive search once the beam covers a shard."""
        beam_covers_shard = self.beam >= self.shard_rows
        return replace(
            self,
            overlap=2 * self.overlap,
            beam=2 * self.beam,
            exhaustive=beam_covers_shard,
        )


def embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    index: GraphIndexConfig = GraphIndexConfig(),
    min_recall: float = 0.9,
    audit_every: int = 100,
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows with cosine similarity >= `min_cosine` into connected components.

    The audit compares each row whose id is divisible by `audit_every` against all rows. The fraction of
    their links to non-identical vectors that the search found is averaged per link, per vector and per group,
    and recall is the minimum of the three. If few audited rows have a link, synthetic neighbours are added and
    audited too; they affect no link or group. The index is `widened` while recall is below `min_recall`.

    Returns one row per input row: `vec_id`, `n_links`, `component_id` (the lowest id in its component),
    `kept` (whether that id is its own), the measured `recall` (null if it could not be measured), and
    `audited_links` (the number of ground-truth links audited, excluding synthetic ones).

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links, and
    vectors of different lengths never link. Identical vectors, detected by a 64-bit hash, always link, as do
    duplicate rows. A row with a null id links as usual but never supplies a component id. Other columns are
    ignored, and empty input gives empty output.
    """
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    node = when(is_valid, xxhash64("embedding")).alias("node")
    rows = with_salt(vectors.select("vec_id", "embedding", node), "vec_id")
    nodes = stored(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            bool_or(col("vec_id") % audit_every == 0).alias("audited"),
            collect_salts(),
        )
    )
    query_nodes = nodes.select("node", "embedding", "copies", "audited")
    audits = [recall_audit.true_links(query_nodes, min_cosine)]
    n_linked, audited_links = (
        audits[0].selectExpr("count(*)", "nvl(sum(true_links), 0)").first()
    )
    if n_linked < recall_audit.MIN_LINKED:
        synthetic_nodes = stored(recall_audit.synthetic_neighbours(nodes, min_cosine))
        query_nodes = query_nodes.withColumn("audited", lit(False)).unionByName(
            synthetic_nodes
        )
        audits.append(recall_audit.true_links(query_nodes, min_cosine))
    while True:
        matches = stored(
            _search_neighbours(query_nodes.drop("audited"), min_cosine, index)
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        recalls = (
            recall_audit.recall(audit.join(link_counts, "node", "left").fillna(0))
            for audit in audits
        )
        recall = min((value for value in recalls if value is not None), default=None)
        if recall is None or recall >= min_recall or index.exhaustive:
            break
        index = index.widened()

    nodes_with_counts = (
        nodes.drop("embedding").join(link_counts, "node", "left").fillna({"links": 0})
    )
    components = with_component_ids(
        nodes_with_counts, union_find(matches.select("node", "root"))
    )
    labelled = join_salted(rows, components, "node", "left").selectExpr(
        "vec_id",
        "nvl(links + copies - 1, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    audit_columns = {
        "recall": lit(recall).cast("double"),
        "audited_links": lit(audited_links).cast("long"),
    }
    return labelled.withColumns(
        {"kept": expr("vec_id <=> component_id"), **audit_columns}
    )


def _search_neighbours(
    nodes: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Return, per tile and linked `node`, its number of linked rows (`links`) and its local component `root`.

    Nodes with zero `copies` are synthetic audit nodes. They are used as queries but are not indexed.
    """
    clustered = stored(_with_clusters(nodes, index)).withColumn(
        "length", size("embedding")
    )
    members = clustered.withColumn("cluster", explode("clusters"))
    n_parts = ceil(count_if(col("copies") > 0) / index.shard_rows).alias("parts")
    oversized = stored(
        with_salt(members, "node")
        .groupBy("cluster")
        .agg(n_parts, collect_salts())
        .where("parts > 1")
    )

    tiles = (
        _replicate_to_tiles(members, oversized)
        .repartition(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
    )
    adjacency = tiles.applyInArrow(
        lambda tile: _build_adjacency_lists(tile, index),
        from_arrow_schema(_ADJACENCY_SCHEMA),
    )
    return tiles.cogroup(
        _replicate_to_tiles(adjacency, oversized).groupBy(*_TILE_KEY)
    ).applyInArrow(
        lambda tile, adjacency_lists: _search_tile(
            tile, adjacency_lists, min_cosine, index
        ),
        "node long, links long, root long",
    )


def _with_clusters(nodes: DataFrame, index: GraphIndexConfig) -> DataFrame:
    indexed = nodes.where("copies > 0")
    sample = bounded_sample(indexed, "embedding", index.max_training_rows).toArrow()[
        "embedding"
    ]
    n_clusters = (
        1
        if index.exhaustive
        else math.ceil(
            2 * indexed.count() * GraphIndexConfig.overlap / index.shard_rows
        )
    )
    model = nodes.sparkSession.sparkContext.broadcast(
        ClustersByLength.fit(sample.combine_chunks(), n_clusters)
    )

    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        return model.value.nearest(embeddings, index.overlap)

    return nodes.withColumn(
        "clusters", arrow_udf(assign_clusters, "array<long>")("embedding")
    )


def _replicate_to_tiles(rows: DataFrame, oversized: DataFrame) -> DataFrame:
    """Replicate each row to every tile of its node's `part`. Only `oversized` clusters have multiple parts."""
    with_parts = join_salted(
        with_salt(rows, "node"), oversized, "cluster", "left"
    ).fillna({"parts": 1})
    replicated = with_parts.selectExpr(
        "*", "pmod(node, parts) AS part", "explode(sequence(0, parts - 1)) AS other"
    )
    tile_columns = {"low": least("part", "other"), "high": greatest("part", "other")}
    return replicated.withColumns(tile_columns).drop("parts", "other")


def _build_adjacency_lists(tile: pa.Table, index: GraphIndexConfig) -> pa.Table:
    """Build a shard's graph and emit each edge for every cluster that contains both endpoints."""
    shard = tile.filter(
        (pc.field("low") == pc.field("high")) & (pc.field("copies") > 0)
    ).sort_by("node")
    if not len(shard):
        return _ADJACENCY_SCHEMA.empty_table()
    adjacency = build_graph(
        unit_vectors(shard["embedding"]).astype(np.float32), index.degree, index.alpha
    )
    clusters = _get_cluster_assignments(shard)
    short_ids = _short_node_ids(shard)
    tables = []
    for target_clusters in clusters.T:
        in_cluster = (clusters[adjacency] == target_clusters[:, None, None]).any(
            axis=2
        ) & (adjacency >= 0)
        neighbours = list_array(
            short_ids[adjacency[in_cluster]], in_cluster.sum(axis=1)
        )
        columns = [shard["length"], target_clusters, shard["node"], neighbours]
        tables.append(
            pa.table(columns, schema=_ADJACENCY_SCHEMA).filter(in_cluster.any(axis=1))
        )
    return pa.concat_tables(tables)


def _get_cluster_assignments(rows: pa.Table) -> np.ndarray:
    return rows["clusters"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _short_node_ids(rows: pa.Table) -> np.ndarray:
    """Return 32-bit node ids. A rare collision in a shard misdirects an edge but cannot create a false link."""
    return rows["node"].to_numpy().astype(np.int32)


class _Part(NamedTuple):
    """The vectors of one cluster part, with the merged graph restricted to its `indexed` vectors."""

    points: np.ndarray
    indexed: np.ndarray
    adjacency: np.ndarray | None

    @classmethod
    def of(cls, rows: pa.Table, adjacency_lists: pa.Table) -> "_Part":
        points = unit_vectors(rows["embedding"])
        indexed = rows["copies"].to_numpy() > 0
        if not len(rows := rows.filter(indexed)):
            return cls(points, indexed, None)
        neighbours = adjacency_lists["neighbours"].combine_chunks()
        sources = pc.index_in(adjacency_lists["node"], rows["node"]).take(
            neighbours.value_parent_indices()
        )
        targets = pc.index_in(neighbours.flatten(), pa.array(_short_node_ids(rows)))
        edges = pa.table({"source": sources, "target": targets}).drop_null()
        adjacency = build_adjacency_table(
            len(rows), edges["source"].to_numpy(), edges["target"].to_numpy()
        )
        return cls(points, indexed, adjacency)

    def found_by(
        self, query_part: "_Part", min_cosine: float, index: GraphIndexConfig
    ) -> np.ndarray:
        def search(queries: np.ndarray | None) -> np.ndarray:
            points = self.points[self.indexed].astype(np.float32)
            return range_search(
                points,
                self.adjacency,
                queries,
                min_cosine - _SEARCH_TOLERANCE,
                index.beam,
            )

        matches = np.full((len(query_part.points), len(self.points)), index.exhaustive)
        if index.exhaustive or self.adjacency is None:
            return matches
        in_graph = query_part.indexed & (query_part is self)
        if in_graph.any():
            matches[np.ix_(in_graph, self.indexed)] = search(None)
        if not in_graph.all():
            matches[np.ix_(~in_graph, self.indexed)] = search(
                query_part.points[~in_graph].astype(np.float32)
            )
        return matches


def _search_tile(
    tile: pa.Table,
    adjacency_lists: pa.Table,
    min_cosine: float,
    index: GraphIndexConfig,
) -> pa.Table:
    """Query one cluster part against itself, or two parts against each other."""
    tile = tile.sort_by("node")
    nodes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    cluster, low, high = (tile[name][0].as_py() for name in ("cluster", "low", "high"))
    left, right = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
    links = np.zeros((len(left), len(right)), bool)
    if links.size:
        left_part = _Part.of(tile.take(left), adjacency_lists)
        right_part = (
            left_part if low == high else _Part.of(tile.take(right), adjacency_lists)
        )
        links = right_part.found_by(left_part, min_cosine, index)
        links = (
            links
            | (
                links
                if low == high
                else left_part.found_by(right_part, min_cosine, index)
            ).T
        )
        links &= left[:, None] != right
        row_mask = links.any(axis=1)
        column_mask = links.any(axis=0)
        left, right, links = (
            left[row_mask],
            right[column_mask],
            links[np.ix_(row_mask, column_mask)],
        )
        links &= (
            left_part.points[row_mask] @ right_part.points[column_mask].T >= min_cosine
        )

    # Exclude synthetic nodes (zero copies) so that they cannot merge separate components.
    endpoints = np.nonzero(links & np.outer(copies[left] > 0, copies[right] > 0))
    roots = find_roots(len(nodes), left[endpoints[0]], right[endpoints[1]])
    # Count each pair only in its lowest shared cluster to avoid double counting.
    clusters = _get_cluster_assignments(tile)
    for lower_cluster in np.intersect1d(
        clusters[left][clusters[left] < cluster], clusters[right]
    ):
        links[
            np.ix_(
                *(
                    (clusters[side] == lower_cluster).any(axis=1)
                    for side in (left, right)
                )
            )
        ] = False
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left], link_counts[right] = links @ copies[right], copies[left] @ links
    is_linked = (link_counts > 0) | (nodes[roots] != nodes)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        is_linked
    )
