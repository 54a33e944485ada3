"""Distributed union-find.

Each task runs union-find on its local edges and emits one star graph per component. Later passes merge
stars that share a node and use pointer jumping to replace each root with its own root, until convergence.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from airtally.llm.common.staging import stored
from airtally.operators.salting import look_up, with_group_aggregates

LINKS_PER_TASK = 500_000


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from `left` to `right`."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def union_find(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map each `node` in the two-column `edges` to its `root`, the smallest node in its component.

    Root nodes have no row of their own. `edges` is read twice.
    """
    num_tasks = max(1, math.ceil(edges.count() / links_per_task))

    def to_stars(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_union_partition_edges, 2 * links_per_task), "node long, root long"
        )

    stars = stored(to_stars(edges.coalesce(num_tasks)))
    while num_tasks > 1 and not _is_forest_of_stars(stars):
        parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("centre")
        )
        compressed = look_up(stars, parents, "root", "node", "left")
        compressed = compressed.select("node", coalesce("centre", "root").alias("root"))
        # Sort so that a retried task produces exactly the same shuffle output as the lost attempt.
        stars = stored(
            to_stars(
                to_stars(compressed.sortWithinPartitions("node", "root")).repartition(
                    num_tasks, "node"
                )
            )
        )
    return stars


def with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in the `union_find` component of each `node`."""
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    packed = stored(
        with_roots.select("root", "node", struct(*nodes.columns).alias("row"))
    )
    component_id = F.min("row.first_id").alias("component_id")
    return with_group_aggregates(packed, "root", "node", component_id).select(
        "row.*", "component_id"
    )


def _union_partition_edges(
    max_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_count = [], 0
    for batch in batches:
        buffer.append(np.stack([batch[0].to_numpy(), batch[1].to_numpy()]))
        buffered_count += len(batch)
        if buffered_count >= max_links:
            yield _build_star_edges(np.hstack(buffer))
            buffer, buffered_count = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[find_roots(len(nodes), *endpoints.reshape(edges.shape))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_forest_of_stars(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    edges_by_node = stars.selectExpr(
        "stack(2, node, 1, root, 0) AS (node, roots)"
    ).groupBy("node")
    degrees = edges_by_node.agg(
        F.sum("roots").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
