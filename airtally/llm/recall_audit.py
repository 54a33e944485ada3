"""Measure the recall of a vector similarity search against exact ground truth."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    expr,
    least,
    lit,
    size,
    xxhash64,
)

from airtally.llm.common.arrays import list_array, run_starts
from airtally.llm.common.staging import bounded_sample, stored
from airtally.llm.vector_clusters import unit_vectors
from airtally.session import task_count

# An audit with fewer than MIN_LINKED linked vectors gets up to PLANTED synthetic neighbours.
MIN_LINKED, PLANTED = 20, 100

_QUERIES_PER_BLOCK = 32_768
_COSINES_PER_BATCH = 1 << 21
_GROUP_KEYS = ["block", "lane", "length"]


def true_links(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Count `true_links` for each `audited` node that has any, using a single brute-force block join.

    Each query block is compared with all vectors, which are partitioned by `lane` to keep every task
    busy. A task holds only its queries in memory and streams the vectors.
    """
    nodes = nodes.select(
        "node", "embedding", "copies", "audited", size("embedding").alias("length")
    )
    n_blocks = max(1, math.ceil(nodes.filter("audited").count() / _QUERIES_PER_BLOCK))
    n_lanes = math.ceil(task_count(nodes.sparkSession) / n_blocks)

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket_counts = {"block": n_blocks, "lane": n_lanes}
        replicated = df.withColumn(
            replica_col, expr(f"explode(sequence(0, {bucket_counts[replica_col] - 1}))")
        )
        return replicated.withColumn(
            bucket_col, expr(f"int(pmod(node, {bucket_counts[bucket_col]}))")
        )

    candidates = bucket_and_replicate(
        nodes.withColumn("audited", lit(False)), "lane", "block"
    )
    combined = bucket_and_replicate(
        nodes.filter("audited"), "block", "lane"
    ).unionByName(candidates)
    combined = combined.repartitionById(
        n_blocks * n_lanes, expr(f"block * {n_lanes} + lane")
    )
    sorted_rows = combined.sortWithinPartitions(*_GROUP_KEYS, desc("audited"))
    counts = sorted_rows.mapInArrow(
        partial(_count_exact_neighbours, min_cosine), "node long, links long"
    )
    return stored(counts.groupBy("node").agg(F.sum("links").alias("true_links")))


def synthetic_neighbours(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Generate neighbours of sampled vectors, with `copies` = 0 and cosines uniform from `min_cosine` to 1."""

    def perturb_embeddings(embeddings: pa.Array, seeds: pa.Array) -> pa.Array:
        neighbours = []
        for i, seed in enumerate(seeds.to_pylist()):
            rng, (vector,) = np.random.default_rng(abs(seed)), unit_vectors(
                embeddings.slice(i, 1)
            )
            cosine = rng.uniform(min_cosine, 1)
            noise = rng.normal(size=len(vector))
            orthogonal = noise - (noise @ vector) * vector
            orthogonal /= np.linalg.norm(orthogonal) or 1
            neighbours.append(cosine * vector + math.sqrt(1 - cosine**2) * orthogonal)
        return list_array(
            np.concatenate(neighbours), embeddings.value_lengths().to_numpy()
        )

    perturbed = arrow_udf(perturb_embeddings, "array<double>")(
        "embedding", xxhash64("embedding")
    )
    return bounded_sample(nodes, "embedding", PLANTED).select(
        xxhash64("embedding", lit("planted")).alias("node"),
        perturbed.cast(nodes.schema["embedding"].dataType).alias("embedding"),
        expr("0L AS copies"),
        expr("true AS audited"),
    )


def recall(audit: DataFrame) -> float | None:
    """Return the minimum of the per-link, per-node and per-group mean recall, or None if there are no true links.

    A group of n near duplicates has weight n * n in the per-link mean and n in the per-node mean. In the
    per-group mean its total weight is 1, so a large group cannot mask low recall on ordinary pairs.
    """
    found = col("links")
    expected = col("true_links")
    weight = 1 / (expected + 1)
    recalls = (
        F.sum(found) / F.sum(expected),
        avg(found / expected),
        F.sum(weight * found / expected) / F.sum(weight),
    )
    return audit.agg(least(*recalls)).first()[0]


def _count_exact_neighbours(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(
        _split_batches_by_group(batches),
        lambda batch: batch.select(_GROUP_KEYS)[:1].to_pylist(),
    ):
        query_batches, query_vectors = [], None
        for batch in group:
            if batch["audited"][0].as_py():
                query_batches.append(batch)
            elif query_batches:
                if query_vectors is None:
                    queries = pa.concat_batches(query_batches)
                    query_vectors = unit_vectors(queries["embedding"])
                    counts = np.zeros(len(queries), np.int64)
                counts += _count_links(
                    batch, queries["node"].to_numpy(), query_vectors, min_cosine
                )
        if query_vectors is not None:
            yield pa.record_batch({"node": queries["node"], "links": counts}).filter(
                counts > 0
            )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = run_starts(
            *(np.asarray(batch[name]) for name in [*_GROUP_KEYS, "audited"])
        ).tolist()
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )


def _count_links(
    part: pa.RecordBatch,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    counts = np.zeros(len(query_ids), np.int64)
    step = 1 + _COSINES_PER_BATCH // max(len(query_ids), query_vectors.shape[1])
    for candidates in (part.slice(start, step) for start in range(0, len(part), step)):
        is_match = unit_vectors(candidates["embedding"]) @ query_vectors.T >= min_cosine
        has_match = is_match.any(axis=1)
        is_not_self = candidates["node"].to_numpy()[has_match, None] != query_ids
        counts += candidates["copies"].to_numpy()[has_match] @ (
            is_match[has_match] & is_not_self
        )
    return counts
