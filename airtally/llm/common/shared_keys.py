"""Find hash keys, such as n-grams or MinHash bands, that occur in more than one item.

A corpus has about as many keys as words, and nearly all of them occur once. One Spark row per key
would cost far more than its 16-byte payload, so each task packs its keys into one binary row per shard
of the key range, and each shard sorts its input. Hot keys, which would overload their shard, are salted
across all shards and assumed to be shared without an exact count.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from airtally.llm.common.arrays import (
    binary_array,
    run_start_mask,
    mix64,
    run_starts,
    string_bytes,
)
from airtally.llm.common.staging import stored
from airtally.session import task_count

KEYS_PER_SHARD = 1_500_000
# A key is hot if it occurs at least `_PROBE_HITS` times in a sample of the rows. This only affects routing.
_SAMPLE_FRACTION = 0.01
_PROBE_HITS = 16
_MAX_FREQUENT_KEYS = 500_000
# Duplicates of the same item's hot key are salted across this many shards.
_COPY_SPREAD = 16

# Takes a batch of items and yields chunks of item ids and keys as parallel 64-bit integer arrays.
KeyExtractor = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]


class Postings(NamedTuple):
    """Parallel arrays with one entry per (item, shared key) pair.

    `holders` is the number of items containing the key; for a hot key it is an estimate, identical in
    all shards. `buckets` is equal for keys that occur in exactly the same items. A posting for a hot key
    may be emitted by several shards.
    """

    ids: np.ndarray
    keys: np.ndarray
    holders: np.ndarray
    buckets: np.ndarray


def process_shared_keys(
    items: DataFrame,
    extract_keys: KeyExtractor,
    key_count: int,
    process_postings: Callable[[Postings], pa.RecordBatch],
    schema: str,
    num_passes: int = 1,
) -> DataFrame:
    """Apply `process_postings` to each shard's postings and return the materialized result.

    `key_count`, the total number of keys, determines the shard count. With `num_passes` > 1, each pass
    rereads the items and shuffles only its share of the keys, reducing peak disk usage proportionally.
    """
    spark = items.sparkSession
    num_shards = shard_count(spark, math.ceil(key_count / num_passes))
    hot_key_stats = spark.sparkContext.broadcast(
        _estimate_frequent_keys(items, extract_keys)
    )

    def shard_keys(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % _COPY_SPREAD
        for ids, keys in _buffer_pass_keys(
            batches, extract_keys, pass_index, num_passes
        ):
            routing_keys = keys.view(np.uint64).copy()
            is_hot = pc.is_in(keys, pa.array(hot_key_stats.value[0])).to_numpy(
                zero_copy_only=False
            )
            routing_keys[is_hot] = mix64(
                (keys[is_hot] ^ (ids[is_hot] + salt)).view(np.uint64)
            )
            yield pack_by_shard(
                (routing_keys >> 32) * num_shards >> 32, ids=ids, keys=keys
            )

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if packed_batches := list(batches):
            yield process_postings(
                _build_postings(
                    *unpack_columns(packed_batches, "ids", "keys"), *hot_key_stats.value
                )
            )

    def run_pass(pass_index: int) -> DataFrame:
        packed = items.mapInArrow(
            partial(shard_keys, pass_index), "shard int, ids binary, keys binary"
        )
        return stored(
            packed.repartitionById(num_shards, "shard").mapInArrow(
                process_shard, schema
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def shard_count(spark: SparkSession, key_count: int) -> int:
    """Return a shard count large enough for each shard's keys to fit in memory."""
    return max(task_count(spark), math.ceil(key_count / KEYS_PER_SHARD))


def pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack 64-bit columns into one row per `shard`, with each column's values stored as binary."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = run_starts(shard_ids[order])
    offsets = np.append(starts, len(order))
    packed_columns = {
        name: binary_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int32), **packed_columns}
    )


def unpack_columns(
    packed_batches: list[pa.RecordBatch], *names: str
) -> list[np.ndarray]:
    """Unpack the named columns of `pack_by_shard` output into int64 arrays."""
    column_chunks = (
        [string_bytes(batch[name])[0] for batch in packed_batches if len(batch)]
        for name in names
    )
    return [
        np.concatenate([np.empty(0, np.uint8), *chunks]).view(np.int64)
        for chunks in column_chunks
    ]


def _estimate_frequent_keys(
    items: DataFrame, extract_keys: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot keys found by sampling and the estimated number of items containing each."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys in _buffer_pass_keys(batches, extract_keys):
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "hits"]
            )

    partial_counts = items.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_keys, "key long, hits long"
    )
    hot_keys = (
        partial_counts.groupBy("key")
        .agg(F.sum("hits").alias("hits"))
        .filter(col("hits") >= _PROBE_HITS)
    )
    top_keys = hot_keys.orderBy(desc("hits")).limit(_MAX_FREQUENT_KEYS).toArrow()
    return top_keys["key"].to_numpy(), (
        top_keys["hits"].to_numpy() / _SAMPLE_FRACTION
    ).astype(np.int64)


def _buffer_pass_keys(
    batches: Iterator[pa.RecordBatch],
    extract_keys: KeyExtractor,
    pass_index: int = 0,
    num_passes: int = 1,
) -> Iterator[np.ndarray]:
    """Yield the ids and keys assigned to one pass in chunks of bounded size."""
    buffer, buffered_count = [], 0
    for ids, keys in chain.from_iterable(map(extract_keys, batches)):
        in_pass = (keys & 0xFFFF) * num_passes >> 16 == pass_index
        buffer.append(np.stack([ids[in_pass], keys[in_pass]]))
        buffered_count += buffer[-1].shape[1]
        if buffered_count >= KEYS_PER_SHARD // 2:
            yield np.hstack(buffer)
            buffer, buffered_count = [], 0
    if buffered_count:
        yield np.hstack(buffer)


def _build_postings(
    ids: np.ndarray,
    keys: np.ndarray,
    hot_keys: np.ndarray,
    estimated_counts: np.ndarray,
) -> Postings:
    sorted_keys = np.sort(keys)
    candidate_keys = np.concatenate(
        [sorted_keys[~run_start_mask(sorted_keys)], hot_keys]
    )
    indices = np.flatnonzero(
        pc.is_in(keys, pa.array(candidate_keys)).to_numpy(zero_copy_only=False)
    )
    indices = indices[np.lexsort((ids[indices], keys[indices]))]
    indices = indices[run_start_mask(keys[indices], ids[indices])]
    ids, keys = ids[indices], keys[indices]

    starts = run_starts(keys)
    sizes = np.diff(starts, append=len(keys))
    hot_index = pc.index_in(keys[starts], pa.array(hot_keys)).fill_null(-1).to_numpy()
    item_counts = np.repeat(
        np.where(hot_index < 0, sizes, np.append(estimated_counts, 0)[hot_index]), sizes
    )
    item_set_hashes = np.add.reduceat(mix64(ids.view(np.uint64)), starts).view(np.int64)
    buckets = np.repeat(np.where(hot_index < 0, item_set_hashes, keys[starts]), sizes)
    return Postings(
        *(column[item_counts > 1] for column in (ids, keys, item_counts, buckets))
    )
