"""Tests for prefix sums, union-find, shared keys and bucket linking against reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from airtally.llm.common import arrays, linking
from airtally.llm.common.prefix_sums import with_exclusive_prefix_sums
from airtally.llm.common.shared_keys import process_shared_keys
from airtally.llm.common.staging import bounded_sample, stored
from airtally.llm.common.union_find import union_find
from airtally.llm.common.workers import WordCache
from airtally.operators.salting import with_group_aggregates
from airtally.sources.inputs import small_table
from tests.llm.corpus import sorted_rows, connected_components, split_words
from tests.support import fail_first_attempt


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to simulate large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x1cabé🙂 ", max_size=30), max_size=6))
def test_word_splitting_and_span_hashing(texts):
    words = arrays.split_words(pa.array(["skipped", *texts])[1:])
    actual = list(
        zip(words.owners.tolist(), words.vocabulary.take(words.ids).to_pylist())
    )
    assert actual == [
        (text_idx, word)
        for text_idx, text in enumerate(texts)
        for word in split_words(text)
    ]
    data, offsets = arrays.string_bytes(pa.array(["skipped", *texts, *texts])[1:])
    hashes = arrays.span_hashes(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(zip(hashes, texts * 2))) == len(set(texts))


def test_word_cache_resets_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: [
            cache_misses.append(word) or bytes(4 * len(word)) for word in words
        ],
        50,
    )
    for words in (["a", "bb"], ["bb", "ccc"], ["a"]):
        assert np.diff(cache.look_up(pa.array(words))[1]).tolist() == [
            len(word) for word in words
        ]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_prefix_sums_accumulate_across_range_partitions(wide):
    rows = [
        ([None, "hot", "hot", "hot", "rare"][key % 5], key, key % 7)
        for key in range(400)
    ]
    totals, expected = Counter(), []
    for group, key, value in rows:
        expected.append((group, key, value, totals[group]))
        totals[group] += value
    df = small_table(wide, rows[::-1], "name string, key long, value long")
    assert sorted_rows(
        with_exclusive_prefix_sums(df, col("name"), ["key"], before=col("value"))
    ) == sorted_rows(expected)


def test_skewed_join_key_is_spread_across_partitions(wide):
    df = wide.range(4000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    counts_df = with_group_aggregates(df, "key", "id", count("*").alias("n"))
    assert sorted_rows(counts_df.groupBy("n").count()) == [(1, 1000), (3000, 3000)]
    assert (
        counts_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1200
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_union_find_handles_chain_star_and_disjoint_pairs(wide, links_per_task):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [*zip(nodes[:199], nodes[1:200]), *((999, node) for node in nodes[200:300])]
    edges += [*zip(nodes[300:350], nodes[350:]), (1000, 1000), edges[0]]
    random.Random(2).shuffle(edges)
    sorted_nodes = sorted({node for edge in edges for node in edge})
    edge_set = set(edges)
    labels = connected_components(
        sorted_nodes, lambda a, b: (a, b) in edge_set or (b, a) in edge_set
    )
    expected = [
        (node, sorted_nodes[label])
        for node, label in zip(sorted_nodes, labels)
        if sorted_nodes[label] != node
    ]
    assert sorted_rows(
        union_find(small_table(wide, edges, "a long, b long"), links_per_task)
    ) == sorted_rows(expected)


@pytest.mark.parametrize("passes", [1, 3])
def test_finds_all_shared_keys_and_distributes_hot_key(wide, passes):
    keys = array(
        xxhash64(lit("everywhere")), xxhash64(expr("id DIV 2")), xxhash64("id", "id")
    )
    items_df = wide.range(6001).select("id", keys.alias("keys"), lit("").alias("text"))

    def extract_keys(batch):
        yield np.repeat(batch["id"].to_numpy(), 3), batch["keys"].flatten().to_numpy()

    def report_load(postings):
        load = np.full(len(postings.ids), len(postings.ids))
        return pa.record_batch({"id": postings.ids, "key": postings.keys, "load": load})

    result = process_shared_keys(
        items_df,
        extract_keys,
        18_003,
        report_load,
        "id long, key long, load long",
        passes,
    )
    ids_by_key = defaultdict(list)
    for row in items_df.select("id", explode("keys").alias("key")).collect():
        ids_by_key[row.key].append(row.id)
    assert sorted_rows(result, "key", "id") == sorted_rows(
        (key, i) for key, ids in ids_by_key.items() if ids[1:] for i in ids
    )
    assert result.agg(F.max("load")).first()[0] < 3000


class _DistanceLinker:
    """Test linker that matches IDs differing by at most `reach` and counts the pairs it compares."""

    def __init__(self, reach: int):
        self.reach, self.checked = reach, 0

    def links_in_tiles(self, members):
        tiled_df = linking.assign_tiles(members)
        left_df = tiled_df.filter("block = low").selectExpr(
            *linking.TILE_KEY, "id AS a"
        )
        right_df = tiled_df.filter("block = high").selectExpr(
            *linking.TILE_KEY, "id AS b"
        )
        return self.links(left_df.join(right_df, linking.TILE_KEY).select("a", "b"))

    def links(self, pairs):
        self.checked += pairs.count()
        return pairs.filter(F.abs(col("a") - col("b")) <= self.reach)


def test_finds_links_between_non_leaders_across_tiles(wide, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SIDE", 8)
    ids = sorted(random.Random(3).sample(range(200), 50))
    members = small_table(
        wide, [(0, i, 0) for i in ids], "bucket long, id long, centrality int"
    )
    labels = connected_components(ids, lambda a, b: b - a <= 3)
    expected = [(i, ids[label]) for i, label in zip(ids, labels) if ids[label] != i]
    assert sorted_rows(
        linking.link_buckets(members, _DistanceLinker(3))
    ) == sorted_rows(expected)


def test_large_bucket_with_outlier_leader_needs_few_comparisons(spark):
    rows = [(0, i, 0) for i in range(1000)] + [(0, 10**6, 1)]
    linker = _DistanceLinker(1000)
    roots = linking.link_buckets(
        small_table(spark, rows, "bucket long, id long, centrality int"), linker
    )
    assert sorted_rows(roots) == sorted_rows((i, 0) for i in range(1, 1000))
    assert linker.checked < 2500


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).select(
        when(col("id") > 9, greatest("id", lit(1000))).alias("value")
    )
    sample = sorted_rows(bounded_sample(df, "value", 50))
    assert len(set(sample)) == 50
    assert sample == sorted_rows(bounded_sample(df.repartition(3), "value", 50))


def test_union_find_tolerates_task_retries(spark, monkeypatch):
    monkeypatch.setattr(
        "airtally.llm.common.union_find.stored",
        lambda df: stored(fail_first_attempt(df)),
    )
    chain_df = spark.range(0, 8, 1, 2).selectExpr("id AS a", "id + 1 AS b")
    assert sorted_rows(union_find(chain_df, links_per_task=4)) == [
        (node, 0) for node in range(1, 9)
    ]
