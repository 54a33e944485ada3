"""Connected components of similar items, given that every similar pair shares a bucket.

Comparing all pairs in a bucket is quadratic for a group of near-duplicates, and unnecessary: components
need only enough edges to connect them. Each member is therefore first compared with its bucket's leader,
which connects such a group with one comparison per member. After that, only pairs from different
components can change the result. These are compared in tiles of bounded size, so no connection is missed.
"""

import math
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from airtally.llm.common.staging import stored
from airtally.llm.common.union_find import union_find
from airtally.operators.salting import (
    join_salted,
    with_salt,
    collect_salts,
    with_group_aggregates,
)

TILE_KEY = ["bucket", "low", "high"]
TILE_SIDE = 512
# Run another leader round while the members outside their bucket's largest component could form more
# than this many pairs per member, provided the previous round at least halved the pair count.
_PAIRS_PER_MEMBER = 32


class Similarity(Protocol):
    """Determines which items are similar enough to link."""

    def links(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct candidate pairs of ids `a` and `b` to those that are similar."""

    def links_in_tiles(self, members: DataFrame) -> DataFrame:
        """Return id pairs connecting all components with similar members in a tile from `assign_tiles`."""


def link_buckets(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Link similar items that share a bucket and return their connected components in `union_find` format.

    `members` has one row per `bucket` and `id`. The member with the highest `centrality` is the leader.
    """
    members = members.withColumns({"component": col("id"), "outsider": lit(True)})
    roots = members.select(col("id").alias("node"), col("id").alias("root")).filter(
        "false"
    )

    def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
        return union_find(roots.union(stored(edges)))

    prev_pair_count = math.inf
    while True:
        non_leaders = stored(_drop_bucket_leaders(members))
        candidate_pairs = non_leaders.filter(
            "component != leader.component"
        ).selectExpr("leader.id AS a", "id AS b")
        roots = merge_components(roots, similarity.links(candidate_pairs.distinct()))
        members = stored(
            _filter_multi_component_buckets(non_leaders.drop("leader"), roots)
        )
        member_count, pair_count = members.selectExpr(
            "count(*)", "sum(IF(outsider, double(n_outsiders), 0))"
        ).first()
        if not member_count:
            return roots
        if (
            pair_count <= _PAIRS_PER_MEMBER * member_count
            or pair_count > prev_pair_count / 2
        ):
            return merge_components(roots, similarity.links_in_tiles(members))
        prev_pair_count = pair_count


def with_singleton_components(members: DataFrame) -> DataFrame:
    """Put each member in its own component so that `assign_tiles` covers every pair in a bucket."""
    with_counts = with_group_aggregates(
        members, "bucket", "id", count("*").alias("n_members")
    )
    singleton_columns = {
        "component": col("id"),
        "outsider": lit(True),
        "n_outsiders": col("n_members"),
    }
    return stored(with_counts.filter("n_members > 1").withColumns(singleton_columns))


def assign_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket into blocks and replicate each member to the tiles (`low`, `high`) of its `block`.

    Each `outsider` is paired with every other member in exactly one tile: across their two blocks, or
    within the block they share. Blocks of the largest component are never paired with each other.
    """
    outer_blocks = ceil(col("n_outsiders") / TILE_SIDE)
    main_component_size = col("n_members") - col("n_outsiders")
    main_blocks = when(
        col("n_members") > TILE_SIDE, ceil(main_component_size / TILE_SIDE)
    ).otherwise(0)
    is_outer = col("outsider") | (main_blocks == 0)
    id_hash = xxhash64("id")
    block = when(is_outer, pmod(id_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(id_hash, main_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_outer, outer_blocks + main_blocks).otherwise(outer_blocks) - 1
    )
    replicated = members.withColumn("block", block).withColumn(
        "other", explode(paired_blocks)
    )
    return replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )


def _drop_bucket_leaders(members: DataFrame) -> DataFrame:
    """Add each bucket's `leader` as a column and drop its row, since all other members get compared with it."""
    leader = F.max(
        when(col("outsider"), struct("centrality", "id", "component"))
    ).alias("leader")
    return with_group_aggregates(members, "bucket", "id", leader).filter(
        "id != leader.id"
    )


def _filter_multi_component_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep buckets with multiple components, flagging members outside the largest one as `outsider`."""
    labelled = members.join(roots, col("id") == col("node"), "left")
    labelled = labelled.withColumn("component", coalesce("root", "id"))
    labelled = with_salt(
        labelled.drop("node", "root", "n_members", "n_outsiders"), "id"
    )
    component_sizes = labelled.groupBy("bucket", "component").agg(
        count("*").alias("size"), collect_salts()
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        bit_or("salts").alias("salts"),
        F.sum("size").alias("n_members"),
        (F.sum("size") - F.max("size")).alias("n_outsiders"),
        F.max(struct("size", "component"))["component"].alias("main"),
    )
    filtered = join_salted(labelled, bucket_stats.filter("n_outsiders > 0"), "bucket")
    return filtered.withColumn("outsider", col("component") != col("main")).drop("main")
