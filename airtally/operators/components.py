"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from airtally.operators.salting import look_up, with_group_aggregates
from airtally.sources.scratch import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with its `component`, the smallest reachable node id.

    The number of iterations is logarithmic in the graph size, and a node's neighbours are only processed
    through aggregations and salted joins, so this scales to long chains and high-degree nodes.
    """
    endpoint_cols = edges.columns
    nodes = edges.select(explode(array(*endpoint_cols)).alias("node")).distinct()
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    directed_edges = staged(directed_edges.filter("high != low").distinct())
    while not _all_stars(directed_edges):
        directed_edges = staged(_small_star(_large_star(directed_edges)))
    nodes_with_root = nodes.join(directed_edges, col("node") == col("high"), "left")
    return nodes_with_root.select("node", coalesce("low", "node").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = look_up(edges, min_neighbours, "low", "high", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = with_group_aggregates(
        edges, "high", "low", F.min("low").alias("lowest")
    )
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    not_converged = bool_or("has_lower") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
