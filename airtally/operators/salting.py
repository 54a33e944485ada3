"""Salted joins for skewed keys.

Each row is assigned one of 64 salts. A key's aggregate records the salts of its rows in a bitmask
and is replicated only to those salts. A hot key is therefore spread across many tasks, while a rare
key costs no more than in a plain join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number, xxhash64

# This many keys, each with a value or two, take some tens of megabytes.
_MAX_BROADCAST_ROWS = 500_000


def with_salt(rows: DataFrame, *salt_by: str) -> DataFrame:
    """Add a `salt` column by hashing the `salt_by` columns, which should vary within a key."""
    return rows.withColumn("salt", xxhash64(*salt_by).bitwiseAND(63).cast("int"))


def collect_salts() -> Column:
    """Aggregate a group's salts into the `salts` bitmask required by `join_salted`."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def join_salted(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join salted rows to a table that has a `salts` bitmask for each key."""
    replicated = per_key.withColumn("salt", expr("explode(sequence(0, 63))")).filter(
        "bit_get(salts, salt) = 1"
    )
    return rows.join(replicated.drop("salts"), [key, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add aggregates per non-null key, like a window function but without sending a key to a single task."""
    rows = with_salt(rows, salt_by)
    return join_salted(rows, rows.groupBy(key).agg(collect_salts(), *aggregates), key)


def look_up(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join with a lookup table that has few rows per key."""
    rows = with_salt(rows, salt_by)
    return join_salted(
        rows, rows.groupBy(key).agg(collect_salts()).join(table, key), key, how
    )


def join_replicated(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Like `look_up`, but scan `rows` only once, at the cost of replicating a narrow table to every salt."""
    return join_salted(
        with_salt(rows, salt_by), lookup.withColumn("salts", expr("-1L")), key, how
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table (a key and a value or two) with this many rows can be broadcast."""
    return row_count <= _MAX_BROADCAST_ROWS


def join_broadcast_or_salted(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast `lookup` to avoid shuffling `rows`, or fall back to `join_replicated` if it is too large.

    `lookup` should be narrow, and materialized because the size check runs a count.
    """
    if fits_broadcast(lookup.count()):
        return rows.join(broadcast(lookup), key, how)
    return join_replicated(rows, lookup, key, salt_by, how)


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key with their `position`. `order` must end with an id column."""

    def keep_top_n(rows: DataFrame, *partition_by: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
        return rows.withColumn("position", position).filter(col("position") <= count)

    # Up to this threshold, Spark already applies the limit in each task before the shuffle.
    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = keep_top_n(with_salt(rows, order[-1]), key, "salt").drop("salt")
    return keep_top_n(rows, key)
