"""Exact, deterministic train/test splits. Each split adds an `is_test` flag.

A random split leaks a test row's temporal neighbours into the train set, so its metrics are optimistic.
Use `split_by_time` or `room_folds` for realistic estimates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    struct,
    substring,
    when,
)

from airtally.operators.salting import fits_broadcast
from airtally.operators.series import Series
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged

SEED = 42

# The test set size is the row count divided by this value, rounded up.
TEST_ONE_IN = 5

_SORTABLE_ROWS = 1000
_DIGITS_PER_PASS = 3


def split_at_random(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold out the 20% of rows with the lowest seeded hash of `measurement_id`.

    The rows are not sorted or shuffled. Counting digests by increasingly long prefixes narrows the search
    for the cutoff (the last test row), and each row is flagged by comparing it with that cutoff.
    """
    sort_keys_df = rows.select(_digest(seed).alias("digest"), "measurement_id")
    candidate_count = rows.count()
    if not candidate_count:
        return rows.withColumn("is_test", lit(False))
    rank = math.ceil(candidate_count / TEST_ONE_IN)
    prefix = ""
    while candidate_count > _SORTABLE_ROWS and len(prefix) < 32:
        next_prefix = substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
        for prefix, candidate_count in sorted(
            sort_keys_df.groupBy(next_prefix).count().collect()
        ):
            if rank <= candidate_count:
                break
            rank -= candidate_count
        sort_keys_df = sort_keys_df.filter(col("digest").startswith(prefix))
    cutoff_digest, cutoff_id = (
        sort_keys_df.orderBy("digest", "measurement_id").offset(rank - 1).first()
    )
    cutoff = struct(
        lit(cutoff_digest).alias("digest"), lit(cutoff_id).cast("long").alias("id")
    )
    sort_key = struct(_digest(seed).alias("digest"), col("measurement_id").alias("id"))
    return rows.withColumn("is_test", sort_key <= cutoff)


def split_each_room_at_random(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Split like `split_at_random`, stratified by room, and add each room's row count as `room_rows`.

    Only the ids are sorted to find each room's cutoff, and each row is flagged by comparing it with that
    cutoff. Falls back to sorting and staging full rows if there are too many rooms to broadcast, or if a
    duplicate id falls on both sides of a cutoff.
    """
    keys = ["room_id", "measurement_id"]
    sort_key = struct(_digest(seed).alias("digest"), "measurement_id")
    cutoff_offset = col("position") - ceil(col("room_rows") / TEST_ONE_IN)
    is_test = (cutoff_offset <= 0).alias("is_test")
    boundary_df = _number_by_digest(rows.select(*keys), seed).filter(
        cutoff_offset.between(0, 1)
    )
    boundary_df = staged(boundary_df.select(*keys, "room_rows", is_test))
    room_count, is_unique = boundary_df.agg(
        count_if("is_test"), count("*") == count_distinct(*keys)
    ).first()
    if not (is_unique and fits_broadcast(room_count)):
        return staged(
            _number_by_digest(rows, seed).select(*rows.columns, "room_rows", is_test)
        )
    cutoffs = boundary_df.filter("is_test").select(
        "room_id", "room_rows", sort_key.alias("last_test")
    )
    flagged_df = rows.join(broadcast(cutoffs), "room_id").withColumn(
        "is_test", sort_key <= col("last_test")
    )
    return flagged_df.select(*rows.columns, "room_rows", "is_test")


def split_by_time(rows: DataFrame) -> DataFrame:
    """Hold out the most recent 20% of each room's rows."""
    is_test = (col("room_rows") - col("position")) * TEST_ONE_IN < col("room_rows")
    return _number_within_room(rows, *TIME_ORDER).select(
        *rows.columns, is_test.alias("is_test")
    )


def room_folds(rows: DataFrame, num_folds: int) -> DataFrame:
    """Assign each room a `fold`, round-robin in `room_id` order."""
    rooms = rows.select("room_id").distinct()
    numbered_df = Series.of(rooms, [], ["room_id"]).numbered(rooms, "position")
    return numbered_df.select(
        "room_id", ((col("position") - 1) % num_folds).cast("int").alias("fold")
    )


def subset_name() -> Column:
    """Return a `subset` column that maps `is_test` to "test" or "train"."""
    return when(col("is_test"), "test").otherwise("train").alias("subset")


def train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames of a split, without the `is_test` flag."""
    return split_df.filter("NOT is_test").drop("is_test"), split_df.filter(
        "is_test"
    ).drop("is_test")


def _digest(seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col("measurement_id").cast("string")))


def _number_by_digest(rows: DataFrame, seed: int) -> DataFrame:
    """Like `_number_within_room`, in digest order. Digests do not compress, so they are not shuffled."""
    hashed_df = rows.withColumn("digest", _digest(seed))
    series = Series.of(hashed_df, ["room_id"], ["digest", "measurement_id"])
    sliced_df = series.locate(hashed_df).drop("digest")
    return series.numbered(
        sliced_df, "position", "room_rows", [_digest(seed), "measurement_id"]
    )


def _number_within_room(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Add the row number within each room as `position` and the room's row count as `room_rows`.

    Training rows are already materialized, so they are re-read rather than staged with their slices.
    """
    series = Series.of(rows, ["room_id"], order_cols)
    return series.numbered(series.locate(rows), "position", "room_rows")
