"""Range joins between timestamps and closed time intervals.

Intervals have inclusive `start` and `end` columns. An interval with null or reversed bounds
matches nothing.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from airtally.functions.times import (
    HOUR,
    MICROSECOND,
    time_bucket_index,
    interval_literal,
)
from airtally.operators.series import Series
from airtally.sources.metrics import measured

# Hourly buckets wrap around after about half a year, so even an interval that ends in the year 9999
# explodes into at most this many buckets, and outlier timestamps add none.
_HOURS_PER_CYCLE = 4096
_FAN_OUT = 64

# This many intervals, each with a few values, take up to about 150 MB.
_MAX_BROADCAST_DAYS = 1_000_000
_DAY = timedelta(days=1)


def valid_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop intervals with null keys, null bounds or reversed bounds."""
    return intervals.dropna(subset=[*keys, "start"]).filter(col("start") <= col("end"))


def join_intervals(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every interval that matches its `keys` and contains its `time`.

    The hourly bucket is part of the join key. Each row is therefore compared with few intervals, and
    a hot key is spread across many tasks regardless of interval length.
    """
    columns = [*rows.columns, *(name for name in intervals.columns if name not in keys)]
    return (
        _with_time_bucket(rows, time)
        .join(*_explode_time_buckets(intervals, keys, time), how)
        .select(*columns)
    )


def join_stored_intervals(
    rows: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Like `join_intervals`, but broadcast `intervals` when small enough to avoid shuffling `rows`.

    The size check runs a count, so `intervals` should be materialized. Broadcast joins are not
    affected by key skew, so they use daily rather than hourly buckets.
    """
    daily_intervals, join_condition = _explode_time_buckets(intervals, keys, time, _DAY)
    if (
        measured(daily_intervals.select("_hour"), days=count("*"))["days"] or 0
    ) > _MAX_BROADCAST_DAYS:
        return join_intervals(rows, intervals, keys, time)
    columns = [*rows.columns, *(name for name in intervals.columns if name not in keys)]
    return (
        _with_time_bucket(rows, time, _DAY)
        .join(broadcast(daily_intervals), join_condition)
        .select(*columns)
    )


def anti_join_intervals(
    rows: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Return the rows that have no matching interval in `join_intervals`."""
    return (
        _with_time_bucket(rows, time)
        .join(*_explode_time_buckets(intervals, keys, time), "left_anti")
        .drop("_own_hour")
    )


def _with_time_bucket(rows: DataFrame, time: str, unit: timedelta = HOUR) -> DataFrame:
    """Add the cyclic time bucket as a column, so a sort does not recompute it for every comparison."""
    return rows.withColumn(
        "_own_hour",
        coalesce(time_bucket_index(col(time), unit) % _HOURS_PER_CYCLE, lit(-1)),
    )


def _explode_time_buckets(
    intervals: DataFrame, keys: Sequence[str], time: str, unit: timedelta = HOUR
) -> tuple[DataFrame, Column]:
    """Return the intervals exploded to one row per overlapping `unit` bucket, and the join condition."""
    intervals = valid_intervals(intervals, keys).withColumnsRenamed(
        {key: f"_{key}" for key in keys}
    )
    first_bucket = time_bucket_index(col("start"), unit)
    last_bucket = time_bucket_index(col("end"), unit)
    buckets = explode(
        sequence(
            first_bucket, least(last_bucket, first_bucket + (_HOURS_PER_CYCLE - 1))
        )
    )
    same_bucket = col("_own_hour") == col("_hour") % _HOURS_PER_CYCLE
    same_key = (col(key) == col(f"_{key}") for key in keys)
    in_interval = col(time).between(col("start"), col("end"))
    return intervals.withColumn("_hour", buckets), reduce(
        and_, [same_bucket, *same_key, in_interval]
    )


def resolve_overlaps(intervals: DataFrame, keys: Sequence[str], rank: str) -> DataFrame:
    """Split intervals into disjoint segments, assigning each to the covering interval of lowest `rank`.

    `rank` must be unique. Each segment has that interval's columns, its own `start` and `end`, and
    `covering`, the number of intervals that overlap it. Gaps between intervals produce no segment.
    Runs in O(n log n) for n intervals, even if all of them overlap.
    """
    intervals = valid_intervals(intervals, keys)
    value_columns = [
        name for name in intervals.columns if name not in (*keys, rank, "start", "end")
    ]
    start_event = struct(col("start").alias("at"), lit(1).alias("step"))
    end_event = struct(
        (col("end") + interval_literal(MICROSECOND)).alias("at"), lit(-1).alias("step")
    )
    events = intervals.select(*keys, rank, inline(array(start_event, end_event)))

    # Segment n runs from the n-th boundary event to the next.
    series = Series.of(events, keys, ["at", "step", rank])
    events = series.shifted(events, {"until": ("at", -1)})
    events = series.running(events, sums={"stretch": lit(1), "covering": col("step")})
    segment_ranges = events.groupBy(*keys, rank).agg(
        F.min("stretch").alias("first"), (F.max("stretch") - 1).alias("last")
    )
    min_ranks = _min_rank_per_segment(segment_ranges, keys, rank, series.longest)
    segments = events.filter("at < until").select(
        *keys,
        "stretch",
        "covering",
        col("at").alias("start"),
        (col("until") - interval_literal(MICROSECOND)).alias("end"),
    )
    ranked_segments = segments.join(min_ranks, [*keys, "stretch"]).drop("stretch")
    return ranked_segments.join(intervals.select(rank, *value_columns), rank)


def _min_rank_per_segment(
    ranges: DataFrame, keys: Sequence[str], rank: str, max_segments: int
) -> DataFrame:
    """Find each segment's minimum rank by splitting index ranges into successively smaller aligned blocks.

    Ranges that fill the same block are aggregated to their minimum rank before the next split, so
    a long range is never exploded directly into individual segments.
    """
    widths = [_FAN_OUT, 1]
    while widths[0] * _FAN_OUT < max_segments:
        widths.insert(0, widths[0] * _FAN_OUT)
    for width in widths:
        blocks = expr(f"sequence(first - first % {width}, last, {width})")
        ranges = (
            ranges.withColumn("block", explode(blocks))
            .groupBy(
                *keys,
                greatest("first", "block").alias("first"),
                least("last", col("block") + (width - 1)).alias("last"),
            )
            .agg(F.min(rank).alias(rank))
        )
    return ranges.select(*keys, col("first").alias("stretch"), rank)
