"""CO2 changes over time-based lags, which are robust to gaps and resent readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from airtally.features.changes import partition_by_room
from airtally.functions.times import (
    MICROSECOND,
    SECOND,
    time_bucket_index,
    interval_literal,
)
from airtally.operators.asof import Timeline
from airtally.sources.schemas import TIME_ORDER

SPAN_SECONDS = (30, 60, 300, 900)
LAG_TOLERANCE = timedelta(seconds=30)


def clock_time_changes(
    readings: DataFrame,
    spans: Sequence[int] = SPAN_SECONDS,
    tolerance: timedelta = LAG_TOLERANCE,
) -> DataFrame:
    """Compute the change in each room's `co2_value` over each of `spans`, given in seconds.

    The lagged value is the latest reading from at least one span earlier, provided it is at most
    `tolerance` older than that. Window functions find it with a single sort. Only rooms too large
    for one task fall back to a more expensive as-of join.
    """
    readings = readings.select("room_id", "measurement_id", "datetime", "co2_value")
    splits = partition_by_room(readings).cuts
    if not splits:
        return _compute_changes_with_windows(readings, spans, tolerance)
    unsplit_changes = _compute_changes_with_windows(
        readings.filter(~splits.applies), spans, tolerance
    )
    return unsplit_changes.unionByName(
        _compute_changes_with_joins(readings.filter(splits.applies), spans, tolerance)
    )


def _compute_changes_with_windows(
    readings: DataFrame, spans: Sequence[int], tolerance: timedelta
) -> DataFrame:
    room_window = Window.partitionBy("room_id").orderBy("micros")
    latest_reading = F.max(struct(*TIME_ORDER, "co2_value"))
    lags, changes = {}, {}
    for span in spans:
        name = f"change_{span}s"
        lag_window = room_window.rangeBetween(
            Window.unboundedPreceding, -span * (SECOND // MICROSECOND)
        )
        lags[name] = latest_reading.over(lag_window)
        changes[name] = _change_since(col(name), span * SECOND + tolerance)
    with_micros = readings.withColumn(
        "micros", time_bucket_index(col("datetime"), MICROSECOND)
    )
    return with_micros.withColumns(lags).withColumns(changes).drop("micros")


def _compute_changes_with_joins(
    readings: DataFrame, spans: Sequence[int], tolerance: timedelta
) -> DataFrame:
    timestamp = col("datetime")
    offset = interval_literal(SECOND) * col("span")
    exploded = readings.withColumn("span", explode(lit(list(spans))))
    timeline = Timeline.of(
        exploded.withColumn("datetime", timestamp - offset),
        readings,
        ["room_id"],
        TIME_ORDER,
    )
    joined = timeline.latest("earlier").withColumns(
        {
            "change": _change_since(col("earlier"), tolerance),
            "datetime": timestamp + offset,
        }
    )
    pivot_aggs = (
        expr(f"max(change) FILTER (WHERE span = {span}) AS change_{span}s")
        for span in spans
    )
    return joined.groupBy(*readings.columns).agg(*pivot_aggs)


def _change_since(lagged_reading: Column, max_age: timedelta) -> Column:
    is_fresh = lagged_reading["datetime"] >= col("datetime") - interval_literal(max_age)
    return when(is_fresh, col("co2_value") - lagged_reading["co2_value"])
