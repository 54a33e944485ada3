"""Room usage and data coverage reports. `readings` is the output of `room_series`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from airtally.functions.times import (
    MICROSECOND,
    time_bucket_index,
    time_bucket_start,
    interval_literal,
    micros_between,
)
from airtally.functions.topics import CAMERA, CO2
from airtally.operators.series import Series
from airtally.rooms.sessions import sessions_by_role
from airtally.sources.schemas import TIME_ORDER

# A longer gap between two readings is an outage.
MAX_GAP = timedelta(minutes=5)
GRID_STEP = timedelta(seconds=10)

_GRID_STEPS_PER_BLOCK = 8192


def reading_of_type(device_type: str) -> Column:
    """Return the reading if its type is `device_type`, otherwise null."""
    return when(col("type") == device_type, col("reading"))


def session_coverage(
    readings: DataFrame, rooms: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute the reading count, longest gap and total outage time per room and device type."""

    def outage_micros(gap: Column) -> Column:
        return when(gap > max_gap // MICROSECOND, gap).otherwise(0)

    keys = ["room_id", "type"]
    event_time = col("datetime")
    gap_stats = (
        Series.of(readings, keys, TIME_ORDER)
        .shifted(readings, {"previous": (event_time, 1)})
        .withColumn("gap", micros_between(col("previous"), event_time))
        .groupBy(*keys)
        .agg(
            count("*").alias("readings"),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.max("gap").alias("longest"),
            F.sum(outage_micros(col("gap"))).alias("silent"),
        )
    )
    start, end = col("start"), col("end")
    leading_gap = micros_between(start, coalesce("first_at", end))
    trailing_gap = micros_between(col("last_at"), end)
    durations = {
        "session_seconds": micros_between(start, end),
        "longest_gap_seconds": greatest(leading_gap, "longest", trailing_gap),
        "silent_seconds": outage_micros(leading_gap)
        + col("silent")
        + outage_micros(trailing_gap),
    }
    return (
        sessions_by_role(rooms)
        .join(gap_stats, keys, "left")
        .fillna(0, ["readings", "silent"])
        .withColumns(
            {
                name: when(start <= end, micros / 1e6)
                for name, micros in durations.items()
            }
        )
        .select(*keys, "readings", *durations)
    )


def resample(
    readings: DataFrame,
    rooms: DataFrame,
    step: timedelta = GRID_STEP,
    max_age: timedelta = MAX_GAP,
) -> DataFrame:
    """Return each room's latest CO2 value and head count at every multiple of `step` in its session.

    Readings are pre-aggregated to one row per grid point, then forward-filled within fixed-size
    blocks, so window partitions do not grow with the sampling rate or the session length.
    A session's end is joined only to the blocks that extend past it, so no task processes a whole room.
    """
    fill_limit = max_age // step
    block_size = _GRID_STEPS_PER_BLOCK

    def explode_blocks(tick: str, lookahead: int) -> Column:
        return expr(
            f"explode(sequence({tick} - pmod({tick}, {block_size}), {tick} + {lookahead}, {block_size}))"
        )

    first_tick = time_bucket_index(
        col("datetime") + interval_literal(step - MICROSECOND), step
    )
    record = struct(*TIME_ORDER, "reading")
    latest_aggs = (
        F.max(when(col("type") == kind, record)).alias(kind) for kind in (CO2, CAMERA)
    )
    ticks = readings.groupBy("room_id", first_tick.alias("tick")).agg(*latest_aggs)

    block_window = Window.partitionBy("room_id", "block").orderBy("tick")
    forward_filled = {
        kind: last(kind, ignorenulls=True).over(block_window) for kind in (CO2, CAMERA)
    }
    last_ticks = rooms.select(
        "room_id", time_bucket_index(col("end_measurements"), step).alias("last_tick")
    )
    last_blocks = last_ticks.withColumn(
        "block", explode_blocks("last_tick", fill_limit + 1)
    )
    fill_end = least(
        col("next_tick") - 1,
        col("tick") + fill_limit,
        col("block") + (block_size - 1),
        "last_tick",
    )
    cutoff = col("grid_at") - interval_literal(max_age)
    value_columns = {
        f"{kind}_value": when(col(kind)["datetime"] >= cutoff, col(kind)["reading"])
        for kind in (CO2, CAMERA)
    }
    return (
        ticks.withColumn("block", explode_blocks("tick", fill_limit))
        .withColumns({**forward_filled, "next_tick": lead("tick").over(block_window)})
        .join(last_blocks, ["room_id", "block"], "left")
        .withColumns({"since": greatest("tick", "block"), "until": fill_end})
        .filter("since <= until")
        .withColumn("tick", explode(sequence("since", "until")))
        .withColumn("grid_at", time_bucket_start(col("tick"), step))
        .withColumns(value_columns)
        .dropna(how="all", subset=list(value_columns))
        .select("room_id", "grid_at", *value_columns)
    )


def usage_rollup(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Roll up pre-aggregated CO2 and occupancy statistics by room name, weekday and hour, with subtotals."""
    co2 = reading_of_type(CO2)
    people = reading_of_type(CAMERA)
    event_time = col("datetime")
    weekday = (F.weekday(event_time) + 1).alias("weekday")
    hour = F.hour(event_time).alias("hour")
    hourly = readings.groupBy("room_id", weekday, hour).agg(
        count(co2).alias("co2_readings"),
        count(people).alias("camera_readings"),
        F.sum(co2).alias("sum_co2"),
        F.max(co2).alias("max_co2"),
        F.sum(people).alias("sum_people"),
        F.max(people).alias("max_people"),
    )
    room_names = rooms.select(
        "room_id", coalesce("room_name", lit("")).alias("room_name")
    )
    level = get(lit(["hour", "weekday", "room", "all"]), bit_count(grouping_id()))
    totals = (
        hourly.join(room_names, "room_id")
        .rollup("room_name", "weekday", "hour")
        .agg(
            level.alias("level"),
            F.sum("co2_readings").alias("co2_readings"),
            F.sum("camera_readings").alias("camera_readings"),
            try_divide(F.sum("sum_co2"), F.sum("co2_readings")).alias("mean_co2"),
            F.max("max_co2").alias("max_co2"),
            try_divide(F.sum("sum_people"), F.sum("camera_readings")).alias(
                "mean_people"
            ),
            F.max("max_people").alias("max_people"),
        )
        .fillna({"room_name": "", "weekday": -1, "hour": -1})
    )
    return totals.select("level", *totals.drop("level").columns)


def occupied_periods(readings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Group each room's consecutive positive head counts into periods, split by an empty room or an outage."""
    counts = readings.filter(col("type") == CAMERA)
    series = Series.of(counts, ["room_id"], TIME_ORDER)
    event_time = col("datetime")
    is_occupied = col("reading") > 0
    occupied = series.shifted(
        counts, {"occupied_before": (when(is_occupied, event_time), 1)}
    ).filter(is_occupied)
    new_period_flag = when(
        event_time <= col("occupied_before") + interval_literal(max_gap), 0
    ).otherwise(1)
    return (
        series.running(occupied, sums={"period_no": new_period_flag})
        .groupBy("room_id", "period_no")
        .agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            count("*").alias("readings"),
            avg("reading").alias("mean_people"),
            F.max("reading").alias("max_people"),
        )
    )
