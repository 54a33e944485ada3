"""Joins that assign measurements and readings to rooms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr

from airtally.functions.topics import CO2
from airtally.ingest.readings import (
    clean_readings,
    drop_null_readings,
    sensor_numbers,
    with_reading,
)
from airtally.operators.asof import Timeline
from airtally.operators.intervals import (
    join_intervals,
    join_stored_intervals,
    resolve_overlaps,
)
from airtally.operators.salting import top_n_per_key
from airtally.operators.series import Series
from airtally.rooms.sessions import (
    sessions,
    sessions_by_device,
    sessions_by_role,
    sessions_for_device_type,
)
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged


def session_measurements(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return all measurements from each room's devices during its session."""
    joined = join_intervals(
        measurements, sessions_by_device(rooms), ["device_id"], "datetime"
    )
    return joined.select("room_id", *measurements.columns)


def room_measurements(
    measurements: DataFrame, rooms: DataFrame, first_rows: int | None = None
) -> DataFrame:
    """Return `session_measurements` with a time-ordered `position`, optionally limited to `first_rows` per room."""
    matched = session_measurements(measurements, rooms)
    if first_rows is None:
        numbered = Series.of(matched, ["room_id"], TIME_ORDER).numbered(
            matched, "position"
        )
    else:
        numbered = top_n_per_key(matched, "room_id", TIME_ORDER, first_rows)
    return numbered.select(*matched.columns, col("position").cast("long"))


def room_devices(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the (device, type) pairs with measurements in each room, numbered by first appearance."""
    pairs = staged(
        session_measurements(measurements, rooms)
        .groupBy("room_id", "device_id", "type")
        .agg(
            concat_ws(" - ", "device_id", "type").alias("label"),
            count("*").alias("measurements"),
            F.min("measurement_id").alias("first_measurement_id"),
        )
    )
    numbered = Series.of(pairs, ["room_id"], ["first_measurement_id"]).numbered(
        pairs, "position"
    )
    return numbered.select(*pairs.columns, col("position").cast("int"))


def device_series(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the numeric readings for each `room_devices` pair, including temperature and humidity."""
    return drop_null_readings(
        with_reading(session_measurements(measurements, rooms), "reading"), "reading"
    )


def room_series(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the clean readings of each room's sensor and camera, matched on device id and type."""
    joined = join_intervals(
        measurements, sessions_by_role(rooms), ["device_id", "type"], "datetime"
    )
    return clean_readings(joined.select("room_id", *measurements.columns))


def sensor_series(
    measurements: DataFrame, rooms: DataFrame, *room_columns: str, few: bool = False
) -> DataFrame:
    """Return numeric values of any type from each room's sensor as `co2_value`, with the room's size.

    Set `few` for small inputs, where shuffling the measurements is faster than counting the rooms for a broadcast.
    """
    sensor_sessions = sessions_for_device_type(rooms, CO2, "m3", "m2", *room_columns)
    join_fn = join_intervals if few else join_stored_intervals
    joined = join_fn(measurements, sensor_sessions, ["device_id"], "datetime")
    return sensor_numbers(joined).select(
        "room_id", "measurement_id", "datetime", "co2_value", "m3", "m2", *room_columns
    )


def assign_by_device(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assign each CO2 reading to the lowest `room_id` that was using its sensor at the time.

    Session overlaps are resolved before the join, so the readings neither fan out nor need
    deduplicating.
    """
    sensor_sessions = sessions_for_device_type(
        rooms, CO2, "camera_device_uuid", "m3", "m2"
    )
    intervals = staged(
        resolve_overlaps(sensor_sessions, ["device_id"], "room_id").drop("covering")
    )
    assigned = join_stored_intervals(readings, intervals, ["device_id"], "datetime")
    return assigned.drop("device_id", "start", "end")


def assign_by_time(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assign each reading to the lowest `room_id` in session at its timestamp, regardless of device.

    Uses an as-of join because a large site has very many session boundaries per hour.
    """
    intervals = staged(
        resolve_overlaps(sessions(rooms, "room_name", "m3", "m2"), [], "room_id")
    )
    intervals = intervals.withColumnRenamed("start", "datetime").withColumn(
        "measurement_id", expr("0L")
    )
    matched = Timeline.of(readings, intervals, [], TIME_ORDER).latest("claim")
    return matched.filter(col("datetime") <= col("claim.end")).select(
        *readings.columns,
        *(f"claim.{name}" for name in ("room_id", "room_name", "m3", "m2")),
        col("claim.covering").alias("covering_rooms"),
    )
