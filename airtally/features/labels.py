"""Label CO2 readings with the head count that is nearest in time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.functions.topics import CO2
from airtally.ingest.readings import co2_readings, head_counts
from airtally.operators.asof import Timeline
from airtally.operators.intervals import join_stored_intervals
from airtally.rooms.sessions import sessions_for_device_type
from airtally.sources.schemas import TIME_ORDER

LABEL_TOLERANCE = timedelta(seconds=30)


def room_co2_readings(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Join valid CO2 readings to every matching room session, adding the room's camera id and size."""
    sessions = sessions_for_device_type(rooms, CO2, "camera_device_uuid", "m3", "m2")
    joined = join_stored_intervals(measurements, sessions, ["device_id"], "datetime")
    return co2_readings(joined.drop("device_id", "start", "end"))


def build_camera_timeline(
    readings: DataFrame, counts: DataFrame, order_cols: Sequence[str] = TIME_ORDER
) -> Timeline:
    """Prepare an as-of join of readings to their room camera's head counts, including those outside the session."""
    counts = counts.withColumnRenamed("device_id", "camera_device_uuid")
    return Timeline.of(readings, counts, ["camera_device_uuid"], order_cols)


def nearest_head_count(measurements: DataFrame) -> DataFrame:
    """Label each CO2 reading with the nearest head count from any camera, with no limit on the time gap."""
    timeline = Timeline.of(
        co2_readings(measurements),
        head_counts(measurements).drop("device_id"),
        [],
        TIME_ORDER,
    )
    return _flatten_labels(timeline.nearest("label"))


def label_within_tolerance(
    readings: DataFrame, counts: DataFrame, tolerance: timedelta = LABEL_TOLERANCE
) -> DataFrame:
    """Label each `room_co2_readings` row with its camera's nearest head count, if within `tolerance`."""
    return _flatten_labels(
        build_camera_timeline(readings, counts).nearest("label", tolerance), "room_id"
    )


def _flatten_labels(labelled: DataFrame, *leading_cols: str) -> DataFrame:
    return labelled.select(
        *leading_cols,
        "measurement_id",
        "datetime",
        "co2_value",
        col("label.measurement_id").alias("camera_measurement_id"),
        col("label.datetime").alias("camera_at"),
        "label.camera_value",
    )
