"""Loader for `measurements` and `rooms`, the input tables of most jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.functions.times import timestamp_literal
from airtally.rooms.sessions import select_room
from airtally.sources.inputs import DataDir, InputCatalog


def load_recordings(
    spark: SparkSession,
    data_dir: DataDir,
    room_id: int | None = None,
    for_labels: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load `measurements` and `rooms`. Given a `room_id`, prune the scan to that room's devices and session.

    The nearest head count may lie outside the session, so `for_labels` keeps the camera's whole series.
    """
    inputs = InputCatalog(spark, data_dir)
    rooms = select_room(inputs["rooms"], room_id)
    if room_id is None:
        return inputs["measurements"], rooms
    room = rooms.filter("start_measurements <= end_measurements").first()
    if room is None:
        return inputs["measurements"].filter(lit(False)), rooms
    start = room.start_measurements
    end = room.end_measurements
    device = col("device_id")
    is_room_device = device.isin(room.co2_device_uuid, room.camera_device_uuid)
    in_session = col("datetime").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    if for_labels:
        return (
            inputs["measurements"].filter(
                is_room_device & (in_session | (device == room.camera_device_uuid))
            ),
            rooms,
        )
    return (
        inputs.read("measurements", start.date(), end.date()).filter(
            is_room_device & in_session
        ),
        rooms,
    )
