"""Audit camera-published head counts, which are used as training labels, against the photos."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.features.labels import LABEL_TOLERANCE
from airtally.functions.topics import CAMERA, device_or_unknown
from airtally.ingest.readings import head_counts
from airtally.operators.asof import Timeline
from airtally.operators.intervals import join_intervals, resolve_overlaps
from airtally.rooms.sessions import sessions_for_device_type
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged


def compare_head_counts(
    photo_counts: DataFrame,
    measurements: DataFrame,
    rooms: DataFrame,
    tolerance: timedelta = LABEL_TOLERANCE,
) -> DataFrame:
    """Compare each photo's `people` count with the nearest-in-time count published by its camera.

    `photo_counts` has `image_id`, `device_id`, `captured_at` and `people`. Each photo gets the lowest `room_id`
    assigned to its camera at capture time, if any. The last three columns are null if no count is within `tolerance`.
    """
    photos = photo_counts.withColumns(
        {
            "device_id": device_or_unknown(col("device_id")),
            "datetime": col("captured_at"),
            "measurement_id": col("image_id"),
        }
    )
    timeline = Timeline.of(photos, head_counts(measurements), ["device_id"], TIME_ORDER)
    camera_sessions = staged(
        resolve_overlaps(
            sessions_for_device_type(rooms, CAMERA), ["device_id"], "room_id"
        )
    )
    matched = timeline.nearest("published", tolerance)
    return join_intervals(
        matched, camera_sessions, ["device_id"], "captured_at", "left"
    ).select(
        "image_id",
        "device_id",
        "captured_at",
        "room_id",
        col("people").cast("long"),
        col("published.measurement_id").alias("camera_measurement_id"),
        "published.camera_value",
        (col("people") - col("published.camera_value")).alias("difference"),
    )
