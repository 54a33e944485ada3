"""Per-room tables maintained incrementally from a measurement store.

Each `catch_up` call recomputes only the rows that measurements stored since the previous call could affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence, try_divide

from airtally.features.labels import (
    LABEL_TOLERANCE,
    label_within_tolerance,
    room_co2_readings,
)
from airtally.functions.times import (
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    interval_literal,
)
from airtally.functions.topics import CAMERA, CO2
from airtally.ingest.readings import head_counts
from airtally.ingest.store import MeasurementStore, content_fingerprint
from airtally.operators.intervals import join_intervals, valid_intervals
from airtally.reports.usage import reading_of_type
from airtally.rooms.derived import read_session_measurements
from airtally.rooms.sessions import clip_to_time_buckets, sessions_for_device_type
from airtally.rooms.slices import room_series
from airtally.sources.scratch import staged
from airtally.sources.tables import Table

WINDOW_MINUTES = 5

_LABEL_BUCKET_WIDTH = timedelta(minutes=15)
_WINDOW_KEY = ["room_id", "window_start"]


class LabelledReadings:
    """Maintains `labelled_readings`, equivalent to running `label_within_tolerance` on the whole store."""

    def __init__(
        self,
        store: MeasurementStore,
        rooms: DataFrame,
        folder: str,
        tolerance: timedelta = LABEL_TOLERANCE,
    ):
        self.store = store
        self.rooms = rooms
        self.tolerance = tolerance
        self.basis = f"{content_fingerprint(rooms)} {tolerance}"
        self.labels = Table(
            rooms.sparkSession,
            f"{folder}/labelled_readings",
            ["room_id", "measurement_id"],
        )

    def catch_up(self) -> None:
        """Label new readings and relabel existing ones for which a new head count may be closer in time."""
        self.store.keep_in_step(
            self.labels, self.basis, self._all_labels, self._changed_labels
        )

    def read(self) -> DataFrame:
        """Return the readings labelled so far."""
        return self.labels.read()

    def _all_labels(self, measurements: DataFrame) -> DataFrame:
        readings = room_co2_readings(measurements, self.rooms)
        return label_within_tolerance(
            readings, head_counts(measurements), self.tolerance
        )

    def _changed_labels(self, new_measurements: DataFrame) -> DataFrame:
        intervals = staged(
            clip_to_time_buckets(
                self.rooms, self._touched_cells(new_measurements), _LABEL_BUCKET_WIDTH
            )
        )
        measurements = read_session_measurements(self.store, intervals, self.tolerance)
        counts = head_counts(measurements).join(
            intervals, expr("device_id = camera_device_uuid"), "left_semi"
        )
        return label_within_tolerance(
            room_co2_readings(measurements, intervals), counts, self.tolerance
        )

    def _touched_cells(self, new_measurements: DataFrame) -> DataFrame:
        time = col("datetime")
        margin = interval_literal(self.tolerance)
        camera_sessions = valid_intervals(
            sessions_for_device_type(self.rooms, CAMERA), ["device_id"]
        ).withColumns({"start": col("start") - margin, "end": col("end") + margin})
        bucket_range = sequence(
            time_bucket_index(time - margin, _LABEL_BUCKET_WIDTH),
            time_bucket_index(time + margin, _LABEL_BUCKET_WIDTH),
        )
        camera_buckets = join_intervals(
            head_counts(new_measurements), camera_sessions, ["device_id"], "datetime"
        )
        camera_buckets = camera_buckets.select(
            "room_id", explode(bucket_range).alias("cell")
        )
        sensor_buckets = room_co2_readings(new_measurements, self.rooms).select(
            "room_id", time_bucket_index(time, _LABEL_BUCKET_WIDTH)
        )
        return camera_buckets.union(sensor_buckets).distinct()


class RoomWindows:
    """Maintains `room_windows`: per-room aggregates over five-minute windows that slide every minute.

    Each window also stores its sums, so new readings can be merged without rereading old ones.
    """

    def __init__(self, store: MeasurementStore, rooms: DataFrame, folder: str):
        self.store = store
        self.rooms = rooms
        self.basis = content_fingerprint(rooms)
        self.windows = Table(
            rooms.sparkSession, f"{folder}/room_windows", _WINDOW_KEY, "window_start"
        )

    def catch_up(self) -> None:
        """Update the window aggregates with the measurements stored since the last call."""
        self.store.keep_in_step(
            self.windows, self.basis, self._windows_of, self._changed_windows
        )

    def read(self) -> DataFrame:
        """Return the window aggregates without the internal sum columns."""
        return self.windows.read().drop("sum_co2", "sum_people")

    def _windows_of(self, measurements: DataFrame) -> DataFrame:
        co2 = reading_of_type(CO2)
        people = reading_of_type(CAMERA)
        minute_aggregates = (
            room_series(measurements, self.rooms)
            .groupBy(
                "room_id", time_bucket_index(col("datetime"), MINUTE).alias("minute")
            )
            .agg(
                count(co2).alias("co2_readings"),
                count(people).alias("camera_readings"),
                F.max(co2).alias("max_co2"),
                F.sum(co2).alias("sum_co2"),
                F.sum(people).alias("sum_people"),
            )
        )
        start_minutes = sequence(col("minute") - (WINDOW_MINUTES - 1), col("minute"))
        exploded = minute_aggregates.withColumn("first", explode(start_minutes))
        return self._combined(
            exploded.withColumn("window_start", time_bucket_start(col("first"), MINUTE))
        )

    def _changed_windows(self, new_measurements: DataFrame) -> DataFrame:
        increments = staged(self._windows_of(new_measurements))
        days = [
            day
            for (day,) in increments.select(col("window_start").cast("date"))
            .distinct()
            .collect()
        ]
        existing = self.windows.read(days).join(increments, _WINDOW_KEY, "left_semi")
        return self._combined(existing.unionByName(increments))

    @staticmethod
    def _combined(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*_WINDOW_KEY).agg(
            F.sum("co2_readings").alias("co2_readings"),
            F.sum("camera_readings").alias("camera_readings"),
            try_divide(F.sum("sum_co2"), F.sum("co2_readings")).alias("mean_co2"),
            F.max("max_co2").alias("max_co2"),
            try_divide(F.sum("sum_people"), F.sum("camera_readings")).alias(
                "mean_people"
            ),
            F.sum("sum_co2").alias("sum_co2"),
            F.sum("sum_people").alias("sum_people"),
        )
