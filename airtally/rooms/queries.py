"""Room queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airtally.ingest.readings import co2_readings
from airtally.rooms import changes, sessions, slices
from airtally.rooms.recordings import load_recordings
from airtally.rooms.store import RoomStore
from airtally.sources.inputs import DataDir, read_tables
from airtally.sources.scratch import new_scratch_path
from airtally.sources.tables import Table


def room_directory(
    spark: SparkSession, data_dir: DataDir, room_id: int | None = None
) -> DataFrame:
    """List all rooms, or a single room, formatted for pickers and the edit form."""
    (rooms,) = read_tables(spark, data_dir, "rooms")
    return sessions.room_directory(sessions.select_room(rooms, room_id))


def overlapping_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find devices assigned to two rooms at once, whose readings could belong to either room."""
    return sessions.overlapping_sessions(*read_tables(spark, data_dir, "rooms"))


def linked_rooms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group sessions connected by shared devices, for tracing a calibration fault."""
    return sessions.linked_rooms(*read_tables(spark, data_dir, "rooms"))


def room_measurements(
    spark: SparkSession,
    data_dir: DataDir,
    room_id: int | None = None,
    first_rows: int | None = None,
) -> DataFrame:
    """Return the measurements from each room's devices during its session, numbered in time order."""
    return slices.room_measurements(
        *load_recordings(spark, data_dir, room_id), first_rows
    )


def room_previews(
    spark: SparkSession, data_dir: DataDir, first_rows: int = 5
) -> DataFrame:
    """Return the first measurements of every room, to check that its session started as planned."""
    return room_measurements(spark, data_dir, first_rows=first_rows)


def room_devices(
    spark: SparkSession, data_dir: DataDir, room_id: int | None = None
) -> DataFrame:
    """List the (device, type) pairs that can be charted for each room."""
    return slices.room_devices(*load_recordings(spark, data_dir, room_id))


def device_series(
    spark: SparkSession,
    data_dir: DataDir,
    room_id: int | None = None,
    device_id: str | None = None,
) -> DataFrame:
    """Return a session's numeric readings of any type for charting, optionally filtered to one device."""
    measurements, rooms = load_recordings(spark, data_dir, room_id)
    if device_id is not None:
        measurements = measurements.filter(measurements.device_id == device_id)
    return slices.device_series(measurements, rooms)


def room_series(
    spark: SparkSession, data_dir: DataDir, room_id: int | None = None
) -> DataFrame:
    """Return each room's numeric CO2 and head-count time series."""
    return slices.room_series(*load_recordings(spark, data_dir, room_id))


def assign_room_by_time(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each CO2 reading to the lowest `room_id` in session at its timestamp, regardless of device."""
    measurements, rooms = load_recordings(spark, data_dir)
    return slices.assign_by_time(
        co2_readings(measurements).select("measurement_id", "datetime"), rooms
    )


def validate_room_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check each submitted room form for valid sizes and active devices."""
    return changes.validate(
        *read_tables(spark, data_dir, "room_changes", "measurements")
    )


def rejected_room_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the distinct rejected changes with their reasons, so that they can be resubmitted."""
    return changes.rejected_changes(
        *read_tables(spark, data_dir, "room_changes")
    ).distinct()


def apply_room_changes(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Merge submitted additions, updates and deletions into the stored room table."""
    rooms, room_changes = read_tables(spark, data_dir, "rooms", "room_changes")
    store = RoomStore(spark, output or new_scratch_path(spark, "apply_room_changes"))
    store.seed(rooms)
    store.merge(room_changes)
    return store.rooms.read()


def room_history(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write every version of each room, so that old results can be traced to their settings."""
    rooms, room_changes = read_tables(spark, data_dir, "rooms", "room_changes")
    events = changes.initial_events(rooms).unionByName(
        changes.change_events(room_changes.distinct())
    )
    table = Table(
        spark, f"{output or new_scratch_path(spark, 'room_history')}/room_history"
    )
    return table.replace(changes.history(events)).read()
