"""Ingest queries over a folder of tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.ingest import archive, dump, messages, readings, restoring
from airtally.ingest.store import MeasurementStore, measurement_table
from airtally.rooms.sessions import select_room
from airtally.sources.inputs import DataDir, InputCatalog, read_tables, small_table
from airtally.sources.scratch import new_scratch_path, tidy_staging
from airtally.sources.tables import Table


def message_rejects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the distinct rejected messages with their reasons, to help debug faulty senders."""
    validated_df = messages.with_reject_reason(
        *read_tables(spark, data_dir, "messages")
    )
    return messages.select_rejected(validated_df).distinct()


def merge_new_messages(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Backfill the measurement store from a message log without inserting duplicates."""
    inputs = InputCatalog(spark, data_dir)
    store = MeasurementStore(
        spark, output or new_scratch_path(spark, "merge_new_messages")
    )
    store.seed(inputs["measurements"])
    store.merge(inputs["messages"])
    return store.measurements.read()


@tidy_staging()
def archive_measurements(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime,
    output: str | None = None,
    retention: timedelta = archive.RETENTION,
    seeded_as_of: datetime | None = None,
) -> DataFrame:
    """Ingest new messages, then archive old rows that no recent session needs.

    A new store is seeded from `measurements`. If `seeded_as_of` is set, it is archived as of that time before
    ingestion. Returns the union of store and archive. Each run's row counts are appended to `archive_runs`.
    """
    inputs = InputCatalog(spark, data_dir)
    output = output or new_scratch_path(spark, "archive_measurements")
    store = MeasurementStore(spark, output)
    runs_table = Table(spark, f"{output}/archive_runs")

    def archive_as_of(run_time: datetime) -> None:
        run = archive.archive_old(store, inputs["rooms"], run_time, retention)
        runs_table.append(
            small_table(spark, [run], "as_of timestamp_ntz, moved bigint, kept bigint")
        )

    if not store.measurements.version():
        store.seed(inputs["measurements"])
    if seeded_as_of and not runs_table.version():
        archive_as_of(seeded_as_of)
    with inputs.unread(
        "messages", Table(spark, f"{output}/messages_read")
    ) as new_messages:
        store.merge(new_messages)
    archive_as_of(as_of)
    return archive.with_archived(store)


@tidy_staging()
def restore_archived_rooms(
    spark: SparkSession,
    data_dir: DataDir,
    store_dir: str,
    output: str | None = None,
    room_id: int | None = None,
) -> DataFrame:
    """Restore complete sessions for one or all rooms from a store and its archive, for retraining or auditing.

    Writes the `rooms` and `measurements` tables to `output`, which other jobs can use as their first data folder.
    Returns the measurements. The store and archive are not modified.
    """
    rooms = select_room(InputCatalog(spark, data_dir)["rooms"], room_id)
    output = output or new_scratch_path(spark, "restore_archived_rooms")
    return restoring.restore(MeasurementStore(spark, store_dir), rooms, output).read()


def import_measurement_dump(
    spark: SparkSession, dump_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the `measurements` table with a document store's JSON dump, whose values have no fixed type."""
    table = measurement_table(
        spark, output or new_scratch_path(spark, "import_measurement_dump")
    )
    return table.replace(dump.read_dump(spark, dump_dir)).read()


def clean_readings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the CO2 readings and head counts that have a timestamp and a valid numeric value."""
    return readings.clean_readings(*read_tables(spark, data_dir, "measurements"))


def recent_devices(
    spark: SparkSession, data_dir: DataDir, as_of: datetime
) -> DataFrame:
    """Return the sensors and cameras that reported in the last five minutes and can be assigned to a room."""
    measurements = InputCatalog(spark, data_dir).read(
        "measurements", since=(as_of - readings.ACTIVE_DEVICE_LOOKBACK).date()
    )
    return readings.recent_devices(measurements, as_of)
