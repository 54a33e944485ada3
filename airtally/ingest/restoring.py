"""Restore complete sessions from a store and its archive, for retraining or auditing.

Sessions are copied to a separate folder instead of back into the store. This keeps the store small, avoids
archiving the same rows again, and lets the collector keep writing concurrently.
"""

from functools import reduce

from pyspark.sql import DataFrame

from airtally.ingest.store import MeasurementStore, measurement_table
from airtally.rooms.derived import prune_to_sessions
from airtally.rooms.slices import session_measurements
from airtally.sources.tables import Table

# Stored as the position of the `rooms` table to mark its folder as a restored copy that is safe to overwrite.
_RESTORED_KEY = "restored"


def read_session_measurements(store: MeasurementStore, rooms: DataFrame) -> DataFrame:
    """Read the sessions' measurements, deduplicated across the store, the archive and overlapping sessions.

    Only files for the sessions' dates are scanned. `rooms` is evaluated several times.
    """
    # Read the store first: rows are archived before they are deleted, so none are missed during a concurrent run.
    source_dfs = [prune_to_sessions(store.measurements, rooms)]
    if store.archive.version():
        source_dfs.append(prune_to_sessions(store.archive, rooms).drop("archived_at"))
    return (
        session_measurements(reduce(DataFrame.unionByName, source_dfs), rooms)
        .drop("room_id")
        .distinct()
    )


def restore(store: MeasurementStore, rooms: DataFrame, output_dir: str) -> Table:
    """Write `rooms` and their measurements to `output_dir`, and return the `measurements` table.

    Overwrites a previous or partial restore. Raises `FileExistsError` if another job wrote either table.
    """
    spark = rooms.sparkSession
    rooms_table = Table(spark, f"{output_dir}/rooms")
    measurements = measurement_table(spark, output_dir)
    if (
        rooms_table.version() or measurements.version()
    ) and rooms_table.position() != _RESTORED_KEY:
        raise FileExistsError(
            f"{output_dir} holds rooms or measurements that are no restored copy."
        )
    return measurements.replace(
        read_session_measurements(
            store, rooms_table.replace(rooms, _RESTORED_KEY).read()
        )
    )
