"""Archive old measurements that no recent session needs, to keep the measurement store small.

Archiving has two steps: append the rows to the archive, then rewrite the store without them. The store
checkpoints the last archive version for which both steps completed. A run interrupted between the steps
leaves the rows in both tables, and the next run starts by applying the pending deletes.
"""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airtally.functions.times import timestamp_literal
from airtally.ingest.store import Transform, MeasurementStore, get_table_position
from airtally.operators.salting import join_broadcast_or_salted
from airtally.rooms.sessions import sessions_by_device
from airtally.sources.scratch import staged, tidy_staging

log = logging.getLogger(__name__)

RETENTION = timedelta(days=7)


class ArchiveRun(NamedTuple):
    """Counts of the rows that one run archived and retained in the store."""

    as_of: datetime
    moved: int
    kept: int


@tidy_staging()
def archive_old(
    store: MeasurementStore,
    rooms: DataFrame,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> ArchiveRun:
    """Archive rows older than `retention`, unless their session is open or ended at or after the cutoff.

    Rows with a null timestamp are retained. Archived rows have `archived_at` set to `as_of`.
    """
    _remove_archived(store)
    table = store.measurements
    cutoff = as_of - retention
    version = table.version()
    with_due_flag = _build_due_flag_transform(rooms, cutoff)
    due_df = (
        with_due_flag(table.read(until=cutoff.date())).filter("is_due").drop("is_due")
    )
    archived_count = (
        store.archive.append(due_df.withColumn("archived_at", timestamp_literal(as_of)))
        .written()
        .last
    )
    # If there were no concurrent writes, negating the predicate gives the retained rows without an anti-join.
    retained_df = with_due_flag(table.read()).filter("NOT is_due").drop("is_due")
    if archived_count and table.version() == version:
        table.replace(retained_df, _position_after_move(store))
    _remove_archived(store)
    run = ArchiveRun(as_of, archived_count, store.measurements.read().count())
    log.info("Archived as of %s: %d rows moved, %d kept", *run)
    return run


def with_archived(store: MeasurementStore) -> DataFrame:
    """Union the store and archive without duplicates, even mid-run. `archived_at` is null for unarchived rows."""
    stored_df = store.measurements.read()
    if not store.archive.version():
        return stored_df.withColumn("archived_at", lit(None).cast("timestamp_ntz"))
    if (pending_deletes := _find_pending_deletes(store)) is not None:
        stored_df = stored_df.join(pending_deletes, "measurement_id", "left_anti")
    return stored_df.unionByName(store.archive.read(), allowMissingColumns=True)


def _build_due_flag_transform(rooms: DataFrame, cutoff: datetime) -> Transform:
    """Build a transform that adds `is_due`, flagging the measurements to archive.

    Only a session spanning the cutoff can retain an older row, so one threshold per device is enough.
    """
    cutoff_ts = timestamp_literal(cutoff)
    event_time = col("datetime")
    spanning_sessions = sessions_by_device(rooms).filter(
        (col("start") < cutoff_ts) & (col("end") >= cutoff_ts)
    )
    device_cutoffs = staged(
        spanning_sessions.groupBy("device_id").agg(F.min("start").alias("held_since"))
    )
    is_due = event_time.isNotNull() & (event_time < coalesce("held_since", cutoff_ts))

    def with_due_flag(df: DataFrame) -> DataFrame:
        joined_df = join_broadcast_or_salted(
            df, device_cutoffs, "device_id", "measurement_id", "left"
        )
        return joined_df.select(*df.columns, is_due.alias("is_due"))

    return with_due_flag


def _find_pending_deletes(store: MeasurementStore) -> DataFrame | None:
    """Return the archived rows not yet deleted from the store, or None if there are none."""
    version, row_count = (store.measurements.position() or {}).get("archived", (0, 0))
    if row_count == store.archive.written().total:
        return None
    return store.archive.appended(version, store.archive.version())


def _remove_archived(store: MeasurementStore) -> None:
    if (pending_deletes := _find_pending_deletes(store)) is not None:
        store.measurements.compact(pending_deletes, _position_after_move(store))


def _position_after_move(store: MeasurementStore) -> dict:
    archive_checkpoint = store.archive.version(), store.archive.written().total
    return get_table_position(store.measurements) | {"archived": archive_checkpoint}
