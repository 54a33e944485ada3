"""Derived per-room tables, kept in sync with the measurement store and with room changes."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.functions.times import interval_literal, timestamp_literal
from airtally.ingest.store import MeasurementStore, content_hash
from airtally.operators.intervals import valid_intervals
from airtally.operators.pruning import (
    MAX_COLLECTED_ROWS,
    collect_if_small,
    filter_by_keys,
    split_by_possible_match,
)
from airtally.rooms.sessions import sessions_by_device
from airtally.sources.scratch import staged
from airtally.sources.tables import DELETED, Table, VersionedFolder

# Maps (measurements, rooms) to the derived table's rows for those rooms.
RoomDerivation = Callable[[DataFrame, DataFrame], DataFrame]


def read_session_measurements(
    store: MeasurementStore, rooms: DataFrame, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Read a superset of the measurements within `margin` of these sessions, from as few files as possible."""
    return prune_to_sessions(store.measurements, rooms, margin)


def prune_to_sessions(
    measurements: Table, rooms: DataFrame, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Apply the pruning of `read_session_measurements` to any measurement table, such as the archive."""
    spans = valid_intervals(sessions_by_device(rooms), ["device_id"])
    start = col("start") - interval_literal(margin)
    end = col("end") + interval_literal(margin)
    if (
        collected_spans := collect_if_small(spans.select("device_id", start, end))
    ) is not None:
        device_ids = sorted({device_id for device_id, _, _ in collected_spans})
        pruned = _prune_to_time_spans(
            measurements, [span for _, *span in collected_spans]
        )
        return pruned.filter(col("device_id").isin(device_ids))
    spans_by_start_date = spans.groupBy(start.cast("date")).agg(
        F.min(start), F.max(end)
    )
    pruned = _prune_to_time_spans(
        measurements, [span for _, *span in spans_by_start_date.collect()]
    )
    return split_by_possible_match(pruned, spans, "device_id")[0]


def sync_room_table(
    store: MeasurementStore,
    table: Table,
    rooms: DataFrame,
    rooms_version: str,
    build: RoomDerivation,
    update: RoomDerivation,
) -> None:
    """Sync a table with a `room_id` column via `keep_in_step`, rebuilding only rooms whose row has changed.

    Change detection covers every column of `rooms`, so it may also include a fingerprint of each room's model.
    Rows are compared only if `rooms_version` has changed.
    """
    snapshots = VersionedFolder(rooms.sparkSession, f"{table.root.path}/_rooms")
    hashes = rooms.select("room_id", content_hash(rooms).alias("mark"))
    if snapshots.manifest().get("rooms_version") != rooms_version:
        snapshots.publish(hashes.write.parquet, rooms_version=rooms_version)

    def rebase(new_rows: DataFrame, synced_version: int) -> DataFrame:
        old_hashes = rooms.sparkSession.read.schema(hashes.schema).parquet(
            snapshots.folder(synced_version)
        )
        changed_ids = staged(
            hashes.subtract(old_hashes)
            .union(old_hashes.subtract(hashes))
            .select("room_id")
            .distinct()
        )
        changed, unchanged = (
            staged(rooms.join(changed_ids, "room_id", how))
            for how in ("left_semi", "left_anti")
        )
        rebuilt = staged(build(read_session_measurements(store, changed), changed))
        deletes = filter_by_keys(table.read(), changed_ids, "room_id").join(
            rebuilt, table.key, "left_anti"
        )
        upserts = rebuilt.unionByName(
            deletes.withColumn(DELETED, lit(True)), allowMissingColumns=True
        )
        if not new_rows.isEmpty():
            upserts = upserts.unionByName(
                update(new_rows, unchanged), allowMissingColumns=True
            )
        return upserts.fillna({DELETED: False})

    store.keep_in_step(
        table,
        snapshots.version(),
        lambda rows: build(rows, rooms),
        lambda new_rows: update(new_rows, rooms),
        rebase,
    )


def _prune_to_time_spans(measurements: Table, spans: list[list[datetime]]) -> DataFrame:
    if not spans:
        return measurements.read([])
    min_start = min(start for start, _ in spans)
    max_end = max(end for _, end in spans)
    days = None
    day_ranges = [range(start.toordinal(), end.toordinal() + 1) for start, end in spans]
    if max(map(len, day_ranges)) <= MAX_COLLECTED_ROWS:
        days = sorted(map(date.fromordinal, set().union(*day_ranges)))
    pruned = measurements.read(days, min_start.date(), max_end.date())
    return pruned.filter(
        col("datetime").between(
            timestamp_literal(min_start), timestamp_literal(max_end)
        )
    )
