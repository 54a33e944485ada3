"""The persisted room table, updated from changes that may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.rooms.changes import (
    change_events,
    initial_events,
    rejected_changes,
    replay_events,
)
from airtally.sources.scratch import cached
from airtally.sources.tables import DELETED, Table


class RoomStore:
    """The tables `rooms`, `room_events` and `rejected_room_changes` in a folder.

    Every applicable change is logged once. The rooms that new events touch are replayed from the
    log, so a change takes effect at its own place in the order whenever it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rooms = Table(spark, f"{folder}/rooms", ["room_id"])
        self.events = Table(spark, f"{folder}/room_events", ["change_id"])
        self.rejects = Table(spark, f"{folder}/rejected_room_changes", ["change_id"])

    def seed(self, rooms: DataFrame) -> None:
        """Initialise the store from existing rooms, unless it is already initialised."""
        if not self.events.version():
            self.events.replace(initial_events(rooms))
        if not self.rooms.version():
            self.rooms.replace(rooms, self.events.version())

    def merge(self, changes: DataFrame) -> None:
        """Apply the changes that are not yet in the event log, and quarantine the invalid ones."""
        with cached(changes.distinct()) as deduped:
            for log, rows in (
                (self.rejects, rejected_changes(deduped)),
                (self.events, change_events(deduped)),
            ):
                new_rows = (
                    rows.join(log.read(), "change_id", "left_anti")
                    if log.version()
                    else rows
                )
                log.append(new_rows.select(rows.columns))
        events_version = self.events.version()
        affected_ids = (
            self.events.appended(self.rooms.position(), events_version)
            .select("room_id")
            .distinct()
        )
        current_rooms = replay_events(
            self.events.read().join(affected_ids, "room_id", "left_semi")
        )
        upserts = affected_ids.join(
            current_rooms.withColumn(DELETED, lit(False)), "room_id", "left"
        )
        self.rooms.upsert(upserts.fillna({DELETED: True}), events_version)
