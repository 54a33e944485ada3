"""Occupancy estimates that are updated incrementally as measurements, rooms and models change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from airtally.features.changes import partition_by_room, with_co2_changes
from airtally.features.incremental import (
    HOUR_KEY,
    HourlyUpdate,
    RecomputedHours,
    changed_features,
    aggregate_hourly,
)
from airtally.features.newest import latest_reading_agg, latest_features_agg
from airtally.ingest.store import MeasurementStore
from airtally.models.occupancy import ROW_KEYS, Estimator
from airtally.models.saved import keep_newest, room_model_table
from airtally.models.scoring import score_by_room
from airtally.operators.pruning import KeyFilter, build_key_filter
from airtally.rooms.changes import replay_events
from airtally.rooms.slices import sensor_series
from airtally.rooms.store import RoomStore
from airtally.sources.inputs import small_table
from airtally.sources.schemas import SCHEMAS
from airtally.sources.scratch import tidy_staging
from airtally.sources.tables import DELETED, Table


class OccupancyBoard:
    """Runs one update of the `current_occupancy` and `predictions` tables. Use within a `tidy_staging` block.

    A late-arriving reading can make the latest feature row incomplete, and the previous complete row may be
    much older. `room_hours` therefore stores the latest rows per hour, which also avoids a warm-up after a
    restart. The `display_columns` of `rooms` are joined onto the estimates. `rooms_version` and
    `models_version` are strings that change whenever the rooms or the models do.
    """

    def __init__(
        self,
        store: MeasurementStore,
        rooms: DataFrame,
        rooms_version: str,
        estimator: Estimator,
        models_version: str,
        folder: str,
        display_columns: tuple[str, ...] = (),
    ):
        spark = rooms.sparkSession
        self.estimator = estimator
        self.shown = display_columns
        self.hours = Table(spark, f"{folder}/room_hours", HOUR_KEY)
        self.current = Table(spark, f"{folder}/current_occupancy", ["room_id"])
        self.predictions = Table(
            spark, f"{folder}/predictions", ["room_id", "measurement_id"]
        )
        self._update = HourlyUpdate(store, self.hours)
        self._rooms = rooms, rooms_version
        self._rooms_and_models = (
            estimator.with_model_marks(rooms),
            f"{rooms_version} {models_version}",
        )

    def catch_up_hours(self) -> None:
        """Bring `room_hours` up to date. The other two tables depend on it."""
        self._update.keep_in_step(
            self.hours, *self._rooms, _aggregate_all_hours, _aggregate_changed_hours
        )

    def catch_up_current(self) -> None:
        """Score the latest row of each room that has new readings, new settings or a new model."""
        build = self._all_estimates
        update = self._changed_estimates
        self._update.keep_in_step(self.current, *self._rooms_and_models, build, update)

    def catch_up_predictions(self) -> None:
        """Update `predictions` by rescoring changed rooms and the hours affected by new readings."""
        build = self.estimator.predict
        update = self._rescored
        self._update.keep_in_step(
            self.predictions, *self._rooms_and_models, build, update
        )

    def read(self) -> DataFrame:
        """Return the current occupancy estimates."""
        return self.current.read()

    def _rescored(self, changed: RecomputedHours) -> DataFrame:
        models = changed.own(self.estimator.room_models)
        keep_columns = [*ROW_KEYS, DELETED]
        return score_by_room(
            changed_features(changed),
            changed.series,
            models,
            self.estimator.general,
            keep_columns,
        )

    def _all_estimates(self, _: DataFrame, rooms: DataFrame) -> DataFrame:
        def filter_to_rooms(df: DataFrame) -> DataFrame:
            return df.join(rooms.select("room_id").distinct(), "room_id", "left_semi")

        return self._estimates(filter_to_rooms(self.hours.read()), filter_to_rooms)

    def _changed_estimates(self, changed: RecomputedHours) -> DataFrame:
        hours = changed.unaffected.unionByName(
            _aggregate_changed_hours(changed).select(changed.unaffected.columns)
        )
        return self._estimates(changed.gathered(hours), changed.own)

    def _estimates(self, hours: DataFrame, room_filter: KeyFilter) -> DataFrame:
        latest_df = hours.groupBy("room_id").agg(
            *(F.max(name).alias(name) for name in ("latest", "features"))
        )
        estimates = self.estimator.current(latest_df, room_filter)
        display_df = self._rooms[0].select("room_id", *self.shown)
        return estimates.join(display_df, "room_id") if self.shown else estimates


class RoomBoard:
    """Maintains the `room_board` table for the live page, along with its source stores."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.store = MeasurementStore(spark, folder)
        self.room_store = RoomStore(spark, folder)
        self.room_models = room_model_table(spark, folder)
        self.general_model = Table(spark, f"{folder}/general_model", ["model_key"])
        self.listed = Table(spark, f"{folder}/listed_rooms")
        self.board = Table(spark, f"{folder}/room_board", ["room_id"])

    def seed(
        self, measurements: DataFrame, rooms: DataFrame, general_model: DataFrame
    ) -> None:
        """Seed any uninitialized stores. The room model table starts empty."""
        self.store.seed(measurements)
        self.room_store.seed(rooms)
        if not self.general_model.version():
            keep_newest(self.general_model, general_model)
        if not self.room_models.version():
            self.room_models.replace(
                small_table(self.spark, [], SCHEMAS["room_models"])
            )

    @tidy_staging()
    def catch_up(self) -> None:
        """Upsert rooms that have new readings. Changes to settings or models trigger a full rewrite."""
        sources = self.room_store.events, self.room_models, self.general_model
        settings_version = str([table.version() for table in sources])
        committed = self.board.position() or {}
        position = {
            "settings": settings_version,
            "measurements": self.store.measurements.version(),
        }
        if position.items() <= committed.items():
            return
        rooms = self._listed_rooms(settings_version)
        current = self._current(rooms.drop("model_saved_at"), settings_version)
        display_df = rooms.select("room_id", "room_name", "change_id", "model_saved_at")
        position["estimates"] = current.version()
        if (
            committed.get("settings") != settings_version
            or committed["estimates"] < current.oldest_version_in_use()
        ):
            self.board.replace(
                display_df.join(current.read(), "room_id", "left"), position
            )
        else:
            room_filter = build_key_filter(
                current.appended(committed["estimates"], position["estimates"]),
                "room_id",
            )
            self.board.upsert(
                room_filter(display_df).join(room_filter(current.read()), "room_id"),
                position,
            )

    def _listed_rooms(self, settings_version: str) -> DataFrame:
        if self.listed.position() != settings_version:
            model_timestamps = self.room_models.read().select(
                "room_id", col("saved_at").alias("model_saved_at")
            )
            rooms = replay_events(self.room_store.events.read(), "change_id")
            self.listed.replace(
                rooms.join(model_timestamps, "room_id", "left"), settings_version
            )
        return self.listed.read()

    def _current(self, rooms: DataFrame, settings_version: str) -> Table:
        general_model = self.general_model.read().orderBy(desc("saved_at")).limit(1)
        estimator = Estimator(self.room_models.read(), general_model)
        events = self.room_store.events
        board = OccupancyBoard(
            self.store,
            rooms,
            str(events.version()),
            estimator,
            settings_version,
            self.folder,
        )
        board.catch_up_hours()
        board.catch_up_current()
        return board.current


def _aggregate_all_hours(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    readings = sensor_series(measurements, rooms)
    return aggregate_hourly(
        with_co2_changes(readings, partition_by_room(readings)),
        latest_reading_agg(),
        latest_features_agg(),
    )


def _aggregate_changed_hours(changed: RecomputedHours) -> DataFrame:
    return aggregate_hourly(
        changed.gathered(changed.rows), latest_reading_agg(), latest_features_agg()
    )
