"""Incremental feature updates for new and late-arriving measurements.

A new reading affects its own row and the next `WARM_UP_ROWS` rows. Reading counts per room and hour
determine which hours contain those rows and which are needed as lookback. Only these hours are read
and recomputed, so the cost scales with the new data rather than with the length of a session.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from airtally.features.changes import (
    SERVING_COLUMNS,
    WARM_UP_ROWS,
    has_all_features,
    serving_features,
    with_co2_changes,
)
from airtally.functions.times import HOUR, time_bucket_index
from airtally.ingest.store import MeasurementStore, content_fingerprint
from airtally.operators.cuts import min_slice_rows
from airtally.operators.pruning import KeyFilter, build_key_filter
from airtally.operators.series import Series
from airtally.rooms.derived import (
    RoomDerivation,
    sync_room_table,
    read_session_measurements,
)
from airtally.rooms.sessions import clip_to_time_buckets
from airtally.rooms.slices import sensor_series
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged, stage_with_metrics, tidy_staging
from airtally.sources.tables import DELETED, Table

HOUR_KEY = ["room_id", "cell"]


class RecomputedHours(NamedTuple):
    """All `rows` in the hours affected by new readings, including incomplete ones, and their `series`.

    `own` filters any table to the affected rooms. For each of these rooms, `unaffected` holds the maximum
    of each extra column in the hourly table over the room's unaffected hours.
    """

    rows: DataFrame
    series: Series
    own: KeyFilter
    unaffected: DataFrame
    fits_one_task: bool

    def gathered(self, df: DataFrame) -> DataFrame:
        """Coalesce `df` to one partition if the recomputed rows fit in one task, so grouping needs no shuffle."""
        return df.coalesce(1) if self.fits_one_task else df


class HourlyUpdate:
    """Recomputes the affected hours once for all tables last synced to the same store version.

    `hours` holds the `readings` count per room and hour, and must be synced before the other tables.
    """

    def __init__(self, store: MeasurementStore, hours: Table):
        self.store, self.hours = store, hours
        self._shared: dict[tuple[int, int], RecomputedHours] = {}

    def keep_in_step(
        self,
        table: Table,
        rooms: DataFrame,
        rooms_version: str,
        build: RoomDerivation,
        build_upserts: Callable[[RecomputedHours], DataFrame],
    ) -> None:
        """Sync `table` with `sync_room_table`, deriving its upserts from the recomputed hours."""

        def compute_upserts(
            new_measurements: DataFrame, target_rooms: DataFrame
        ) -> DataFrame:
            # If some rooms changed, only the rest are targeted. That subset varies by table, so bypass the cache.
            cache = self._shared if target_rooms is rooms else {}
            versions = table.position()["through"], self.store.measurements.version()
            if versions not in cache:
                cache[versions] = self._recompute(
                    new_measurements, target_rooms, is_counted=table is not self.hours
                )
            return build_upserts(cache[versions])

        sync_room_table(self.store, table, rooms, rooms_version, build, compute_upserts)

    def _recompute(
        self, new_measurements: DataFrame, rooms: DataFrame, is_counted: bool
    ) -> RecomputedHours:
        new_counts = staged(readings_per_hour(new_measurements, rooms, few=True))
        room_filter = build_key_filter(new_counts, "room_id")
        new_counts = new_counts.withColumn("has_new", lit(True))
        existing = room_filter(self.hours.read())
        extra_cols = existing.drop(*HOUR_KEY, "readings").columns
        hours = (
            existing.unionByName(
                new_counts.drop("readings") if is_counted else new_counts,
                allowMissingColumns=True,
            )
            .repartition("room_id")
            .groupBy(*HOUR_KEY)
            .agg(
                F.sum("readings").alias("readings"),
                *(F.max(name).alias(name) for name in ["has_new", *extra_cols]),
            )
        )
        intervals = clip_to_time_buckets(
            room_filter(rooms), _select_required_hours(hours, extra_cols), HOUR
        )
        intervals, metrics = stage_with_metrics(intervals, readings=F.sum("readings"))
        row_count = metrics["readings"] or 0
        fits_one_task = row_count <= min_slice_rows(rooms.sparkSession)
        measurements = read_session_measurements(self.store, intervals)
        readings = sensor_series(measurements, intervals, "affected", few=fits_one_task)
        series = Series.of(readings, ["room_id"], TIME_ORDER, at_most=row_count)
        features = staged(
            with_co2_changes(readings, series)
            .filter("affected")
            .select(*SERVING_COLUMNS)
        )
        return RecomputedHours(
            features,
            series,
            room_filter,
            intervals.select("room_id", *extra_cols),
            fits_one_task,
        )


def readings_per_hour(
    measurements: DataFrame, rooms: DataFrame, few: bool = False
) -> DataFrame:
    """Count the `readings` in each room's sensor series per hourly bucket (`cell`)."""
    return aggregate_hourly(sensor_series(measurements, rooms, few=few))


def aggregate_hourly(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group by room and hour, computing the `readings` count and any extra aggregates."""
    hour_bucket = time_bucket_index(col("datetime"), HOUR).alias("cell")
    return df.groupBy("room_id", hour_bucket).agg(
        count("*").alias("readings"), *extra_aggs
    )


class FeatureStore:
    """Maintains a `features` table in `folder` that materializes `serving_features` for a measurement store."""

    def __init__(self, store: MeasurementStore, rooms: DataFrame, folder: str):
        spark = rooms.sparkSession
        self.store = store
        self.rooms = rooms
        self._rooms_version = content_fingerprint(rooms)
        self.hours = Table(spark, f"{folder}/readings_per_hour", HOUR_KEY)
        self.features = Table(
            spark, f"{folder}/features", ["room_id", "measurement_id"]
        )

    @tidy_staging()
    def catch_up(self) -> None:
        """Incrementally process the measurements stored since the last call."""
        updater = HourlyUpdate(self.store, self.hours)
        room_args = (self.rooms, self._rooms_version)
        updater.keep_in_step(
            self.hours, *room_args, readings_per_hour, _count_changed_readings
        )
        updater.keep_in_step(
            self.features, *room_args, serving_features, changed_features
        )

    def read(self) -> DataFrame:
        """Read the current feature table."""
        return self.features.read()


def changed_features(changed: RecomputedHours) -> DataFrame:
    """Return the recomputed rows as upserts, marking rows with null features for deletion."""
    return changed.rows.withColumn(DELETED, ~has_all_features())


def _count_changed_readings(changed: RecomputedHours) -> DataFrame:
    return aggregate_hourly(changed.gathered(changed.rows))


def _select_required_hours(hours: DataFrame, extra_cols: list[str]) -> DataFrame:
    """Filter each room's full hourly history to the `affected` hours and the lookback hours they need."""
    room_window = Window.partitionBy("room_id")
    asc_window = room_window.orderBy("cell")
    desc_window = room_window.orderBy(desc("cell"))
    first_row = col("last") - col("readings") + 1
    last_row = col("last")
    affected = col("affected")
    last_new_row = F.max(when(col("has_new"), last_row)).over(asc_window)
    unaffected_maxima = {
        name: F.max(when(~affected, col(name))).over(room_window) for name in extra_cols
    }
    return (
        hours.withColumn("last", F.sum("readings").over(asc_window))
        .withColumn(
            "affected", coalesce(first_row <= last_new_row + WARM_UP_ROWS, lit(False))
        )
        .withColumns(unaffected_maxima)
        .withColumn(
            "needed",
            last_row
            >= F.min(when(affected, first_row)).over(desc_window) - WARM_UP_ROWS,
        )
        .filter("needed")
    )
