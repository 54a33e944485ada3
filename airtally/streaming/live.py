"""Maintain each room's current estimate from keyed state, at a cost independent of the stored history size.

The state holds each room's tail (its latest `TAIL_ROWS` readings). A late reading is either inserted into the
tail or is too old to affect it. The store is therefore read only if zero values leave the tail without a
complete feature row and, in addition, a reading arrived late or the batch replaced the whole tail.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, struct

from airtally.features.changes import WARM_UP_ROWS, with_co2_changes_from_lags
from airtally.features.newest import features_if_complete, get_latest_per_room
from airtally.functions.times import MICROSECOND, time_bucket_start
from airtally.ingest.messages import select_accepted, with_reject_reason
from airtally.ingest.store import MeasurementStore, content_fingerprint
from airtally.models.occupancy import Estimator
from airtally.models.scoring import GENERAL_ESTIMATE, ROOM_ESTIMATE
from airtally.operators.pruning import build_key_filter
from airtally.rooms.derived import read_session_measurements
from airtally.rooms.slices import sensor_series
from airtally.sources.scratch import staged, stage_with_metrics, tidy_staging
from airtally.sources.tables import Table
from airtally.streaming.runner import StreamStep, StreamJob
from airtally.streaming.tails import (
    LAGGED_SCHEMA,
    READING_DTYPE,
    TailChange,
    get_lagged_values,
    track_tails,
    datetime_to_micros,
    micros_to_datetime,
)

TAIL_ROWS = 256

# Source of a room's latest complete feature row after a batch.
_IN_STATE = "state"
_AS_BEFORE = "unchanged"
_IN_STORE = "store"
_REPORT_SCHEMA = f"features_in string, latest_micros long, latest_id long, latest_co2 double, {LAGGED_SCHEMA}"
_MESSAGE_COLUMNS = ["message_id", "received_at", "topic", "payload"]


class LiveOccupancy:
    """Maintains the `current_occupancy` table and its backing measurement store in a job's output folder."""

    def __init__(
        self,
        job: StreamJob,
        rooms: DataFrame,
        estimator: Estimator,
        models_version: str,
    ):
        self.job = job
        self.rooms = rooms
        self.estimator = estimator
        self.store = MeasurementStore(job.spark, job.output)
        self.current = Table(job.spark, f"{job.output}/current_occupancy", ["room_id"])
        # Changing the rooms invalidates the streaming state, so each version of the rooms gets its own.
        fingerprint = content_fingerprint(rooms)
        last_position = self.current.position() or {}
        rooms_version = last_position.get("edition", 0) + (
            last_position.get("rooms") != fingerprint
        )
        self._basis = {
            "rooms": fingerprint,
            "edition": rooms_version,
            "models": models_version,
        }

    def follow(self, messages: DataFrame) -> DataFrame:
        """Run the job on a message stream, first recomputing from the store if rooms or models changed."""
        step_name = f"rooms-{self._basis['edition']}"
        measurements = self.store.measurements
        needs_initial_state = measurements.version() and not self.job.has_begun(
            step_name
        )
        if needs_initial_state or (
            measurements.version() and self.current.position() != self._basis
        ):
            with tidy_staging():
                self.current.replace(
                    self.estimator.live(measurements.read(), self.rooms), self._basis
                )
        initial_readings = (
            self._readings(measurements.read()) if needs_initial_state else None
        )
        readings = self._readings(select_accepted(with_reject_reason(messages)))
        reports = track_tails(
            readings, TAIL_ROWS, _report, _REPORT_SCHEMA, initial_readings
        )
        # Union messages and reports into one stream so that messages are stored before any store lookup.
        combined = messages.unionByName(reports, allowMissingColumns=True)
        self.job.run_steps(StreamStep(step_name, lambda: combined, self._take_in))
        return self.current.read()

    def _readings(self, measurements: DataFrame) -> DataFrame:
        return datetime_to_micros(sensor_series(measurements, self.rooms))

    def _take_in(self, batch: DataFrame, _: int) -> None:
        feature_source = col("features_in")
        count_exprs = {
            name: count_if(feature_source == name)
            for name in (_IN_STATE, _AS_BEFORE, _IN_STORE)
        }
        batch, room_counts = stage_with_metrics(batch, **count_exprs)
        self.store.merge(batch.filter(feature_source.isNull()).select(_MESSAGE_COLUMNS))
        if self.current.version() and not any(room_counts.values()):
            return
        room_filter = build_key_filter(batch, "room_id")
        reports = batch.drop(*_MESSAGE_COLUMNS).join(room_filter(self.rooms), "room_id")
        latest = _reports_to_latest_rows(reports.filter(feature_source != _IN_STORE))
        if room_counts[_IN_STORE]:
            rooms = staged(
                reports.filter(feature_source == _IN_STORE).select(self.rooms.columns)
            )
            latest = latest.unionByName(
                get_latest_per_room(read_session_measurements(self.store, rooms), rooms)
            )
        estimates = self.estimator.current(latest, room_filter)
        if room_counts[_AS_BEFORE]:
            previous = room_filter(self.current.read()).join(
                batch.filter(feature_source == _AS_BEFORE), "room_id", "left_semi"
            )
            estimates = _carry_forward_estimates(estimates, previous)
        self.current.upsert(estimates, self._basis)


def _report(change: TailChange) -> dict:
    """Build a room's report from its latest reading and its latest reading with complete features.

    If no reading has complete features, the latest reading is used for both.
    """
    tail = change.after
    lagged = get_lagged_values(tail, np.arange(len(tail)))
    complete_idx = np.flatnonzero(np.all(np.abs(list(lagged.values())) > 0, axis=0))
    feature_idx = complete_idx[-1] if len(complete_idx) else -1
    if len(complete_idx) or len(tail) < TAIL_ROWS:
        feature_source = _IN_STATE
    else:
        feature_source = _AS_BEFORE if _is_append_only(change) else _IN_STORE
    return {
        "features_in": feature_source,
        **dict(zip(("latest_micros", "latest_id", "latest_co2"), tail[-1].item())),
        **dict(zip(READING_DTYPE.names, tail[feature_idx].item())),
        **{name: values[feature_idx] for name, values in lagged.items()},
    }


def _is_append_only(change: TailChange) -> bool:
    """Return whether all new readings follow the existing ones and have all their warm-up rows in the tail."""
    before_ids, incoming_ids, after_ids = (tail["measurement_id"] for tail in change)
    new_ids = incoming_ids[~np.isin(incoming_ids, before_ids)]
    return len(incoming_ids) <= TAIL_ROWS - WARM_UP_ROWS and np.array_equal(
        new_ids, after_ids[len(after_ids) - len(new_ids) :]
    )


def _reports_to_latest_rows(reports: DataFrame) -> DataFrame:
    """Convert reports, already joined with their rooms, to the output schema of `get_latest_per_room`."""
    latest_at = time_bucket_start(col("latest_micros"), MICROSECOND).alias("datetime")
    latest = struct(
        latest_at, expr("latest_id AS measurement_id"), expr("latest_co2 AS co2_value")
    )
    features = with_co2_changes_from_lags(micros_to_datetime(reports))
    return features.select(
        "room_id", latest.alias("latest"), features_if_complete().alias("features")
    )


def _carry_forward_estimates(estimates: DataFrame, previous: DataFrame) -> DataFrame:
    """Fill null estimates and `features_at` from `previous`, keeping each room's new latest reading."""
    columns = "features_at", ROOM_ESTIMATE, GENERAL_ESTIMATE
    joined = estimates.join(
        previous.select("room_id", struct(*columns).alias("earlier")), "room_id", "left"
    )
    return joined.withColumns(
        {name: coalesce(name, f"earlier.{name}") for name in columns}
    ).drop("earlier")
