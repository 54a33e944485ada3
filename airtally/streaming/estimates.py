"""Append-only log of the estimate computed for each reading at arrival time.

Readings arrive in ID order. A reading is late if its event time precedes that of an earlier arrival. Late
readings are not scored and do not change existing estimates, but they do count towards the lags of subsequent
readings. The only history required is each room's tail (its latest `WARM_UP_ROWS` readings), held in keyed
state. A room's backlog is split into slices by ID, and each slice is initialised with the merged tails of the
preceding slices.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from airtally.features.changes import WARM_UP_ROWS, with_co2_changes_from_lags
from airtally.ingest.messages import select_accepted, with_reject_reason
from airtally.models.occupancy import ROW_KEYS, Estimator
from airtally.models.scoring import score_by_room
from airtally.operators.pruning import build_key_filter
from airtally.operators.series import Series
from airtally.rooms.slices import sensor_series
from airtally.sources.scratch import stage_with_metrics
from airtally.sources.tables import Table
from airtally.streaming import tails

_ROOM_SIZE_COLUMNS = ["m3", "m2"]


class EstimatePublisher:
    """Scores readings and appends each batch to the `live_estimates` table exactly once."""

    def __init__(self, rooms: DataFrame, estimator: Estimator, folder: str):
        self.rooms, self.estimator = rooms, estimator
        path = f"{folder}/live_estimates"
        self.estimates = Table(
            rooms.sparkSession, path, day_of="datetime", sort_by=["room_id", "datetime"]
        )

    def with_history(self, messages: DataFrame) -> DataFrame:
        """Return a stream of room readings, plus one row per room and batch with the pre-batch `tail`."""
        readings = tails.datetime_to_micros(
            sensor_series(select_accepted(with_reject_reason(messages)), self.rooms)
        )
        history = tails.track_tails(
            readings, WARM_UP_ROWS, _report_previous_tail, "tail binary"
        )
        return readings.unionByName(history, allowMissingColumns=True)

    def publish(self, batch: DataFrame, number: int) -> None:
        """Score a micro-batch from `with_history` and append the estimates."""
        batch, metrics = stage_with_metrics(batch, readings=count("measurement_id"))
        readings = batch.where("tail IS NULL").drop("tail")
        history = batch.select("room_id", "tail").dropna()
        series = Series.of(
            readings, ["room_id"], ["measurement_id"], at_most=metrics["readings"] or 0
        )
        features = with_co2_changes_from_lags(
            tails.micros_to_datetime(with_lagged_values(readings, history, series))
        )
        models = build_key_filter(history, "room_id")(self.estimator.room_models)
        scored = score_by_room(
            features, series, models, self.estimator.general, [*ROW_KEYS, "co2_value"]
        )
        self.estimates.append_once(scored, number)


def with_lagged_values(
    readings: DataFrame, history: DataFrame, series: Series
) -> DataFrame:
    """Deduplicate new readings, drop late ones and add the lagged values available at arrival time."""

    def compute_slice_lags(group: pa.Table) -> pa.Table:
        prior_tails = group["tail"].drop_null()
        new_rows = group.filter(group["tail"].is_null())
        lagged = compute_lags_on_arrival(
            tails.merge_tails(prior_tails.to_pylist(), WARM_UP_ROWS),
            tails.to_readings_array(new_rows),
        )
        room_attrs = new_rows.select(["room_id", *_ROOM_SIZE_COLUMNS]).take(
            np.zeros(len(lagged["micros"]), int)
        )
        columns = {
            name: pa.array(values, from_pandas=True) for name, values in lagged.items()
        }
        return pa.table(
            dict(zip(room_attrs.column_names, room_attrs.columns)) | columns
        )

    readings = series.locate(readings)
    combined = readings.unionByName(
        _tails_before_slices(readings, history, series), allowMissingColumns=True
    )
    schema = f"room_id long, m3 double, m2 double, {tails.LAGGED_SCHEMA}"
    return combined.groupBy(*series.groups).applyInArrow(compute_slice_lags, schema)


def compute_lags_on_arrival(
    history: np.ndarray, incoming: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute `with_lagged_values` for one slice, returning the `LAGGED_SCHEMA` columns with NaN for null."""
    merged = tails.merge_readings([history, incoming])
    ids = merged["measurement_id"]
    in_history = np.isin(ids, history["measurement_id"])
    arrival_order = np.argsort(ids)
    # From here on, readings are represented by their index in event-time order.
    seen_idx = np.flatnonzero(in_history)
    new_idx = arrival_order[~in_history[arrival_order]]
    is_on_time = new_idx == np.maximum.accumulate(
        np.maximum(new_idx, seen_idx.max(initial=0))
    )
    lag_chunks = [tails.get_lagged_values(merged, new_idx[:0])]
    for start, stop in pairwise(
        np.flatnonzero(np.diff(is_on_time, prepend=2, append=2))
    ):
        seen_idx = np.sort(np.append(seen_idx[-WARM_UP_ROWS:], new_idx[start:stop]))
        if is_on_time[start]:
            lag_chunks.append(
                tails.get_lagged_values(
                    merged[seen_idx], np.arange(start - stop, 0) + len(seen_idx)
                )
            )
    reading_columns = {
        name: merged[name][new_idx[is_on_time]] for name in tails.READING_DTYPE.names
    }
    return reading_columns | {
        name: np.concatenate([chunk[name] for chunk in lag_chunks])
        for name in lag_chunks[0]
    }


def _report_previous_tail(change: tails.TailChange) -> dict:
    return {"tail": change.before.tobytes()}


def _tails_before_slices(
    readings: DataFrame, history: DataFrame, series: Series
) -> DataFrame:
    if not series.cuts:
        return history
    slice_column = series.cuts.column

    def accumulate_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, tail = (None, None), b""
        for batch in batches:
            initial_tails = []
            for row in batch.to_pylist():
                tail = tail if row["room_id"] == last_key[0] else b""
                if (
                    last_key != (last_key := (row["room_id"], row[slice_column]))
                    and row[slice_column] is not None
                ):
                    initial_tails.append(row | {"tail": tail})
                tail = tails.merge_tails([tail, row["tail"]], WARM_UP_ROWS).tobytes()
            yield pa.RecordBatch.from_pylist(initial_tails, batch.schema)

    partial_tails = tails.tails_per_task(readings, WARM_UP_ROWS, series.groups)
    partial_tails = partial_tails.unionByName(history, allowMissingColumns=True)
    return (
        partial_tails.repartition("room_id")
        .sortWithinPartitions(*series.groups)
        .mapInArrow(accumulate_tails, partial_tails.schema)
    )
