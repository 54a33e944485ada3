"""Track each room's tail (its latest n readings) as keyed state.

The tail of a union can be computed from the tails of its inputs, regardless of arrival order or duplicates.
Tails therefore need no watermark, and each task can pre-aggregate its readings into one tail per room before
the shuffle, so even the busiest room sends only one row per task to the stateful operator.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from airtally.features.changes import LAG_COLUMNS, LAG_OFFSETS
from airtally.functions.times import MICROSECOND, time_bucket_index, time_bucket_start

# Timestamps are passed as microseconds because pandas cannot represent those from a clock that is centuries off.
READING_DTYPE = np.dtype(
    [("micros", "<i8"), ("measurement_id", "<i8"), ("co2_value", "<f8")]
)
READING_SCHEMA = "micros long, measurement_id long, co2_value double"
LAGGED_SCHEMA = ", ".join(
    [READING_SCHEMA, *(f"{name} double" for name in LAG_COLUMNS.values())]
)

_PENDING_ROWS = 1 << 20


class TailChange(NamedTuple):
    """A room's tail before a batch, the tail of the batch itself, and the merged result."""

    before: np.ndarray
    arrived: np.ndarray
    after: np.ndarray


# Maps a room's tail change to the column values of a single output row.
TailReporter = Callable[[TailChange], dict]


def datetime_to_micros(readings: DataFrame) -> DataFrame:
    """Replace the `datetime` column with `micros`."""
    return readings.withColumn(
        "micros", time_bucket_index(col("datetime"), MICROSECOND)
    ).drop("datetime")


def micros_to_datetime(readings: DataFrame) -> DataFrame:
    """Replace the `micros` column with `datetime`."""
    return readings.withColumn(
        "datetime", time_bucket_start(col("micros"), MICROSECOND)
    ).drop("micros")


def to_readings_array(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the `READING_SCHEMA` columns to a NumPy structured array."""
    return np.rec.fromarrays(
        [rows[name].to_numpy() for name in READING_DTYPE.names], READING_DTYPE
    ).view(np.ndarray)


def merge_readings(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate readings, deduplicate by `measurement_id` and sort by timestamp."""
    readings = np.concatenate(list(parts))
    readings = readings[np.unique(readings["measurement_id"], return_index=True)[1]]
    return readings[np.argsort(readings["micros"], kind="stable")]


def merge_tails(tails: Iterable[bytes], size: int) -> np.ndarray:
    """Merge serialized tails and return the latest `size` readings."""
    latest = np.zeros(0, READING_DTYPE)
    for tail in tails:
        latest = merge_readings([latest, np.frombuffer(tail, READING_DTYPE)])[-size:]
    return latest


def get_lagged_values(series: np.ndarray, indices: np.ndarray) -> dict[str, np.ndarray]:
    """Return the lagged CO2 values for the readings at `indices`, or NaN where a lag precedes the series."""
    values = np.append(series["co2_value"], np.nan)
    return {
        LAG_COLUMNS[name]: values[np.maximum(indices - offset, -1)]
        for name, offset in LAG_OFFSETS.items()
    }


def tails_per_task(
    readings: DataFrame, size: int, keys: Sequence[str] = ("room_id",)
) -> DataFrame:
    """Pre-aggregate by the integer `keys` into a serialized `tail` of at most `size` readings, without a shuffle."""
    keys = list(keys)

    def get_latest_per_key(
        batches: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the latest `size` distinct rows per key, sorted, and the start index of each key."""
        sort_columns = [*keys, "micros", "measurement_id"]
        rows = pa.concat_batches(batches).sort_by(
            [(name, "ascending") for name in sort_columns]
        )
        rows = rows.filter(_differs_from_previous(rows, sort_columns))
        group_ids = np.cumsum(_differs_from_previous(rows, keys))
        rows = rows.filter(
            group_ids != np.append(group_ids, np.zeros(size, group_ids.dtype))[size:]
        )
        return rows, np.flatnonzero(_differs_from_previous(rows, keys))

    def serialize_tails(
        rows: pa.RecordBatch, group_starts: np.ndarray
    ) -> pa.RecordBatch:
        tails = [
            tail.tobytes()
            for tail in np.split(to_readings_array(rows), group_starts)[1:]
        ]
        return (
            rows.select(keys)
            .take(group_starts)
            .append_column("tail", pa.array(tails, pa.binary()))
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) > _PENDING_ROWS:
                rows, group_starts = get_latest_per_key(pending)
                pending = [rows] if len(rows) <= _PENDING_ROWS // 2 else []
                if not pending:
                    yield serialize_tails(rows, group_starts)
        if pending:
            yield serialize_tails(*get_latest_per_key(pending))

    schema = ", ".join([*(f"{name} long" for name in keys), "tail binary"])
    projected = readings.select(
        *(col(name).cast("long") for name in keys), *READING_DTYPE.names
    )
    return projected.mapInArrow(process_partition, schema)


def track_tails(
    readings: DataFrame,
    size: int,
    reporter: TailReporter,
    schema: str,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return a stream with one row (`room_id` plus `schema`) for each room with readings in a micro-batch.

    The `earlier` readings initialize the state before the first batch.
    """
    initial_state = (
        None if earlier is None else tails_per_task(earlier, size).groupBy("room_id")
    )
    by_room = tails_per_task(readings, size).groupBy("room_id")
    processor = _TailProcessor(size, reporter)
    return by_room.transformWithStateInPandas(
        processor, f"room_id long, {schema}", "Update", "None", initial_state
    )


class _TailProcessor(StatefulProcessor):
    def __init__(self, size: int, reporter: TailReporter):
        self._size, self._report = size, reporter

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("tail", "tail binary")

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: object
    ) -> None:
        self._take_in(initialState["tail"])

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator:
        change = self._take_in(tail for pdf in rows for tail in pdf["tail"])
        yield pd.DataFrame([{"room_id": key[0], **self._report(change)}])

    def _take_in(self, tails: Iterable[bytes]) -> TailChange:
        (stored,) = self._state.get() or (b"",)
        previous = np.frombuffer(stored, READING_DTYPE)
        incoming = merge_tails(tails, self._size)
        merged = merge_readings([previous, incoming])[-self._size :]
        self._state.update((merged.tobytes(),))
        return TailChange(previous, incoming, merged)


def _differs_from_previous(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any of `columns`."""
    differs = np.ones(len(rows), bool)
    differs[1:] = np.any(
        [np.diff(rows[name].to_numpy()) != 0 for name in columns], axis=0
    )
    return differs
