"""Training sets: complete feature rows, each labelled with a head count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, monotonically_increasing_id

from airtally.features.changes import (
    FEATURES,
    LABEL,
    SERVING_COLUMNS,
    WARM_UP_ROWS,
    has_all_features,
    with_co2_changes_from_padded,
)
from airtally.features.labels import build_camera_timeline, room_co2_readings
from airtally.functions.json_values import is_json_object
from airtally.functions.topics import CAMERA, CO2, device_or_unknown
from airtally.ingest.messages import filter_valid_reads
from airtally.ingest.readings import co2_readings, head_counts, with_reading
from airtally.operators.asof import Timeline
from airtally.rooms.slices import assign_by_device, assign_by_time
from airtally.sources.inputs import small_table
from airtally.sources.metrics import measured, observe_metrics
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged

TRAINING_COLUMNS = ("measurement_id", "room_id", "datetime", *FEATURES, LABEL)


class TrainingSetPipeline:
    """Builds the general model's training set from stored measurements."""

    def __init__(self, measurements: DataFrame, rooms: DataFrame):
        self.measurements = measurements
        self.rooms = rooms
        room_readings = co2_readings(assign_by_device(measurements, rooms))
        timeline = build_camera_timeline(room_readings, head_counts(measurements))
        self._candidates = _with_label_and_changes(timeline, "room_id").select(
            *TRAINING_COLUMNS
        )

    def training_set(self) -> DataFrame:
        """Return the training examples, assigning each CO2 reading to the matching room with the lowest id."""
        return self._candidates.filter(_is_training_example())

    def stage_counts(self) -> DataFrame:
        """Count the rows remaining after each stage of building `training_set`."""
        return self._with_input_counts(
            measured(self._candidates, **_stage_count_aggs())
        )

    def staged_with_counts(self) -> tuple[DataFrame, DataFrame]:
        """Materialize `training_set` and return it with `stage_counts`, at the cost of one extra scan."""
        candidates, get_counts = observe_metrics(
            self._candidates, **_stage_count_aggs()
        )
        return staged(
            candidates.filter(_is_training_example())
        ), self._with_input_counts(get_counts())

    def _with_input_counts(self, downstream_counts: dict) -> DataFrame:
        # Use a separate scan: the pipeline's scans skip other device types and would double-count on executor loss.
        count_aggs = {"measurements": F.count("*")}
        for device_type in (CO2, CAMERA):
            has_type = col("type") == device_type
            count_aggs[f"{device_type}_stored"] = count_if(has_type)
            count_aggs[f"{device_type}_clean"] = count_if(has_type & col("is_clean"))
        parsed = with_reading(self.measurements, "reading")
        flagged = parsed.selectExpr(
            "type", "datetime IS NOT NULL AND reading IS NOT NULL AS is_clean"
        )
        counts = (
            measured(flagged, **count_aggs)
            | {"rooms": self.rooms.count()}
            | downstream_counts
        )
        rows = [(stage, count or 0) for stage, count in counts.items()]
        return small_table(
            self.rooms.sparkSession, rows, "stage string, row_count bigint"
        )


def training_set(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Build the general model's training set."""
    return TrainingSetPipeline(measurements, rooms).training_set()


def room_training_sets(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Build an independent training set per room, so overlapping sessions share readings."""
    timeline = build_camera_timeline(
        room_co2_readings(measurements, rooms), head_counts(measurements)
    )
    return _build_labelled_features(timeline, "room_id").select(*SERVING_COLUMNS, LABEL)


def single_site_training_set(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Build the training set for a single-kit installation, ignoring device ids.

    Rooms and labels are joined on time only, head counts are used as labels only if wrapped in a
    JSON object, and changes are computed over a single series spanning all rooms.
    """
    assigned = assign_by_time(co2_readings(measurements).drop("device_id"), rooms)
    readings = staged(assigned.drop("room_name", "covering_rooms"))
    counts = head_counts(measurements.filter(is_json_object(col("value")))).drop(
        "device_id"
    )
    return _build_labelled_features(
        Timeline.of(readings, counts, [], TIME_ORDER)
    ).select(*TRAINING_COLUMNS)


def device_log_training_set(
    sensor_reads: DataFrame, people_per_frame: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Build a training set from the device logs of offline kits."""
    device_id = device_or_unknown(col("device_id")).alias("device_id")
    # Reads have no primary key. A materialized surrogate key keeps duplicates distinct, even across task retries.
    readings = staged(
        filter_valid_reads(sensor_reads).select(
            monotonically_increasing_id().alias("measurement_id"),
            device_id,
            col("read_at").alias("datetime"),
            col("co2").cast("double").alias("co2_value"),
        )
    )
    counts = people_per_frame.select(
        col("frame_id").alias("measurement_id"),
        device_id,
        col("captured_at").alias("datetime"),
        lit(None).cast("double").alias("co2_value"),
        col("people").cast("double").alias(LABEL),
    )
    order_cols = ("datetime", "co2_value", "measurement_id")
    timeline = build_camera_timeline(
        assign_by_device(readings, rooms), counts, order_cols
    )
    return _build_labelled_features(timeline, "room_id").select(
        "room_id", "datetime", *FEATURES, LABEL
    )


def _build_labelled_features(timeline: Timeline, *series_keys: str) -> DataFrame:
    return _with_label_and_changes(timeline, *series_keys).filter(
        _is_training_example()
    )


def _with_label_and_changes(timeline: Timeline, *series_keys: str) -> DataFrame:
    """Add labels and CO2 change features in a single shuffle.

    Either every reading in a series gets a label or none does, so dropping unlabelled rows after
    computing the changes gives the same result as dropping them first.
    """
    timeline, series = timeline.with_history(WARM_UP_ROWS, *series_keys)
    labelled = (
        timeline.nearest("label").withColumn(LABEL, col("label")[LABEL]).drop("label")
    )
    return with_co2_changes_from_padded(labelled, series)


def _is_training_example() -> Column:
    return has_all_features() & col(LABEL).isNotNull()


def _stage_count_aggs() -> dict[str, Column]:
    return {
        "in_room": F.count("*"),
        "labelled": F.count(LABEL),
        "complete": count_if(_is_training_example()),
    }
