"""Occupancy estimates from the saved room models and the general model."""

import hashlib
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from airtally.features.changes import (
    WARM_UP_ROWS,
    partition_by_room,
    has_all_features,
    with_co2_changes,
    with_co2_changes_from_padded,
)
from airtally.features.newest import get_latest_per_room
from airtally.functions.times import time_bucket_index, interval_literal, floor_time
from airtally.models.saved import flatten_layers, load_general
from airtally.models.scaling import scaling_aggregates
from airtally.models.scoring import (
    GENERAL_ESTIMATE,
    ROOM_ESTIMATE,
    score_partitioned_rows,
    score_by_room,
    with_models,
)
from airtally.operators.pruning import KeyFilter
from airtally.operators.series import Series
from airtally.rooms.slices import sensor_series

ROW_KEYS = ("room_id", "measurement_id", "datetime")
FIVE_MINUTES = timedelta(minutes=5)


class Estimator:
    """Scores each room with its room model, if any, and with the general model."""

    def __init__(self, room_models: DataFrame, general_model: DataFrame):
        self.room_models = flatten_layers(room_models)
        self.general = load_general(general_model)

    def with_model_marks(self, rooms: DataFrame) -> DataFrame:
        """Add hashes of the room model and the general model for change detection."""
        room_hashes = self.room_models.select(
            "room_id", xxhash64("parameters", "mean", "scale").alias("own_mark")
        )
        general_hash = hashlib.sha256(
            b"".join(array.tobytes() for array in self.general)
        ).hexdigest()
        return rooms.join(room_hashes, "room_id", "left").withColumn(
            "general_mark", lit(general_hash)
        )

    def predict(
        self, measurements: DataFrame, rooms: DataFrame, labels: DataFrame | None = None
    ) -> DataFrame:
        """Return the room and general estimates for every row with complete features.

        `labels` holds the `ROW_KEYS` and `label` for a subset of readings. It is merged with left join semantics.
        """
        readings = sensor_series(measurements, rooms)
        series = partition_by_room(readings)
        # Models and labels share the shuffle that sorts the readings, which avoids shuffling the features.
        padded = series.pad(readings, before=WARM_UP_ROWS)
        padded = with_models(padded, series, self.room_models)
        padded = (
            series.dealt(padded)
            if labels is None
            else _partition_with_labels(padded, series, labels)
        )
        features = with_co2_changes_from_padded(padded, series).filter(
            has_all_features() | col("mean").isNotNull()
        )
        if labels is None:
            return score_partitioned_rows(features, self.general, ROW_KEYS)
        scored = score_partitioned_rows(features, self.general, [*ROW_KEYS, "label"])
        return scored.withColumn("label", explode_outer("label"))

    def predict_refitted(self, measurements: DataFrame, rooms: DataFrame) -> DataFrame:
        """Like `predict`, but refit the scaling per room, for models whose saved scaling was lost."""
        readings = sensor_series(measurements, rooms)
        series = partition_by_room(readings)
        features = with_co2_changes(readings, series).filter(has_all_features())
        scaling = features.groupBy("room_id").agg(*scaling_aggregates())
        models = scaling.join(
            self.room_models.select("room_id", "parameters"), "room_id", "left"
        )
        return score_by_room(
            features, series, models, self.general, ROW_KEYS, shared_scaling=True
        )

    def live(self, measurements: DataFrame, rooms: DataFrame) -> DataFrame:
        """Return each room's latest reading and current estimates. Only one row per room is scored."""
        latest = get_latest_per_room(measurements, rooms)
        return self.current(
            latest, lambda models: models.join(rooms, "room_id", "left_semi")
        )

    def current(self, latest: DataFrame, model_filter: KeyFilter) -> DataFrame:
        """Like `live`, from `get_latest_per_room` output. Only models selected by `model_filter` are transferred."""
        features_at = col("features.datetime").alias("features_at")
        features = latest.select(
            "room_id", *_latest_columns(), features_at, "features.*"
        )
        passthrough_cols = ["room_id", "latest_at", "latest_co2", "features_at"]
        series = Series(keys=("room_id",), order=("latest_at",))
        return score_by_room(
            features,
            series,
            model_filter(self.room_models),
            self.general,
            passthrough_cols,
        )


def smooth(predictions: DataFrame, window_size: timedelta = FIVE_MINUTES) -> DataFrame:
    """Return each estimate with its room's moving average over the trailing `window_size`, bounds inclusive.

    Time is split into buckets of that length, so a row's window covers the start of its own bucket and the
    end of the previous one. Each estimate is also emitted one `window_size` later, which makes both parts
    running sums within one bucket. The cost per row is constant, regardless of how many rows a window holds.
    """
    event_time = col("datetime")
    role_times = {
        "current": event_time,
        "question": event_time,
        "trailing": event_time + interval_literal(window_size),
    }
    entries = F.array(
        *(
            struct(ts.alias("at"), lit(role).alias("role"))
            for role, ts in role_times.items()
        )
    )
    events = predictions.select(*ROW_KEYS, _best_estimate(), inline(entries))
    events = events.withColumn("cell", time_bucket_index(col("at"), window_size))
    # On timestamp ties, the roles sort in the order listed above, which makes both window bounds inclusive.
    series = Series.of(events, ["room_id", "cell"], ["at", "role", "measurement_id"])
    for role in ("current", "trailing"):
        has_role = col("role") == role
        sums = {
            f"{role}_rows": has_role.cast("int"),
            f"{role}_sum": when(has_role, col("estimate")),
        }
        events = series.running(events, sums, backward=role == "trailing")
    return events.filter(col("role") == "question").selectExpr(
        *ROW_KEYS,
        "estimate",
        "current_rows + trailing_rows AS window_rows",
        "(current_sum + trailing_sum) / (current_rows + trailing_rows) AS smoothed",
    )


def site_occupancy(
    predictions: DataFrame, window_size: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Sum occupancy across rooms per time window. A reading shared by several rooms counts for only one."""
    deduplicated = predictions.groupBy("measurement_id", "datetime").agg(
        F.min("room_id").alias("room_id"),
        min_by(_best_estimate(), "room_id").alias("estimate"),
    )
    room_levels = deduplicated.groupBy(
        floor_time(col("datetime"), window_size).alias("window_start"), "room_id"
    ).agg(greatest(avg("estimate"), lit(0.0)).alias("level"))
    return room_levels.groupBy("window_start").agg(
        count("*").alias("rooms_measured"),
        F.sum("level").alias("people"),
        F.max("level").alias("fullest_room_people"),
    )


def _partition_with_labels(
    df: DataFrame, series: Series, labels: DataFrame
) -> DataFrame:
    """Partition with `series.dealt` and add a `label` array of the labels at each row's series position."""
    labels = series.locate(
        labels.select(*ROW_KEYS, "label").filter("label IS NOT NULL")
    )
    combined = series.dealt(df.unionByName(labels, allowMissingColumns=True))
    matched_labels = collect_list("label").over(
        series.window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    data_rows = combined.withColumn("found", matched_labels).filter("label IS NULL")
    return data_rows.select(*df.columns, col("found").alias("label"))


def _best_estimate() -> Column:
    return coalesce(ROOM_ESTIMATE, GENERAL_ESTIMATE).alias("estimate")


def _latest_columns() -> list[Column]:
    return [
        col("latest.datetime").alias("latest_at"),
        col("latest.co2_value").alias("latest_co2"),
    ]
