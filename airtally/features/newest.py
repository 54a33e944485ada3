"""Look up the latest reading and the latest complete feature row for each room."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, when

from airtally.features.changes import (
    FEATURES,
    SERVING_COLUMNS,
    WARM_UP_ROWS,
    partition_by_room,
    has_all_features,
    with_co2_changes,
)
from airtally.operators.series import Series
from airtally.rooms.slices import sensor_series
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged

_TAIL_ROWS = WARM_UP_ROWS + 10


def latest_reading_agg() -> Column:
    """Build the `latest` aggregate: the timestamp, id and value of the latest reading."""
    return F.max(struct(*TIME_ORDER, "co2_value")).alias("latest")


def features_if_complete() -> Column:
    """Return a struct of the row's timestamp, id and features, or null if any feature is null."""
    return when(has_all_features(), struct(*TIME_ORDER, *FEATURES))


def latest_features_agg() -> Column:
    """Build the `features` aggregate: the timestamp, id and features of the latest complete row."""
    return F.max(features_if_complete()).alias("features")


def get_latest_per_room(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the `latest` and `features` aggregates for each room that has a reading.

    Only the tail of each series is shuffled, because Spark applies the row number limit in each task
    before the shuffle. A room is read in full only if zero readings leave its tail with no complete row.
    """
    row_num = row_number().over(
        Window.partitionBy("room_id").orderBy(*map(desc, TIME_ORDER))
    )
    recent_readings = (
        sensor_series(measurements, rooms)
        .withColumn("age", row_num)
        .filter(col("age") <= _TAIL_ROWS)
    )
    may_have_older = (count(col("m3") + col("m2")) == _TAIL_ROWS).alias(
        "may_have_older"
    )
    latest = staged(
        with_co2_changes(recent_readings, Series(keys=("room_id",), order=TIME_ORDER))
        .groupBy("room_id")
        .agg(latest_reading_agg(), latest_features_agg(), may_have_older)
    )
    needs_full_scan = col("features").isNull() & col("may_have_older")
    resolved = latest.filter(~needs_full_scan).drop("may_have_older")
    unresolved = latest.filter(needs_full_scan)
    if unresolved.isEmpty():
        return resolved
    history = sensor_series(
        measurements, rooms.join(unresolved, "room_id", "left_semi")
    )
    fallback = (
        with_co2_changes(history, partition_by_room(history))
        .groupBy("room_id")
        .agg(latest_reading_agg(), latest_features_agg())
    )
    return resolved.unionByName(fallback)


def latest_features(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the latest `serving_features` row for each room."""
    complete = get_latest_per_room(measurements, rooms).dropna(subset="features")
    return complete.select("room_id", "features.*").select(*SERVING_COLUMNS)
