"""Parse numeric CO2 readings and head counts from stored JSON values."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from airtally.functions.json_values import json_number, shrink_oversized_json
from airtally.functions.times import timestamp_literal
from airtally.functions.topics import CAMERA, CO2

# A device counts as active for this long after its last measurement.
ACTIVE_DEVICE_LOOKBACK = timedelta(minutes=5)


def filter_timestamped(measurements: DataFrame, *types: str) -> DataFrame:
    """Keep measurements with a non-null timestamp and one of `types` (default: CO2 and camera)."""
    has_type = col("type").isin(*(types or (CO2, CAMERA)))
    return measurements.filter(has_type & col("datetime").isNotNull())


def with_reading(measurements: DataFrame, output_col: str) -> DataFrame:
    """Replace `value` with its parsed number, or null, in `output_col`. Only cameras may wrap it in an object."""
    is_camera = col("type") == CAMERA
    shrunk_df = measurements.withColumn(
        "value", shrink_oversized_json(col("value"), is_camera)
    )
    return shrunk_df.withColumn(output_col, json_number(col("value"), is_camera)).drop(
        "value"
    )


def drop_null_readings(parsed_df: DataFrame, col_name: str) -> DataFrame:
    """Drop rows where the newly parsed column `col_name` is null."""
    # `explode` blocks predicate pushdown, so each value is parsed once instead of twice.
    return parsed_df.withColumn(col_name, explode(array(col_name))).filter(
        col(col_name).isNotNull()
    )


def clean_readings(measurements: DataFrame, *types: str) -> DataFrame:
    """Return CO2 and camera measurements that have a timestamp and a numeric value, parsed into `reading`."""
    return drop_null_readings(
        with_reading(filter_timestamped(measurements, *types), "reading"), "reading"
    )


def sensor_numbers(measurements: DataFrame) -> DataFrame:
    """Return measurements whose value is a numeric scalar, parsed into `co2_value`."""
    parsed_df = measurements.withColumn("co2_value", json_number(col("value"))).drop(
        "value"
    )
    return drop_null_readings(parsed_df, "co2_value")


def co2_readings(measurements: DataFrame) -> DataFrame:
    """Return the valid CO2 readings, with the value in `co2_value`."""
    return sensor_numbers(filter_timestamped(measurements, CO2)).drop("type")


def head_counts(measurements: DataFrame) -> DataFrame:
    """Return the valid camera readings, with the value in `camera_value`."""
    return (
        clean_readings(measurements, CAMERA)
        .withColumnRenamed("reading", "camera_value")
        .drop("type")
    )


def is_recent(
    event_time: Column, as_of: datetime, lookback: timedelta = ACTIVE_DEVICE_LOOKBACK
) -> Column:
    """Check that `event_time` is at most `lookback` before `as_of`. Future times pass, to allow clock skew."""
    return event_time >= timestamp_literal(as_of - lookback)


def recent_devices(
    measurements: DataFrame,
    as_of: datetime,
    lookback: timedelta = ACTIVE_DEVICE_LOOKBACK,
) -> DataFrame:
    """Return the sensors and cameras that reported within `lookback`, regardless of payload."""
    recent_df = filter_timestamped(measurements).filter(
        is_recent(col("datetime"), as_of, lookback)
    )
    return recent_df.select("type", "device_id").distinct()
