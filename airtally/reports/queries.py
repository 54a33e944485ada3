"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airtally.features.training import room_training_sets
from airtally.reports import air, clusters, devices, usage
from airtally.rooms.queries import room_series
from airtally.rooms.recordings import load_recordings
from airtally.sources.inputs import DataDir, read_tables


def device_daily_health(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report total, unusable and late row counts and the longest gap, per device and day."""
    return devices.daily_health(*read_tables(spark, data_dir, "measurements"))


def unassigned_readings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise readings that match no room, which indicate missing or mistyped sessions."""
    return devices.unassigned_readings(*load_recordings(spark, data_dir))


def co2_sensor_faults(
    spark: SparkSession,
    data_dir: DataDir,
    spike_ppm: float = devices.SPIKE_PPM,
    stuck_readings: int = devices.STUCK_READINGS,
) -> DataFrame:
    """Detect CO2 spikes and stuck sensors, both of which distort the CO2 change features."""
    (measurements,) = read_tables(spark, data_dir, "measurements")
    return devices.sensor_faults(measurements, spike_ppm, stuck_readings)


def approx_co2_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each sensor's baseline, median and peak CO2 to help detect calibration errors."""
    return devices.co2_quantiles(*read_tables(spark, data_dir, "measurements"))


def approx_device_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the number of distinct active devices for each day and its trailing week."""
    return devices.device_counts(*read_tables(spark, data_dir, "measurements"))


def approx_busiest_devices(
    spark: SparkSession, data_dir: DataDir, min_share: float = 0.015
) -> DataFrame:
    """Find device ids with a large share of all rows, such as a malfunctioning sensor or a shared id."""
    return devices.busiest_devices(
        *read_tables(spark, data_dir, "measurements"), min_share
    )


def session_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the completeness of each session's sensor and camera data."""
    return usage.session_coverage(
        room_series(spark, data_dir), *read_tables(spark, data_dir, "rooms")
    )


def resample_room_series(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resample each room's CO2 and head count to a ten-second grid, forward-filling short gaps."""
    return usage.resample(
        room_series(spark, data_dir), *read_tables(spark, data_dir, "rooms")
    )


def room_usage_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up occupancy and air quality by room name, weekday and hour, for space planning."""
    return usage.usage_rollup(
        room_series(spark, data_dir), *read_tables(spark, data_dir, "rooms")
    )


def occupied_periods(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the periods in which each room was occupied according to its camera."""
    return usage.occupied_periods(room_series(spark, data_dir))


def high_co2_episodes(
    spark: SparkSession,
    data_dir: DataDir,
    opens_above: float = air.STALE_PPM,
    closes_below: float = air.FRESH_PPM,
) -> DataFrame:
    """Return each room's high-CO2 episodes with their duration and occupancy."""
    return air.high_co2_episodes(
        room_series(spark, data_dir), opens_above, closes_below
    )


def co2_lag_correlation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the lagged correlation between head count and CO2 for each room."""
    return air.lag_correlation(room_series(spark, data_dir))


def ventilation_fit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each room's CO2 increase per person and its air exchange rate."""
    return air.ventilation_fit(room_training_sets(*load_recordings(spark, data_dir)))


def cluster_rooms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster rooms by size, occupancy and air quality."""
    return clusters.cluster_rooms(
        room_series(spark, data_dir), *read_tables(spark, data_dir, "rooms")
    )
