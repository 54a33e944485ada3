"""Feature and training set queries over a directory of input tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.features import changes, clock_changes, labels, newest, training
from airtally.features.incremental import FeatureStore
from airtally.ingest.readings import head_counts
from airtally.ingest.store import MeasurementStore
from airtally.rooms.recordings import load_recordings
from airtally.sources.inputs import DataDir, InputCatalog, read_tables
from airtally.sources.scratch import new_scratch_path, tidy_staging
from airtally.sources.tables import Table
from airtally.vision.frames import people_per_frame


@tidy_staging()
def training_set(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write the general model's training set: features and the nearest head count per reading."""
    examples = training.training_set(*load_recordings(spark, data_dir))
    table = Table(
        spark, f"{output or new_scratch_path(spark, 'training_set')}/training_set"
    )
    return table.replace(examples).read()


def training_set_single_site(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the training set for a single-kit installation, joining on time only."""
    return training.single_site_training_set(*load_recordings(spark, data_dir))


def training_set_from_device_logs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a training set from the raw sensor and camera logs of offline kits."""
    inputs = InputCatalog(spark, data_dir)
    people_counts = people_per_frame(
        inputs["frames"], inputs["detections"], inputs["classes"]
    )
    return training.device_log_training_set(
        inputs["sensor_reads"], people_counts, inputs["rooms"]
    )


def room_training_sets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build an independent training set per room, so overlapping sessions share readings."""
    return training.room_training_sets(*load_recordings(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows after each stage of the training set pipeline to show where data is dropped."""
    return training.TrainingSetPipeline(
        *load_recordings(spark, data_dir)
    ).stage_counts()


def serving_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the model features for every room from CO2 readings only."""
    return changes.serving_features(*load_recordings(spark, data_dir))


def latest_features(
    spark: SparkSession, data_dir: DataDir, room_id: int | None = None
) -> DataFrame:
    """Return the features used for each room's current estimate, to debug unexpected predictions."""
    return newest.latest_features(*load_recordings(spark, data_dir, room_id))


def clock_time_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute CO2 changes over 30, 60, 300 and 900 elapsed seconds, robust to gaps and resent readings."""
    readings = labels.room_co2_readings(*load_recordings(spark, data_dir))
    return clock_changes.clock_time_changes(readings)


def nearest_head_count(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Label each CO2 reading with the nearest head count from any camera."""
    return labels.nearest_head_count(*read_tables(spark, data_dir, "measurements"))


def label_within_tolerance(
    spark: SparkSession,
    data_dir: DataDir,
    tolerance: timedelta = labels.LABEL_TOLERANCE,
) -> DataFrame:
    """Label each room's CO2 readings with its camera's nearest head count, if within the tolerance."""
    measurements, rooms = load_recordings(spark, data_dir)
    readings = labels.room_co2_readings(measurements, rooms)
    return labels.label_within_tolerance(readings, head_counts(measurements), tolerance)


def update_features(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write the feature table, then merge in the changes from new and late-arriving messages."""
    inputs = InputCatalog(spark, data_dir)
    output = output or new_scratch_path(spark, "update_features")
    store = MeasurementStore(spark, output)
    feature_store = FeatureStore(store, inputs["rooms"], output)
    store.seed(inputs["measurements"])
    feature_store.catch_up()
    store.merge(inputs["messages"])
    feature_store.catch_up()
    return feature_store.features.read()
