"""Camera queries over a directory of tables or photos."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from airtally.features.labels import LABEL_TOLERANCE
from airtally.functions.times import interval_literal
from airtally.sources.inputs import DataDir, InputCatalog, read_tables
from airtally.sources.scratch import (
    cached,
    new_scratch_path,
    staged,
    stage_with_metrics,
    tidy_staging,
)
from airtally.sources.tables import Table
from airtally.vision import frames
from airtally.vision.audit import compare_head_counts

log = logging.getLogger(__name__)

# A full-size depth map is 4 MB, and Spark reads up to 4,096 rows from a file per batch.
_MAPS_PER_FILE = 2
# Depth values rarely repeat, so neither dictionary encoding nor Spark's default codec compresses them.
_MAP_WRITE_OPTIONS = {
    "maxRecordsPerFile": _MAPS_PER_FILE,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}


def people_per_frame(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the people in every logged frame, including zero counts."""
    frames_df, detections, classes = read_tables(
        spark, data_dir, "frames", "detections", "classes"
    )
    return frames.people_per_frame(frames_df.drop("path"), detections, classes)


def class_histogram(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count objects for every frame and class, including zero counts."""
    return frames.class_histogram(
        *read_tables(spark, data_dir, "frames", "detections", "classes")
    )


def class_count_maps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each frame's object counts as a JSON object keyed by class name."""
    count_maps = frames.class_count_maps(
        *read_tables(spark, data_dir, "frames", "detections", "classes")
    )
    return count_maps.withColumn("objects", to_json("objects"))


def misnamed_frames(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find frames whose file name does not match their capture second, which a folder scan would misdate."""
    return frames.misnamed_frames(*read_tables(spark, data_dir, "frames"))


def room_objects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize detections by room and class: frame counts and the maximum and mean objects per frame."""
    return frames.room_objects(
        *read_tables(spark, data_dir, "frames", "detections", "classes", "rooms")
    )


def expire_frames(
    spark: SparkSession, data_dir: DataDir, retention: timedelta = frames.RETENTION
) -> DataFrame:
    """Compute when each frame's file expires. No files are deleted."""
    return frames.expire_frames(*read_tables(spark, data_dir, "frames"), retention)


def _quarantine_inputs(rows: DataFrame, path: str) -> None:
    if count := Table(rows.sparkSession, path).replace(rows).read().count():
        log.warning(
            "%d damaged inputs were skipped; they are listed in %s", count, path
        )
