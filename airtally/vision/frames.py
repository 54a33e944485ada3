"""Count the objects detected in camera frames and identify expired frames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    substring_index,
    transform,
    try_element_at,
)

from airtally.functions.file_names import frame_name, name_time
from airtally.functions.literals import literal
from airtally.functions.times import interval_literal, seconds_between
from airtally.functions.topics import CAMERA, device_or_unknown
from airtally.operators.asof import Timeline
from airtally.operators.intervals import join_intervals
from airtally.operators.salting import with_group_aggregates
from airtally.rooms.sessions import sessions_for_device_type

PERSON = "person"
RETENTION = timedelta(minutes=5)

# Detector classes are embedded in the query plan as literals. Open-vocabulary detectors have a few thousand.
MAX_CLASSES = 50_000


def class_names(classes: DataFrame) -> dict[int, str]:
    """Return a mapping from class ID to class name."""
    names = dict(classes.select("class_id", "class_name").take(MAX_CLASSES + 1))
    if len(names) > MAX_CLASSES:
        raise ValueError(f"A detector may have at most {MAX_CLASSES} classes.")
    return names


def count_detected_people(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the `people` count for each frame with at least one detected person."""
    people = detections.join(
        classes.filter(col("class_name") == PERSON), "class_id", "left_semi"
    )
    return people.groupBy("frame_id").agg(count("*").alias("people"))


def with_people(frames: DataFrame, people_counts: DataFrame) -> DataFrame:
    """Add the `people` count from `count_detected_people`, defaulting to 0 for unmatched frames."""
    return frames.join(people_counts, "frame_id", "left").fillna({"people": 0})


def people_per_frame(
    frames: DataFrame, detections: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return every frame with its `people` count."""
    return with_people(frames, count_detected_people(detections, classes))


def class_histogram(
    frames: DataFrame, detections: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count `objects` for every frame and class. Zero counts are filled in after the shuffle."""
    names = class_names(classes)
    class_map = map_from_arrays(
        literal(list(names), "array<bigint>"),
        literal(list(names.values()), "array<string>"),
    )
    return (
        _counts_by_class_id(frames, detections, classes)
        .select("*", explode(class_map).alias("class_id", "class_name"))
        .select(
            "frame_id",
            "class_id",
            "class_name",
            _class_count(col("class_id")).alias("objects"),
        )
    )


def class_count_maps(
    frames: DataFrame, detections: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return a map from class name to count for each frame, summing classes that share a name."""
    ids_by_name: dict[str, list[int]] = {}
    for class_id, name in sorted(class_names(classes).items()):
        ids_by_name.setdefault(name, []).append(class_id)
    totals = transform(
        literal(list(ids_by_name.values()), "array<array<bigint>>"),
        lambda ids: aggregate(
            ids, expr("0L"), lambda total, class_id: total + _class_count(class_id)
        ),
    )
    counts_by_name = map_from_arrays(
        literal(list(ids_by_name), "array<string>"), totals
    )
    return _counts_by_class_id(frames, detections, classes).select(
        "frame_id", counts_by_name.alias("objects")
    )


def join_frames_to_rooms(
    frames: DataFrame, rooms: DataFrame, *room_columns: str
) -> DataFrame:
    """Join each frame to every room whose session matches its camera and capture time."""
    return join_intervals(
        frames,
        sessions_for_device_type(rooms, CAMERA, *room_columns),
        ["device_id"],
        "captured_at",
    )


def room_objects(
    frames: DataFrame, detections: DataFrame, classes: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Return frame counts and the maximum and mean objects per frame for each room and detected class."""
    room_frames = join_frames_to_rooms(frames, rooms).select("room_id", "frame_id")
    frame_totals = room_frames.groupBy("room_id").agg(count("*").alias("room_frames"))
    class_stats = (
        room_frames.join(_objects_per_class(detections, classes), "frame_id")
        .groupBy("room_id", "class_id")
        .agg(
            count("*").alias("frames_with_class"),
            F.max("objects").alias("max_objects"),
            F.sum("objects").alias("objects"),
        )
    )
    return (
        class_stats.join(frame_totals, "room_id")
        .join(classes, "class_id")
        .select(
            "room_id",
            "class_id",
            "class_name",
            "room_frames",
            "frames_with_class",
            "max_objects",
            (col("objects") / col("room_frames")).alias("mean_objects"),
        )
    )


def misnamed_frames(frames: DataFrame) -> DataFrame:
    """Return frames whose file name does not match `captured_at`, with the expected name and capture delay."""
    file_name = substring_index("path", "/", -1)
    captured_at = col("captured_at")
    expected_name = frame_name(captured_at, substring_index(file_name, ".", -1))
    return frames.filter(file_name != expected_name).withColumns(
        {
            "expected_name": expected_name,
            "seconds_after_name": seconds_between(name_time(file_name), captured_at),
        }
    )


def expire_frames(frames: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Compute when each frame's file expires: at its camera's first capture after `retention` has elapsed."""
    frames = frames.withColumn("device_id", device_or_unknown(col("device_id")))
    deadlines = frames.withColumn(
        "at", col("captured_at") + interval_literal(retention)
    )
    captures = frames.select("device_id", "frame_id", col("captured_at").alias("at"))
    matched = Timeline.of(
        deadlines, captures, ["device_id"], ["at", "frame_id"]
    ).following("clean_up")
    expired_at = col("clean_up.at")
    return matched.select(
        "frame_id",
        "path",
        "captured_at",
        expired_at.alias("expired_at"),
        expired_at.isNotNull().alias("expired"),
    )


def with_expired(frames: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Add only the `expired` flag from `expire_frames`, which can be computed without a sort."""
    captures = frames.withColumn("camera", device_or_unknown(col("device_id")))
    captures = with_group_aggregates(
        captures, "camera", "captured_at", F.max("captured_at").alias("newest")
    )
    is_expired = col("captured_at") + interval_literal(retention) < col("newest")
    return captures.select(*frames.columns, is_expired.alias("expired"))


def _objects_per_class(detections: DataFrame, classes: DataFrame) -> DataFrame:
    valid_detections = detections.join(classes, "class_id", "left_semi")
    return valid_detections.groupBy("frame_id", "class_id").agg(
        count("*").alias("objects")
    )


def _counts_by_class_id(
    frames: DataFrame, detections: DataFrame, classes: DataFrame
) -> DataFrame:
    # A frame's map has at most one entry per class.
    count_map = map_from_entries(collect_list(struct("class_id", "objects")))
    counts_per_frame = (
        _objects_per_class(detections, classes)
        .groupBy("frame_id")
        .agg(count_map.alias("counts"))
    )
    # Force a sort-merge join: detections compress so well that Spark would underestimate the size and broadcast.
    return frames.select("frame_id").join(
        counts_per_frame.hint("merge"), "frame_id", "left"
    )


def _class_count(class_id: Column) -> Column:
    return coalesce(try_element_at("counts", class_id), lit(0))
