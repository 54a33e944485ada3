"""Room sessions as time intervals, with detection of overlaps and shared devices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from airtally.functions.times import (
    MICROSECOND,
    time_bucket_start,
    interval_literal,
    time_of_day,
)
from airtally.functions.topics import CAMERA, CO2
from airtally.operators.components import connected_components
from airtally.operators.intervals import join_intervals, valid_intervals
from airtally.operators.salting import join_salted, look_up, with_salt, collect_salts
from airtally.sources.scratch import staged

DEVICE_COLUMNS = {CO2: "co2_device_uuid", CAMERA: "camera_device_uuid"}


def select_room(rooms: DataFrame, room_id: int | None) -> DataFrame:
    """Filter to `room_id`, or return all rooms if it is None. An unknown id gives an empty result."""
    return rooms if room_id is None else rooms.filter(col("room_id") == room_id)


def sessions(rooms: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `room_id`, `start`, `end` and the given columns, in the schema that interval joins expect."""
    start = col("start_measurements")
    end = col("end_measurements")
    return rooms.select("room_id", start.alias("start"), end.alias("end"), *columns)


def sessions_for_device_type(
    rooms: DataFrame, device_type: str, *columns: Column | str
) -> DataFrame:
    """Return each room's session with the `device_id` of its device of the given type."""
    return sessions(
        rooms, col(DEVICE_COLUMNS[device_type]).alias("device_id"), *columns
    )


def sessions_by_role(rooms: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each room's session into a sensor row and a camera row, each with `type` and `device_id`."""
    roles = [
        struct(lit(device_type).alias("type"), col(column).alias("device_id"))
        for device_type, column in DEVICE_COLUMNS.items()
    ]
    return sessions(rooms, inline(array(*roles)), *columns)


def sessions_by_device(rooms: DataFrame) -> DataFrame:
    """Explode each room's session into one row per distinct `device_id`, regardless of role."""
    device_ids = array_distinct(array(*DEVICE_COLUMNS.values()))
    return sessions(rooms, explode(device_ids).alias("device_id"))


def clip_to_time_buckets(
    rooms: DataFrame, buckets: DataFrame, width: timedelta
) -> DataFrame:
    """Return one row of `rooms` per `room_id` and `cell`, with the session clipped to that time bucket."""
    bucket_start = time_bucket_start(col("cell"), width)
    return rooms.join(buckets, "room_id").withColumns(
        {
            "start_measurements": greatest("start_measurements", bucket_start),
            "end_measurements": least(
                "end_measurements", bucket_start + interval_literal(width - MICROSECOND)
            ),
        }
    )


def room_directory(rooms: DataFrame) -> DataFrame:
    """Return each room's display label and its session bounds, split into date and time form fields."""
    label = concat(
        col("room_id").cast("string"), lit(" - "), coalesce("room_name", lit(""))
    )
    bounds = []
    for prefix in ("start", "end"):
        bound = col(f"{prefix}_measurements")
        bounds += [
            bound.cast("date").alias(f"{prefix}_date"),
            time_of_day(bound).alias(f"{prefix}_time"),
        ]
    return rooms.select("room_id", label.alias("label"), *bounds)


def overlapping_sessions(rooms: DataFrame) -> DataFrame:
    """Find pairs of rooms that use the same device at the same time.

    Two sessions overlap exactly when the later one starts within the other. An interval join of start
    times to sessions finds those pairs without comparing all of a device's sessions pairwise.
    """
    intervals = valid_intervals(sessions_by_device(rooms), ["device_id"])
    later = intervals.withColumnsRenamed(
        {"room_id": "later_id", "start": "later_start", "end": "later_end"}
    )
    pairs = join_intervals(later, intervals, ["device_id"], "later_start")
    return pairs.filter("start < later_start OR room_id < later_id").select(
        least("room_id", "later_id").alias("room_a"),
        greatest("room_id", "later_id").alias("room_b"),
        "device_id",
        col("later_start").alias("overlap_start"),
        least("end", "later_end").alias("overlap_end"),
    )


def linked_rooms(rooms: DataFrame) -> DataFrame:
    """Group rooms into connected components by shared devices.

    Devices are the nodes of the graph, and each room is an edge between its sensor and its camera.
    """
    sensor, camera = DEVICE_COLUMNS.values()
    edges = rooms.select(
        "room_id",
        coalesce(sensor, camera).alias("node"),
        coalesce(camera, sensor).alias("other"),
    )
    components = connected_components(
        edges.dropna(subset="node").select("node", "other")
    )
    salted_rooms = staged(
        with_salt(look_up(edges, components, "node", "room_id"), "room_id")
    )
    groups = salted_rooms.groupBy("component").agg(
        F.min("room_id").alias("group_id"),
        count("*").alias("group_rooms"),
        collect_salts(),
    )
    device_counts = components.groupBy("component").agg(
        count("*").alias("group_devices")
    )
    linked = join_salted(
        salted_rooms, groups.join(device_counts, "component"), "component"
    )
    without_devices = edges.filter(col("node").isNull()).selectExpr(
        "room_id", "room_id AS group_id", "1L AS group_rooms", "0L AS group_devices"
    )
    return linked.select(*without_devices.columns).unionByName(without_devices)
