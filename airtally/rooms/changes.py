"""Additions, updates and deletions of rooms, submitted through a form."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from airtally.functions.times import (
    time_bucket_index,
    combine_date_time,
    interval_literal,
)
from airtally.ingest.readings import ACTIVE_DEVICE_LOOKBACK, filter_timestamped
from airtally.operators.series import Series
from airtally.rooms.sessions import DEVICE_COLUMNS

ADD, UPDATE, DELETE = "add", "update", "delete"
DEFAULT_SESSION_LENGTH = timedelta(days=1)

_DESCRIPTION_FIELDS = ("room_name", "co2_device_uuid", "camera_device_uuid", "m3", "m2")
ROOM_FIELDS = (*_DESCRIPTION_FIELDS, "start_measurements", "end_measurements")


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, each with its rejection `reason`."""
    return changes.withColumn("reason", _reject_reason()).dropna(subset="reason")


def change_events(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with the form's dates and times combined into session bounds."""
    added_at = when(_is_kind(ADD), col("changed_at"))
    start = combine_date_time(col("start_date"), col("start_time"))
    end = combine_date_time(col("end_date"), col("end_time"))
    return changes.filter(_reject_reason().isNull()).select(
        "change_id",
        "changed_at",
        "change_kind",
        "room_id",
        *_DESCRIPTION_FIELDS,
        coalesce(start, added_at).alias("start_measurements"),
        coalesce(end, added_at + interval_literal(DEFAULT_SESSION_LENGTH)).alias(
            "end_measurements"
        ),
    )


def initial_events(rooms: DataFrame) -> DataFrame:
    """Convert existing rooms to add events with a null `change_id`, which sort before all changes."""
    return rooms.select(
        lit(None).cast("long").alias("change_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(ADD).alias("change_kind"),
        "room_id",
        *ROOM_FIELDS,
    )


def replay_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the current rooms after applying the events in `change_id` order.

    No per-room sort is needed: a room's state is its first add after its last delete, or its latest
    update if that came later. Pass `change_id` in `extra_columns` to include that event's id.
    """
    event = struct("change_id", *ROOM_FIELDS)
    latest_changes = events.groupBy("room_id").agg(
        F.max(when(_is_kind(DELETE), col("change_id"))).alias("deleted_by"),
        F.max(when(_is_kind(UPDATE), event)).alias("updated"),
    )
    current_rooms = (
        events.filter(_is_kind(ADD))
        .join(latest_changes, "room_id")
        .filter("deleted_by IS NULL OR change_id > deleted_by")
        .groupBy("room_id")
        .agg(greatest(F.min(event), first("updated")).alias("room"))
    )
    return current_rooms.select(
        "room_id", *(f"room.{name}" for name in (*ROOM_FIELDS, *extra_columns))
    )


def history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the rooms, with the changes that opened and closed each version.

    `events` must already be deduplicated.
    """
    series = Series.of(events, ["room_id"], ["change_id"])
    existence = when(
        ~_is_kind(UPDATE), struct("change_id", _is_kind(ADD).alias("exists"))
    )
    with_prior_state = series.running(
        events, maxima={"before": existence}, include_current=False
    )
    existed = coalesce("before.exists", lit(False))
    effective_events = with_prior_state.filter(existed != _is_kind(ADD))
    versioned = series.running(
        effective_events, sums={"version": (~_is_kind(DELETE)).cast("int")}
    )
    with_valid_to = series.shifted(
        versioned, {"closed_by": ("change_id", -1), "valid_to": ("changed_at", -1)}
    )
    return with_valid_to.filter(~_is_kind(DELETE)).select(
        "room_id",
        col("version").cast("int"),
        *ROOM_FIELDS,
        col("change_id").alias("opened_by"),
        "closed_by",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def validate(
    changes: DataFrame,
    measurements: DataFrame,
    lookback: timedelta = ACTIVE_DEVICE_LOOKBACK,
) -> DataFrame:
    """Check that each submitted form has no negative size and both devices were active within `lookback`.

    Measurements are pre-aggregated to their first and last timestamp per `lookback`-wide time bucket.
    A lookback period spans two buckets and contains a measurement only if it contains one of those timestamps.
    """
    device_activity = (
        filter_timestamped(measurements)
        .groupBy(
            "type",
            "device_id",
            time_bucket_index(col("datetime"), lookback).alias("cell"),
        )
        .agg(F.min("datetime").alias("first_at"), F.max("datetime").alias("last_at"))
    )
    changed_at = col("changed_at")
    bucket = time_bucket_index(col("changed_at"), lookback)
    join_keys = [
        struct(
            lit(kind).alias("type"),
            col(column).alias("device_id"),
            (bucket - offset).alias("cell"),
        )
        for kind, column in DEVICE_COLUMNS.items()
        for offset in (0, 1)
    ]
    submissions = changes.filter(_is_kind(ADD, UPDATE)).select(
        "change_id",
        "room_id",
        "changed_at",
        _has_valid_sizes().alias("sizes_ok"),
        inline(array(*join_keys)),
    )
    in_lookback = (col("first_at") <= changed_at) & (
        col("last_at") >= changed_at - interval_literal(lookback)
    )
    active_flags = [
        (count_if(in_lookback & (col("type") == kind)) > 0).alias(f"{kind}_active")
        for kind in DEVICE_COLUMNS
    ]
    return (
        submissions.join(device_activity, ["type", "device_id", "cell"], "left")
        .groupBy("change_id", "room_id", "sizes_ok")
        .agg(*active_flags)
        .withColumn("valid", expr("sizes_ok AND co2_active AND camera_active"))
    )


def _reject_reason() -> Column:
    return (
        when(col("room_id").isNull(), "no_room_id")
        .when(~_is_kind(ADD, UPDATE, DELETE), "unknown_kind")
        .when(_is_kind(ADD, UPDATE) & ~_has_valid_sizes(), "negative_size")
    )


def _is_kind(*kinds: str) -> Column:
    return col("change_kind").isin(*kinds)


def _has_valid_sizes() -> Column:
    return coalesce(least("m3", "m2") >= 0, lit(True))
