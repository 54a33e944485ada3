"""Standing views of topics and devices."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, try_divide, when

from airtally.functions.times import (
    time_bucket_index,
    interval_literal,
    seconds_between,
)
from airtally.functions.topics import DISPLAY_TOPIC, is_subscribed
from airtally.ingest.readings import (
    ACTIVE_DEVICE_LOOKBACK,
    is_recent,
    filter_timestamped,
    with_reading,
)
from airtally.operators.pruning import filter_by_keys
from airtally.sources.scratch import cached
from airtally.sources.tables import DELETED, Table

DEVICE_KEY = ["type", "device_id"]
PERIOD_KEY = [*DEVICE_KEY, "started_at"]


def display_text(payload: Column) -> Column:
    """The line that the CO2 display makes of a payload."""
    return concat(lit("CO2: "), payload, lit(" ppm"))


def last_values(messages: DataFrame) -> DataFrame:
    """The last message on each topic, and the line that the CO2 display shows for it."""
    is_displayed = is_subscribed(col("topic"), DISPLAY_TOPIC)
    shown = display_text(col("last.payload"))
    return (
        messages.dropna(subset="topic")
        .groupBy("topic")
        .agg(F.max(struct("message_id", "payload")).alias("last"))
        .select("topic", "last.*", when(is_displayed, shown).alias("display_text"))
    )


def device_totals(measurements: DataFrame) -> DataFrame:
    """Each device's count, sum of numbers, and first and last time. As a stream, those that changed."""
    parsed = with_reading(measurements.dropna(subset="datetime"), "number")
    return parsed.groupBy(*DEVICE_KEY).agg(
        count("*").alias("measurements"),
        count("number").alias("numbers"),
        F.sum("number").alias("total"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def device_list(devices: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The rows of `device_totals` with `mean_value`, and `active` as of a time or of the newest row."""
    as_of = as_of or devices.agg(F.max("last_seen")).first()[0] or datetime.max
    mean_value = try_divide("total", "numbers").alias("mean_value")
    active = is_recent(col("last_seen"), as_of).alias("active")
    return devices.select(
        *DEVICE_KEY, "measurements", mean_value, "first_seen", "last_seen", active
    )


def record_uptime(
    periods: Table,
    batch: DataFrame,
    batch_number: int,
    max_gap: timedelta = ACTIVE_DEVICE_LOOKBACK,
) -> None:
    """Merge a batch of measurements into the stored periods of activity.

    Rows in one cell of length `max_gap` always share a period, so the batch shrinks to one row per
    cell before anything is sorted. However fast a device sends, its window stays that small.
    """
    if periods.has_reached(batch_number):
        return
    pieces = (
        filter_timestamped(batch)
        .groupBy(*DEVICE_KEY, time_bucket_index(col("datetime"), max_gap).alias("cell"))
        .agg(
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("ended_at"),
            count("*").alias("measurements"),
        )
        .drop("cell")
    )
    if not periods.version():
        periods.replace(_merge_periods(pieces, max_gap), batch_number)
        return
    with cached(pieces):
        before = filter_by_keys(periods.read(), pieces, "device_id").join(
            pieces, DEVICE_KEY, "left_semi"
        )
        after = _merge_periods(
            pieces.unionByName(before.select(*pieces.columns)), max_gap
        )
        swallowed = before.join(after, PERIOD_KEY, "left_anti").withColumn(
            DELETED, lit(True)
        )
        changed = after.subtract(before).withColumn(DELETED, lit(False))
        periods.upsert(changed.unionByName(swallowed), batch_number)


def _merge_periods(pieces: DataFrame, max_gap: timedelta) -> DataFrame:
    in_order = Window.partitionBy(*DEVICE_KEY).orderBy("started_at")
    heard_until = F.max("ended_at").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    begins = when(
        col("started_at") <= col("heard_until") + interval_literal(max_gap), 0
    ).otherwise(1)
    outage = when(begins == 1, seconds_between(col("heard_until"), col("started_at")))
    return (
        pieces.withColumn("heard_until", heard_until)
        .withColumn("period", F.sum(begins).over(in_order))
        .groupBy(*DEVICE_KEY, "period")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("measurements").alias("measurements"),
            F.max(outage).alias("outage_before_seconds"),
        )
        .drop("period")
    )
