"""Data volume and data quality reports per device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from airtally.functions.times import seconds_between
from airtally.functions.topics import CO2
from airtally.ingest.readings import clean_readings, filter_timestamped, with_reading
from airtally.operators.intervals import anti_join_intervals
from airtally.operators.series import Series
from airtally.rooms.sessions import sessions_by_role
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged

SPIKE_PPM = 200.0
STUCK_READINGS = 30
MEDIAN_NEIGHBOURS = 5

# These give a quantile rank error of 0.1 percent and a distinct-count standard error below 1 percent.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14
_DEVICE_DAY = ("type", "device_id", "day")


def daily_health(measurements: DataFrame) -> DataFrame:
    """Count stored, unusable, duplicate-timestamp and late rows per device and day, with the longest gap."""
    timestamped = filter_timestamped(measurements).withColumn("day", _day())
    event_time = col("datetime")
    flagged = with_reading(timestamped, "unusable").withColumn(
        "unusable", isnull("unusable")
    )
    lagged = Series.of(timestamped, _DEVICE_DAY, TIME_ORDER).shifted(
        flagged, {"previous": ("datetime", 1)}
    )
    by_arrival = Series.of(timestamped, _DEVICE_DAY, ["measurement_id"])
    return (
        by_arrival.running(lagged, maxima={"newest_so_far": event_time})
        .groupBy(*_DEVICE_DAY)
        .agg(
            count("*").alias("stored_rows"),
            count_if("unusable").alias("unusable_rows"),
            count_if(event_time == col("previous")).alias("repeated_times"),
            count_if(event_time < col("newest_so_far")).alias("late_rows"),
            F.max(seconds_between(col("previous"), event_time)).alias(
                "longest_gap_seconds"
            ),
        )
    )


def unassigned_readings(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Summarise the clean readings that match no room session, per device and day."""
    role_sessions = sessions_by_role(rooms)
    unmatched = anti_join_intervals(
        clean_readings(measurements), role_sessions, ["type", "device_id"], "datetime"
    )
    return unmatched.groupBy("type", "device_id", _day()).agg(
        count("*").alias("readings"),
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
    )


def sensor_faults(
    measurements: DataFrame,
    spike_ppm: float = SPIKE_PPM,
    stuck_readings: int = STUCK_READINGS,
) -> DataFrame:
    """Return CO2 readings that are far from the rolling median or part of a long run of identical values."""
    readings = clean_readings(measurements, CO2).drop("type")
    series = Series.of(filter_timestamped(measurements, CO2), ["device_id"], TIME_ORDER)
    # Pad each slice with enough rows on both sides to tell whether a run reaches `stuck_readings`.
    padding = max(MEDIAN_NEIGHBOURS, stuck_readings - 1)
    window, reading = series.window, col("reading")
    neighbours = [
        lag(reading, offset).over(window) if offset else reading
        for offset in range(-MEDIAN_NEIGHBOURS, MEDIAN_NEIGHBOURS + 1)
    ]
    run_id = count_if(reading != lag(reading).over(window)).over(window)
    run_length = count("*").over(Window.partitionBy(*series.groups, "run"))
    # Neighbours beyond either end of a series are null, and the descending sort puts nulls last.
    non_null_count = expr(
        " + ".join(f"int(around[{i}] IS NOT NULL)" for i in range(len(neighbours)))
    )
    median = expr("(around[int((present - 1) / 2)] + around[int(present / 2)]) / 2")
    flagged = (
        series.dealt(series.pad(readings, padding, padding))
        .withColumns(
            {"around": sort_array(array(*neighbours), asc=False), "run": run_id}
        )
        .withColumn("present", non_null_count)
        .withColumn("local_median", median)
        .withColumn("spike", F.abs(reading - col("local_median")) > spike_ppm)
        .withColumn("stuck", run_length >= stuck_readings)
    )
    faults = series.unpad(flagged).filter("spike OR stuck")
    return faults.select(*readings.columns, "local_median", "spike", "stuck")


def co2_quantiles(measurements: DataFrame) -> DataFrame:
    """Estimate each sensor's 5th, 50th and 95th CO2 percentiles using bounded-size sketches."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        "reading", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        clean_readings(measurements, CO2)
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def device_counts(measurements: DataFrame) -> DataFrame:
    """Estimate distinct devices per type for each day and its trailing week, using daily HLL sketches."""
    # Hash the id first: the sketch ignores empty strings, but an empty id still counts as a device.
    sketch = hll_sketch_agg(xxhash64("device_id"), _SKETCH_BITS)
    by_day = filter_timestamped(measurements).groupBy("type", _day())
    daily = by_day.agg(count("*").alias("measurements"), sketch.alias("sketch"))
    is_same_day = col("days_later") == 0
    return (
        daily.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("type", date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(is_same_day, col("measurements"))).alias("measurements"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "devices_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_week"),
        )
        .dropna(subset="measurements")
    )


def busiest_devices(measurements: DataFrame, min_share: float) -> DataFrame:
    """Return the device ids that account for at least `min_share` of all rows.

    Counts are exact, because partial aggregation before the shuffle is as cheap as a sketch.
    """
    counts = staged(
        measurements.groupBy("device_id").agg(count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(col("estimated_rows") >= min_share * col("total_rows"))


def _day() -> Column:
    return col("datetime").cast("date").alias("day")
