"""Reports on how a room's CO2 level responds to occupancy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from airtally.features.changes import LABEL
from airtally.functions.times import MINUTE, time_bucket_index
from airtally.functions.topics import CAMERA, CO2
from airtally.operators.series import Series
from airtally.reports.usage import reading_of_type

STALE_PPM = 1000.0
FRESH_PPM = 800.0
MAX_LAG_MINUTES = 15

_MIN_POINTS = 3
_ROUNDING_NOISE = 1e-9
_MAX_COLLINEARITY = 0.9999


def high_co2_episodes(
    readings: DataFrame,
    open_threshold: float = STALE_PPM,
    close_threshold: float = FRESH_PPM,
) -> DataFrame:
    """Find high-CO2 episodes in `room_series` readings, with their peak CO2 and maximum head count.

    Uses hysteresis: readings between the two thresholds never change the state and are dropped first.
    After that, an episode is open if and only if the previous CO2 reading was high.
    """
    if close_threshold > open_threshold:
        raise ValueError("The closing limit must not be above the opening limit.")
    co2 = reading_of_type(CO2)
    people = reading_of_type(CAMERA)
    time = col("datetime")
    is_high = co2 > open_threshold
    is_low = co2 < close_threshold
    rows = readings.filter(people.isNotNull() | is_high | is_low).drop("device_id")
    # On timestamp ties "camera" sorts before "co2", so an episode includes a head count at its closing time.
    series = Series.of(rows, ["room_id"], ["datetime", "type", "measurement_id"])
    previous_readings = {
        "last_co2": when(
            co2.isNotNull(), struct(time, "measurement_id", is_high.alias("is_high"))
        ),
        "last_count": when(people.isNotNull(), struct(time, "reading")),
    }
    was_open = coalesce("last_co2.is_high", lit(False))
    episode_rows = series.running(
        rows, maxima=previous_readings, include_current=False
    ).filter(was_open | is_high)
    count_at_opening = when(
        col("last_count.datetime") == time, col("last_count.reading")
    )
    return (
        series.running(episode_rows, sums={"episode_no": (~was_open).cast("int")})
        .groupBy("room_id", "episode_no")
        .agg(
            F.min(time).alias("opened_at"),
            F.max(when(is_low, time)).alias("closed_at"),
            F.max(co2).alias("peak_co2"),
            F.max(greatest(people, count_at_opening)).alias("max_people"),
        )
    )


def lag_correlation(
    readings: DataFrame, max_lag_minutes: int = MAX_LAG_MINUTES
) -> DataFrame:
    """Correlate per-minute means of head count and subsequent CO2 for each room and lag."""
    # The mean of identical values must be exact, or rounding error would break the constant-series check.
    mean = when(_varies("reading"), avg("reading")).otherwise(F.min("reading"))
    minute = time_bucket_index(col("datetime"), MINUTE).alias("minute")
    co2, people = (
        readings.filter(col("type") == reading_type)
        .groupBy("room_id", minute)
        .agg(mean.alias(reading_type))
        for reading_type in (CO2, CAMERA)
    )
    lagged = people.withColumn(
        "lag_minutes", explode(lit(list(range(max_lag_minutes + 1))))
    )
    lagged = lagged.withColumn("minute", col("minute") + col("lag_minutes"))
    correlation = try_divide(
        covar_pop(CO2, CAMERA), stddev_pop(CO2) * stddev_pop(CAMERA)
    )
    is_defined = (count("*") >= _MIN_POINTS) & _varies(CO2) & _varies(CAMERA)
    return (
        lagged.join(co2, ["room_id", "minute"])
        .groupBy("room_id", "lag_minutes")
        .agg(
            count("*").alias("pairs"),
            when(is_defined, _zero_if_negligible(correlation)).alias("correlation"),
        )
    )


def ventilation_fit(training_sets: DataFrame) -> DataFrame:
    """Fit a least-squares regression of five-minute CO2 change on head count and prior CO2 for each room."""
    rows = training_sets.selectExpr(
        "room_id",
        f"{LABEL} AS people",
        "co2_value - co2_change_300s AS earlier",
        "co2_change_300s AS change",
    )
    var_people = var_pop("people")
    var_co2 = var_pop("earlier")
    cov_people_co2 = covar_pop("people", "earlier")
    cov_people_change = covar_pop("people", "change")
    cov_co2_change = covar_pop("earlier", "change")
    determinant = var_people * var_co2 - cov_people_co2 * cov_people_co2
    ppm_per_person = try_divide(
        cov_people_change * var_co2 - cov_co2_change * cov_people_co2, determinant
    )
    air_exchange = try_divide(
        cov_people_change * cov_people_co2 - cov_co2_change * var_people, determinant
    )
    coefficients = {
        "intercept": avg("change")
        - ppm_per_person * avg("people")
        + air_exchange * avg("earlier"),
        "ppm_per_person": ppm_per_person,
        "air_exchange": air_exchange,
    }
    not_collinear = F.abs(cov_people_co2) <= _MAX_COLLINEARITY * sqrt(
        var_people * var_co2
    )
    is_defined = (
        (count("*") >= _MIN_POINTS)
        & _varies("people")
        & _varies("earlier")
        & not_collinear
    )
    return rows.groupBy("room_id").agg(
        count("*").alias("labelled_rows"),
        *(
            when(is_defined, _zero_if_negligible(value)).alias(name)
            for name, value in coefficients.items()
        ),
    )


def _varies(name: str) -> Column:
    return F.min(name) < F.max(name)


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _ROUNDING_NOISE, 0.0).otherwise(value)
