"""Model features: the CO2 reading, the room size and lag-based CO2 changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag

from airtally.operators.series import Series
from airtally.rooms.slices import sensor_series
from airtally.sources.schemas import TIME_ORDER
from airtally.sources.scratch import staged

# Lag in rows for each change feature. The column names assume one reading every ten seconds.
LAG_OFFSETS = {
    "co2_change_30s": 3,
    "co2_change_60s": 6,
    "co2_change_300s": 30,
    "co2_change_900s": 90,
}
WARM_UP_ROWS = max(LAG_OFFSETS.values())
# Temporary columns that hold the lagged CO2 value for each change feature.
LAG_COLUMNS = {name: f"_{name}" for name in LAG_OFFSETS}
# SQL to derive each relative change from the other features, and to null out values that match the derived one.
_RELATIVE_CHANGE_EXPRS = {
    f"{name}_rel": f"try_divide({name}, co2_value - {name})" for name in LAG_OFFSETS
}
NULL_IF_DERIVABLE_EXPRS = {
    name: f"nullif({name}, {expr})" for name, expr in _RELATIVE_CHANGE_EXPRS.items()
}

# Input columns for all models, in the order that saved models expect.
FEATURES = (
    "co2_value",
    "m3",
    "m2",
    *LAG_OFFSETS,
    *(f"{name}_rel" for name in LAG_OFFSETS),
)
LABEL = "camera_value"
SERVING_COLUMNS = ("room_id", "measurement_id", "datetime", *FEATURES)


def partition_by_room(df: DataFrame) -> Series:
    """Return a `Series` partitioned by room and ordered by time."""
    return Series.of(df, ["room_id"], TIME_ORDER)


def with_co2_changes(df: DataFrame, series: Series) -> DataFrame:
    """Add the absolute and relative changes in `co2_value` over `series`."""
    return with_co2_changes_from_padded(
        series.dealt(series.pad(df, before=WARM_UP_ROWS)), series
    )


def with_co2_changes_from_padded(padded: DataFrame, series: Series) -> DataFrame:
    """Like `with_co2_changes`, for input that is already padded by `WARM_UP_ROWS`."""
    window = series.window
    lags = {
        LAG_COLUMNS[name]: lag("co2_value", offset).over(window)
        for name, offset in LAG_OFFSETS.items()
    }
    return series.unpad(with_co2_changes_from_lags(padded.withColumns(lags)))


def with_co2_changes_from_lags(df: DataFrame) -> DataFrame:
    """Replace the `LAG_COLUMNS` with the absolute and relative changes from each lag to `co2_value`."""
    return df.selectExpr(
        *(name for name in df.columns if name not in LAG_COLUMNS.values()),
        *(f"co2_value - {lag_col} AS {name}" for name, lag_col in LAG_COLUMNS.items()),
        *(
            f"try_divide(co2_value - {lag_col}, {lag_col}) AS {name}_rel"
            for name, lag_col in LAG_COLUMNS.items()
        ),
    )


def has_all_features() -> Column:
    """Return whether every feature column is non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def stage_features(df: DataFrame) -> DataFrame:
    """Stage complete feature rows. Relative changes compress poorly, so derivable ones are recomputed on read."""
    stored = staged(
        df.withColumns(
            {name: F.expr(expr) for name, expr in NULL_IF_DERIVABLE_EXPRS.items()}
        )
    )
    return stored.withColumns(
        {
            name: coalesce(name, F.expr(expr))
            for name, expr in _RELATIVE_CHANGE_EXPRS.items()
        }
    )


def serving_features(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute each room's features from its CO2 sensor only, dropping rows with null features."""
    readings = sensor_series(measurements, rooms)
    return (
        with_co2_changes(readings, partition_by_room(readings))
        .filter(has_all_features())
        .select(*SERVING_COLUMNS)
    )
