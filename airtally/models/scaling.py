"""Standardize features to zero mean and unit population standard deviation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from airtally.features.changes import FEATURES
from airtally.functions.literals import literal


def scaling_aggregates(columns: Sequence[str] = FEATURES) -> list[Column]:
    """Return aggregate expressions for the `mean` and `scale` arrays.

    A constant column gets its value as the mean and 1 as the scale, so it standardizes to 0. Constant
    columns are detected by min and max, since a computed standard deviation can be floating-point noise.
    """
    means = ", ".join(f"IF(min({c}) < max({c}), avg({c}), min({c}))" for c in columns)
    scales = ", ".join(
        f"IF(min({c}) < max({c}) AND stddev_pop({c}) > 0, stddev_pop({c}), 1)"
        for c in columns
    )
    return [expr(f"array({means}) AS mean"), expr(f"array({scales}) AS scale")]


def fit_scaling(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Compute `mean` and `scale` over `df` as a single row, or no rows if `df` is empty."""
    stats_df = df.agg(count("*").alias("row_count"), *scaling_aggregates(columns))
    return stats_df.filter("row_count > 0").select(
        lit(list(columns)).alias("features"), "mean", "scale"
    )


def with_scaling(
    df: DataFrame, mean: Iterable[float], scale: Iterable[float]
) -> DataFrame:
    """Add `mean` and `scale` as literal array columns."""
    arrays = {"mean": list(mean), "scale": list(scale)}
    return df.withColumns(
        {name: literal(values, "array<double>") for name, values in arrays.items()}
    )


def standardize(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Standardize `columns` using each row's `mean` and `scale` arrays, then drop both arrays."""
    scaled_cols = {
        name: expr(f"({name} - mean[{i}]) / scale[{i}]")
        for i, name in enumerate(columns)
    }
    return df.withColumns(scaled_cols).drop("mean", "scale")


def apply_scaling(df: DataFrame, scaling: DataFrame) -> DataFrame:
    """Standardize `df` using the output of `fit_scaling`. Return no rows if `scaling` is empty."""
    stats = scaling.first()
    if stats is None:
        return df.filter(lit(False))
    return standardize(
        with_scaling(df, stats["mean"], stats["scale"]), stats["features"]
    )
