"""Diagnostics for evaluating the saved models against the measurements."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from airtally.features.changes import FEATURES, LABEL
from airtally.models.network import Network
from airtally.models.occupancy import Estimator
from airtally.models.scaling import standardize, with_scaling
from airtally.models.scoring import (
    GENERAL_ESTIMATE,
    ROOM_ESTIMATE,
    feature_matrix,
    score,
    score_by_room,
)
from airtally.operators.salting import top_n_per_key, join_broadcast_or_salted
from airtally.operators.series import Series

OUTLIER_DEVIATIONS = 3


def compare_models(
    training_sets: DataFrame, series: Series, estimator: Estimator
) -> DataFrame:
    """Compare the MSE and bias of the room model and the general model for each room."""
    passthrough_cols = ["room_id", LABEL]
    scored = score_by_room(
        training_sets,
        series,
        estimator.room_models,
        estimator.general,
        passthrough_cols,
    )
    room_error = col(ROOM_ESTIMATE) - col(LABEL)
    general_error = col(GENERAL_ESTIMATE) - col(LABEL)
    metrics = scored.groupBy("room_id").agg(
        count("*").alias("labelled_rows"),
        avg(room_error * room_error).alias("mse_room"),
        avg(general_error * general_error).alias("mse_general"),
        avg(room_error).alias("bias_room"),
        avg(general_error).alias("bias_general"),
    )
    return metrics.withColumn(
        "better_model", expr("IF(mse_room < mse_general, 'room', 'general')")
    )


def worst_predictions(
    training_sets: DataFrame, general_model: Network, top_n: int
) -> DataFrame:
    """Return the `top_n` readings per room by absolute error. Each task prunes its rows before the shuffle."""
    passthrough_cols = ["measurement_id", "datetime", "actual"]
    labelled = training_sets.withColumnRenamed(LABEL, "actual")
    scored = score(
        labelled, {"predicted": general_model}, ["room_id", *passthrough_cols]
    )
    abs_error = F.round(F.abs(col("predicted") - col("actual")), 6)
    top_errors = top_n_per_key(
        scored, "room_id", [abs_error.desc(), "measurement_id"], top_n
    )
    return top_errors.select("room_id", "position", *passthrough_cols, "predicted")


def feature_importance(training_set: DataFrame, general_model: Network) -> DataFrame:
    """Compute the baseline MSE and, for each feature, the MSE with that feature replaced by its mean."""

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels = feature_matrix(batch), batch[LABEL].to_numpy()
            # The first mask is the unmasked baseline; each of the others masks one feature.
            masks = np.eye(len(FEATURES) + 1, len(FEATURES), -1, dtype=bool)
            errors = (
                general_model.predict(np.where(mask, general_model.mean, features))
                - labels
                for mask in masks
            )
            baseline_sse, *masked_sses = (error @ error for error in errors)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feature": name,
                        "row_count": len(labels),
                        "baseline": baseline_sse,
                        "masked": sse,
                    }
                    for name, sse in zip(FEATURES, masked_sses)
                ]
            )

    schema = "feature string, row_count bigint, baseline double, masked double"
    partial_sums = training_set.select(*FEATURES, LABEL).mapInArrow(
        sum_squared_errors, schema
    )
    return partial_sums.groupBy("feature").agg(
        expr("sum(baseline) / sum(row_count) AS baseline_mse"),
        expr("sum(masked) / sum(row_count) AS masked_mse"),
    )


def feature_drift(features: DataFrame, general_model: Network) -> DataFrame:
    """Compute z-score statistics per day and feature, relative to the model's training data."""

    def drift_metrics(name: str) -> Column:
        z = col(name)
        # Rounding is slow, so it only runs on the few values that pass the unrounded check.
        is_outlier = (F.abs(z) > OUTLIER_DEVIATIONS) & (
            F.round(F.abs(z), 6) > OUTLIER_DEVIATIONS
        )
        return struct(
            avg(z).alias("mean_z"),
            sqrt(avg(z * z)).alias("rms_z"),
            count_if(is_outlier).alias("outliers"),
        ).alias(name)

    return (
        standardize(with_scaling(features, general_model.mean, general_model.scale))
        .groupBy(col("datetime").cast("date").alias("day"))
        .agg(count("*").alias("row_count"), *map(drift_metrics, FEATURES))
        .unpivot(["day", "row_count"], list(FEATURES), "feature", "figures")
        .select("day", "feature", "row_count", "figures.*")
    )


def audit_models(
    training_sets: DataFrame, rooms: DataFrame, room_models: DataFrame
) -> DataFrame:
    """Classify each room model as current, stale, missing or orphaned (its room no longer exists)."""
    saved_models = room_models.select("room_id", "saved_at")
    is_new = expr("saved_at IS NULL OR datetime > saved_at")
    counts = (
        join_broadcast_or_salted(
            training_sets, saved_models, "room_id", "measurement_id", "left"
        )
        .groupBy("room_id")
        .agg(count("*").alias("labelled_rows"), count_if(is_new).alias("new_rows"))
    )
    status = (
        when(col("is_room").isNull(), "orphan")
        .when(col("saved_at").isNull(), "missing")
        .when(col("new_rows") > 0, "stale")
        .otherwise("current")
    )
    return (
        rooms.select("room_id", lit(True).alias("is_room"))
        .join(counts, "room_id", "left")
        .join(saved_models, "room_id", "full")
        .fillna(0, ["labelled_rows", "new_rows"])
        .select(
            "room_id", "saved_at", "labelled_rows", "new_rows", status.alias("status")
        )
    )
