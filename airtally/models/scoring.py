"""Run network inference on feature rows, one Arrow batch at a time."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from airtally.features.changes import FEATURES
from airtally.models.network import Network
from airtally.operators.series import Series

ROOM_ESTIMATE = "predicted_occupancy_room_specific"
GENERAL_ESTIMATE = "predicted_occupancy_general"


def feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the features as an array of shape (n_rows, 11), with NaN for null."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in FEATURES]
    )


def score(
    df: DataFrame, networks: Mapping[str, Network], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and one prediction column per named network, without a shuffle."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_matrix(batch)
            estimates = {
                name: network.predict(features) for name, network in networks.items()
            }
            yield _with_estimates(batch.select(keep_cols), estimates)

    input_df = df.select(*dict.fromkeys([*keep_cols, *FEATURES]))
    return input_df.mapInArrow(
        predict_batches, _scored_schema(df, keep_cols, list(networks))
    )


def with_models(df: DataFrame, series: Series, models: DataFrame) -> DataFrame:
    """Add each room's model as an extra row in each of the room's slices in `series`.

    `models` has `room_id`, `parameters`, `mean` and `scale`. It grows with the number of rooms, so it is
    not broadcast, and a join would duplicate 27 kB on every reading. A model row is null in all other
    columns, so it sorts first within its slice.
    """
    replicated_models = series.to_every_slice(
        models.select("room_id", *Network._fields)
    )
    return series.locate(df).unionByName(replicated_models, allowMissingColumns=True)


def score_by_room(
    df: DataFrame,
    series: Series,
    models: DataFrame,
    general: Network | None,
    keep_cols: Sequence[str],
    shared_scaling: bool = False,
) -> DataFrame:
    """Return `keep_cols` with `ROOM_ESTIMATE` and `GENERAL_ESTIMATE`, each null if its network is missing.

    With `shared_scaling`, the general network uses the room's scaling instead of its own.
    """
    # Repartition by a hash rather than the plain columns. If both sides of the union are already partitioned
    # by those columns, Spark skips the shuffle and may then coalesce their partitions differently.
    partitioned_df = with_models(df, series, models).repartition(
        xxhash64(*series.groups)
    )
    sorted_df = partitioned_df.sortWithinPartitions("room_id", col("mean").isNull())
    return score_partitioned_rows(sorted_df, general, keep_cols, shared_scaling)


def score_partitioned_rows(
    df: DataFrame,
    general: Network | None,
    keep_cols: Sequence[str],
    shared_scaling: bool = False,
) -> DataFrame:
    """Like `score_by_room` but without the shuffle, for `with_models` output just sorted by a window."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_room = None
        networks = {}
        has_model = False
        for batch in batches:
            features = feature_matrix(batch)
            room_ids = batch["room_id"].to_numpy()
            estimates = {
                name: np.full(len(batch), np.nan)
                for name in (ROOM_ESTIMATE, GENERAL_ESTIMATE)
            }
            is_reading = batch["model"].value_lengths().to_numpy() == 0
            for start, stop in pairwise(
                [0, *np.flatnonzero(room_ids[1:] != room_ids[:-1]) + 1, len(batch)]
            ):
                if room_ids[start] != current_room:
                    current_room = room_ids[start]
                    has_model = not is_reading[start]
                    networks = _build_room_networks(
                        batch["model"][start], general, shared_scaling
                    )
                if not has_model and not is_reading[start:stop].all():
                    raise ValueError(
                        f"The model of room {current_room} did not arrive before its readings."
                    )
                for name, network in networks.items():
                    estimates[name][start:stop] = network.predict(features[start:stop])
            yield _with_estimates(batch.select(keep_cols), estimates).filter(is_reading)

    # Long runs of null arrays take Spark quadratic time to convert to Arrow; empty arrays do not.
    model_col = expr(
        "coalesce(mean || scale || parameters, mean || scale, array()) AS model"
    )
    input_df = df.select(*dict.fromkeys(["room_id", *keep_cols, *FEATURES]), model_col)
    return input_df.mapInArrow(
        predict_batches,
        _scored_schema(df, keep_cols, [ROOM_ESTIMATE, GENERAL_ESTIMATE]),
    )


def _build_room_networks(
    model: pa.ListScalar, general: Network | None, shared_scaling: bool
) -> dict[str, Network]:
    """Build a room's networks from the mean, scale and parameters in its first row."""
    mean, scale, parameters = np.split(
        model.values.to_numpy(), [len(FEATURES), 2 * len(FEATURES)]
    )
    networks = (
        {ROOM_ESTIMATE: Network(parameters, mean, scale)} if parameters.size else {}
    )
    if general:
        networks[GENERAL_ESTIMATE] = (
            Network(general.parameters, mean, scale) if shared_scaling else general
        )
    return networks


def _with_estimates(
    batch: pa.RecordBatch, estimates: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    for name, values in estimates.items():
        batch = batch.append_column(name, pa.array(values, mask=np.isnan(values)))
    return batch


def _scored_schema(
    df: DataFrame, keep_cols: Sequence[str], estimate_cols: Sequence[str]
) -> StructType:
    passthrough_fields = [
        StructField(name, df.schema[name].dataType) for name in keep_cols
    ]
    return StructType(
        passthrough_fields + [StructField(name, DoubleType()) for name in estimate_cols]
    )
