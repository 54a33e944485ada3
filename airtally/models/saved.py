"""Save and load networks as table rows.

A saved model has nested `layers`. Jobs flatten them into a single `parameters` array, which allows
zero-copy conversion from Arrow to NumPy.
"""

from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from airtally.functions.times import timestamp_literal
from airtally.models.network import LAYER_SIZES, Network
from airtally.sources.tables import Table

GENERAL_KEY = "general"


def flatten_layers(models: DataFrame) -> DataFrame:
    """Replace the nested `layers` column with a flat `parameters` array."""
    layer_exprs = (
        f"flatten(layers[{i}].weights), layers[{i}].bias"
        for i in range(len(LAYER_SIZES) - 1)
    )
    return models.withColumn(
        "parameters", expr(f"concat({', '.join(layer_exprs)})")
    ).drop("layers")


def network_from_row(row: Row) -> Network:
    """Build a network from a row with `parameters`, `mean` and `scale`."""
    return Network(*(np.array(row[name], np.float64) for name in Network._fields))


def load_general(general_model: DataFrame) -> Network:
    """Load the network from a general model table, which must contain exactly one row."""
    models = flatten_layers(general_model).select(*Network._fields).take(2)
    if len(models) != 1:
        raise ValueError("The general model table must hold exactly one model.")
    return network_from_row(models[0])


def save_general(fitted_df: DataFrame, model_dir: str) -> Network:
    """Overwrite the `general_model` table in `model_dir` and return the network read back from it."""
    model = _to_storage_format(fitted_df, lit(GENERAL_KEY).alias("model_key"))
    return load_general(
        Table(fitted_df.sparkSession, f"{model_dir}/general_model")
        .replace(model)
        .read()
    )


def room_model_table(spark: SparkSession, model_dir: str) -> Table:
    """Return the `room_models` table, keyed by `room_id`."""
    return Table(spark, f"{model_dir}/room_models", ["room_id"])


def keep_newest(table: Table, models: DataFrame) -> None:
    """Upsert `models`, keeping the latest `saved_at` per key regardless of arrival order.

    A model timestamped from its data can have the same `saved_at` as the one it replaces, so the incoming
    model wins ties with the stored one. Ties within one call are broken by a hash of the model.
    """
    candidates = models.withColumn("is_stored", lit(False))
    if table.version():
        existing_df = (
            table.read().join(models, table.key, "left_semi").select(models.columns)
        )
        candidates = candidates.unionByName(
            existing_df.withColumn("is_stored", lit(True))
        )
    order_by = desc("saved_at"), "is_stored", xxhash64(*models.columns)
    recency_rank = row_number().over(Window.partitionBy(*table.key).orderBy(*order_by))
    table.upsert(
        candidates.withColumn("age", recency_rank)
        .filter("age = 1")
        .select(models.columns)
    )


def save_room_models(fitted_df: DataFrame, model_dir: str) -> DataFrame:
    """Upsert the fitted models into the `room_models` table and return the whole table."""
    table = room_model_table(fitted_df.sparkSession, model_dir)
    return table.upsert(
        _to_storage_format(fitted_df, col("model_id").alias("room_id"))
    ).read()


def _to_storage_format(fitted_df: DataFrame, key_col: Column) -> DataFrame:
    layers, start = [], 1
    for input_size, output_size in pairwise(LAYER_SIZES):
        bias_start = start + input_size * output_size
        row_starts = f"sequence({start}, {bias_start - 1}, {input_size})"
        weights = expr(
            f"transform({row_starts}, at -> slice(parameters, at, {input_size}))"
        )
        bias = F.slice("parameters", bias_start, output_size)
        layers.append(struct(weights.alias("weights"), bias.alias("bias")))
        start = bias_start + output_size
    if "saved_at" not in fitted_df.columns:
        fitted_df = fitted_df.withColumn(
            "saved_at", timestamp_literal(datetime.now(UTC).replace(tzinfo=None))
        )
    hyperparam_cols = "learning_rate", "dropout", "epochs", "seed"
    return fitted_df.select(
        key_col,
        "saved_at",
        array(*layers).alias("layers"),
        "mean",
        "scale",
        *hyperparam_cols,
    )
