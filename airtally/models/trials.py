"""Short trial runs of the training jobs, to check that models can learn from a site's data before a full run.

Trials use all rows but few epochs, and write to a new directory so that no model in use is overwritten.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.models import queries
from airtally.sources.inputs import DataDir

EPOCHS = 3

# Room models need more epochs: a room has few rows, so each epoch is only a few training steps.
ROOM_EPOCHS = 20


def train_general_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run `queries.train_general_model` with fewer epochs."""
    return queries.train_general_model(spark, data_dir, epochs=EPOCHS)


def train_room_models(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run `queries.train_room_models` with fewer epochs."""
    return queries.train_room_models(spark, data_dir, epochs=ROOM_EPOCHS)


def fine_tune_room_models(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run `queries.fine_tune_room_models` with fewer epochs."""
    return queries.fine_tune_room_models(spark, data_dir, epochs=ROOM_EPOCHS)


def retrain_and_predict(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run `queries.retrain_and_predict` with fewer epochs."""
    return queries.retrain_and_predict(spark, data_dir, epochs=ROOM_EPOCHS)


def forward_validation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run `queries.forward_validation` with fewer epochs."""
    return queries.forward_validation(spark, data_dir, epochs=EPOCHS)


def unseen_room_validation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run `queries.unseen_room_validation` with fewer epochs."""
    return queries.unseen_room_validation(spark, data_dir, epochs=EPOCHS)


def tune_general_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run `queries.tune_general_model` with fewer epochs."""
    return queries.tune_general_model(spark, data_dir, epochs=EPOCHS)
