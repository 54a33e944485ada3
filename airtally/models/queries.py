"""Model training, prediction and diagnostic queries over a directory of tables.

See `airtally.models.fitting.Schedule` for the options that the training queries accept.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.features.changes import (
    FEATURES,
    LABEL,
    partition_by_room,
    serving_features,
)
from airtally.features.labels import room_co2_readings
from airtally.features.training import room_training_sets, training_set
from airtally.models import baselines, diagnostics, occupancy, validation
from airtally.models.fitting import EPOCHS_PER_AVERAGE, SHARD_ROWS, Schedule
from airtally.models.network import EPOCHS, Network
from airtally.models.occupancy import Estimator
from airtally.models.saved import load_general
from airtally.models.scaling import apply_scaling, fit_scaling
from airtally.models.splits import SEED, split_at_random, subset_name, train_and_test
from airtally.plans.training import (
    build_general_model,
    build_room_models,
    renew_and_predict,
)
from airtally.rooms.recordings import load_recordings
from airtally.rooms.sessions import select_room
from airtally.session import in_small_tasks
from airtally.sources.inputs import DataDir, read_tables
from airtally.sources.scratch import new_scratch_path, staged, tidy_staging
from airtally.sources.tables import Table


def predict_occupancy(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    room_id: int | None = None,
) -> DataFrame:
    """Write the room and general model predictions for every reading, optionally for a single room."""
    estimator = _load_estimator(spark, data_dir, room_id)
    table = Table(
        spark, f"{output or new_scratch_path(spark, 'predict_occupancy')}/predictions"
    )
    return table.replace(
        estimator.predict(*load_recordings(spark, data_dir, room_id))
    ).read()


def predict_with_refitted_scaler(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict with both models, scaling each room by its own statistics instead of the saved ones."""
    return _load_estimator(spark, data_dir).predict_refitted(
        *load_recordings(spark, data_dir)
    )


def live_occupancy(
    spark: SparkSession, data_dir: DataDir, room_id: int | None = None
) -> DataFrame:
    """Return the latest CO2 value and both models' current predictions for all rooms or a single room."""
    return _load_estimator(spark, data_dir, room_id).live(
        *load_recordings(spark, data_dir, room_id)
    )


def smooth_occupancy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the trailing five-minute moving average of each room's predictions."""
    return occupancy.smooth(
        staged(
            _load_estimator(spark, data_dir).predict(*load_recordings(spark, data_dir))
        )
    )


def site_occupancy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the total occupancy of all measured rooms at five-minute intervals."""
    return occupancy.site_occupancy(
        _load_estimator(spark, data_dir).predict(*load_recordings(spark, data_dir))
    )


def evaluate_saved_models(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate each room's saved model and the general model against the camera labels."""
    tables = load_recordings(spark, data_dir)
    series = partition_by_room(room_co2_readings(*tables))
    return diagnostics.compare_models(
        room_training_sets(*tables), series, _load_estimator(spark, data_dir)
    )


def worst_predictions(
    spark: SparkSession, data_dir: DataDir, per_room: int = 20
) -> DataFrame:
    """Return each room's readings with the largest general model error against the camera labels."""
    training_df = room_training_sets(*load_recordings(spark, data_dir))
    return diagnostics.worst_predictions(
        training_df, _load_general_model(spark, data_dir), per_room
    )


def feature_importance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how the general model's error changes when each feature is ablated."""
    training_df = training_set(*load_recordings(spark, data_dir))
    return diagnostics.feature_importance(
        training_df, _load_general_model(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure daily feature drift relative to the general model's training data."""
    features_df = serving_features(*load_recordings(spark, data_dir))
    return diagnostics.feature_drift(features_df, _load_general_model(spark, data_dir))


def model_store_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List rooms with a missing or stale model, and orphaned models of deleted rooms."""
    measurements, rooms, models = read_tables(
        spark, data_dir, "measurements", "rooms", "room_models"
    )
    return diagnostics.audit_models(
        room_training_sets(measurements, rooms), rooms, models
    )


def split_train_test(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Return an exact, deterministic 80/20 train/test split of the training set."""
    ids_df = staged(
        training_set(*load_recordings(spark, data_dir)).select(
            "measurement_id", "room_id"
        )
    )
    return split_at_random(ids_df, seed).select(*ids_df.columns, subset_name())


def standardize_features(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Standardize the training set using the train split's statistics, which are saved as `scaling`."""
    split_df = split_at_random(_stored_training_set(spark, data_dir))
    table = Table(
        spark, f"{output or new_scratch_path(spark, 'standardize_features')}/scaling"
    )
    scaling = table.replace(fit_scaling(train_and_test(split_df)[0])).read()
    return apply_scaling(split_df, scaling).select(
        "measurement_id", subset_name(), *FEATURES, LABEL
    )


def train_general_model(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    epochs_per_average: int = EPOCHS_PER_AVERAGE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train, evaluate and save the general network, starting from stored measurements."""
    output = output or new_scratch_path(spark, "train_general_model")
    schedule = Schedule(epochs, seed, epochs_per_average, shard_rows)
    return build_general_model(spark, data_dir, output, schedule)


def train_room_models(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    room_id: int | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    epochs_per_average: int = EPOCHS_PER_AVERAGE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train, evaluate and save one network per room, optionally for a single room."""
    output = output or new_scratch_path(spark, "train_room_models")
    schedule = Schedule(epochs, seed, epochs_per_average, shard_rows)
    return build_room_models(spark, data_dir, output, room_id, schedule)


def fine_tune_room_models(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    room_id: int | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    epochs_per_average: int = EPOCHS_PER_AVERAGE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Fine-tune the general network for each room, so that even short sessions get a useful model."""
    output = output or new_scratch_path(spark, "fine_tune_room_models")
    schedule = Schedule(epochs, seed, epochs_per_average, shard_rows)
    return build_room_models(
        spark, data_dir, output, room_id, schedule, from_general=True
    )


def retrain_and_predict(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    epochs_per_average: int = EPOCHS_PER_AVERAGE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train the missing and stale room models, update the model store and predict from it."""
    output = output or new_scratch_path(spark, "retrain_and_predict")
    return renew_and_predict(
        spark, data_dir, output, Schedule(epochs, seed, epochs_per_average, shard_rows)
    )


@tidy_staging()
def forward_validation(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    epochs_per_average: int = EPOCHS_PER_AVERAGE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Validate the general network on a holdout from the end of each session."""
    output = output or new_scratch_path(spark, "forward_validation")
    schedule = Schedule(epochs, seed, epochs_per_average, shard_rows)
    return validation.validate_forward(
        _stored_training_set(spark, data_dir), output, schedule
    )


@tidy_staging()
def unseen_room_validation(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    epochs_per_average: int = EPOCHS_PER_AVERAGE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cross-validate the general network by room to measure how it generalizes to new sessions."""
    training_df = _stored_training_set(spark, data_dir)
    output = output or new_scratch_path(spark, "unseen_room_validation")
    schedule = Schedule(epochs, seed, epochs_per_average, shard_rows)
    return validation.validate_on_unseen_rooms(training_df, output, schedule)


@tidy_staging()
def tune_general_model(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    epochs_per_average: int = EPOCHS_PER_AVERAGE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Tune the learning rate and dropout on a validation set, and save the best network."""
    output = output or new_scratch_path(spark, "tune_general_model")
    schedule = Schedule(epochs, seed, epochs_per_average, shard_rows)
    return validation.tune(_stored_training_set(spark, data_dir), output, schedule)


@tidy_staging()
def linear_baseline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a ridge regression for occupancy as an interpretable baseline for the network."""
    return baselines.fit_ridge(_stored_training_set(spark, data_dir))


@tidy_staging()
def tree_model(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Train and save a random forest for occupancy, which is more robust to sensor spikes."""
    output = output or new_scratch_path(spark, "tree_model")
    return baselines.train_forest(_stored_training_set(spark, data_dir), output)


@tidy_staging()
def presence_classifier(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Train and save a binary presence classifier for controlling heating, lighting and ventilation."""
    output = output or new_scratch_path(spark, "presence_classifier")
    return baselines.train_presence(_stored_training_set(spark, data_dir), output)


def _load_estimator(
    spark: SparkSession, data_dir: DataDir, room_id: int | None = None
) -> Estimator:
    room_models, general_model = read_tables(
        spark, data_dir, "room_models", "general_model"
    )
    return Estimator(select_room(room_models, room_id), general_model)


def _load_general_model(spark: SparkSession, data_dir: DataDir) -> Network:
    return load_general(*read_tables(spark, data_dir, "general_model"))


@in_small_tasks
def _stored_training_set(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return staged(training_set(*load_recordings(spark, data_dir)))
