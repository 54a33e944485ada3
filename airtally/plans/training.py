"""Pipelines that train and save neural network models from stored measurements."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from airtally.features.changes import stage_features
from airtally.features.training import TrainingSetPipeline, room_training_sets
from airtally.models.diagnostics import audit_models
from airtally.models.fitting import Schedule
from airtally.models.occupancy import ROW_KEYS, Estimator
from airtally.models.saved import load_general, room_model_table
from airtally.models.scoring import GENERAL_ESTIMATE, ROOM_ESTIMATE
from airtally.models.training import MIN_ROOM_ROWS, train_general, train_rooms
from airtally.operators.salting import join_broadcast_or_salted
from airtally.rooms.recordings import load_recordings
from airtally.session import in_small_tasks
from airtally.sources.inputs import DataDir, InputCatalog
from airtally.sources.scratch import staged, tidy_staging
from airtally.sources.tables import Table

log = logging.getLogger(__name__)


@tidy_staging()
def build_general_model(
    spark: SparkSession, data_dir: DataDir, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Prepare the training set, train the general model for all rooms and save it under `output`.

    Returns the test rows with the predictions of the saved and reloaded model.
    """
    features, stage_counts = TrainingSetPipeline(
        *load_recordings(spark, data_dir)
    ).staged_with_counts()
    Table(spark, f"{output}/reports/general_model/stage_counts").replace(
        stage_counts.coalesce(1)
    )
    log.info("Rows per preparation stage: %s", dict(stage_counts.collect()))
    return train_general(features, output, schedule)


@in_small_tasks
@tidy_staging()
def build_room_models(
    spark: SparkSession,
    data_dir: DataDir,
    output: str,
    room_id: int | None = None,
    schedule: Schedule = Schedule(),
    from_general: bool = False,
) -> DataFrame:
    """Train and save a model for one or every room, from scratch or by fine-tuning the general model.

    Returns the test rows with the predictions of the saved and reloaded models.
    """
    measurements, rooms = load_recordings(spark, data_dir, room_id, for_labels=True)
    features = stage_features(room_training_sets(measurements, rooms))
    general_model = (
        load_general(InputCatalog(spark, data_dir)["general_model"])
        if from_general
        else None
    )
    return train_rooms(features, rooms, output, schedule, general_model)


@in_small_tasks
@tidy_staging()
def renew_and_predict(
    spark: SparkSession, data_dir: DataDir, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train the room models that are missing or older than their data, then score all rooms.

    The first run seeds `output` with `room_models`, which are maintained there afterwards. Returns the
    `predictions` table, with each room's `model_status` and the `test_label` of held-out rows.
    """
    inputs = InputCatalog(spark, data_dir)
    model_table = room_model_table(spark, output)
    if not model_table.version():
        model_table.replace(inputs["room_models"])
    measurements, rooms = load_recordings(spark, data_dir)
    features = stage_features(room_training_sets(measurements, rooms))
    rooms_to_train = staged(
        audit_models(features, rooms, model_table.read()).filter(
            "status IN ('missing', 'stale')"
        )
    )
    training_rows = join_broadcast_or_salted(
        features,
        rooms_to_train.filter("labelled_rows > 0")[["room_id"]],
        "room_id",
        "measurement_id",
    )
    test_predictions = train_rooms(
        training_rows, rooms_to_train, output, schedule, dated_by_data=True
    )

    trained_rooms = rooms_to_train.filter(
        col("labelled_rows") >= MIN_ROOM_ROWS
    ).selectExpr("room_id", "'trained' AS status")
    statuses = (
        model_table.read()
        .select("room_id")
        .join(trained_rooms, "room_id", "left")
        .fillna("kept")
    )
    labels = test_predictions.withColumnRenamed("actual", "label")
    predictions = Estimator(model_table.read(), inputs["general_model"]).predict(
        measurements, rooms, labels
    )
    enriched_predictions = (
        join_broadcast_or_salted(
            predictions, staged(statuses), "room_id", "measurement_id", "left"
        )
        .withColumns(
            {
                "model_status": coalesce("status", lit("none")),
                "test_label": col("label"),
            }
        )
        .select(
            *ROW_KEYS, "model_status", "test_label", ROOM_ESTIMATE, GENERAL_ESTIMATE
        )
    )
    return Table(spark, f"{output}/predictions").replace(enriched_predictions).read()
