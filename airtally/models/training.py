"""Train, evaluate and save the general network and the per-room networks.

These functions scan their training data several times, so pass a materialized table.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from airtally.features.changes import LABEL, partition_by_room
from airtally.models.evaluation import empty_predictions, report_errors
from airtally.models.fitting import (
    Schedule,
    with_single_model_id,
    describe_models,
    fit_networks,
)
from airtally.models.network import Network
from airtally.models.saved import (
    flatten_layers,
    network_from_row,
    save_general,
    save_room_models,
)
from airtally.models.scaling import with_scaling
from airtally.models.scoring import (
    GENERAL_ESTIMATE,
    ROOM_ESTIMATE,
    score,
    score_by_room,
)
from airtally.models.splits import (
    split_at_random,
    split_each_room_at_random,
    train_and_test,
)
from airtally.operators.pruning import split_by_possible_match
from airtally.sources.inputs import small_table
from airtally.sources.scratch import staged
from airtally.sources.tables import Table

log = logging.getLogger(__name__)

# A room needs at least one train row and one test row.
MIN_ROOM_ROWS = 2

_LOSS_SCHEMA = "epoch int, train_loss double, test_loss double"


def train_general(
    training_set: DataFrame, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train one network for all rooms and return its test set predictions.

    Writes `general_model` to `output`, and the predictions, errors and per-epoch losses to
    `reports/general_model`. If the train split is empty, the existing model is left unchanged.
    """
    spark = training_set.sparkSession
    report_dir = f"{output}/reports/general_model"
    keep_cols = ["measurement_id", "room_id", "actual"]
    train, test = train_and_test(split_at_random(training_set))
    train = with_single_model_id(train)
    test = staged(test.withColumnRenamed(LABEL, "actual"))
    if train.isEmpty():
        return empty_predictions(test, keep_cols)
    history = staged(
        fit_networks(train, describe_models(train), schedule, every_epoch=True)
    )
    network = save_general(history.filter(col("epochs") == schedule.epochs), output)
    losses = _compute_epoch_losses(history, test)
    Table(spark, f"{report_dir}/losses").replace(
        small_table(spark, losses, _LOSS_SCHEMA)
    )
    return report_errors(score(test, {"predicted": network}, keep_cols), report_dir)


def train_rooms(
    training_sets: DataFrame,
    rooms: DataFrame,
    output: str,
    schedule: Schedule = Schedule(),
    general: Network | None = None,
    dated_by_data: bool = False,
) -> DataFrame:
    """Train one network per room and return each room's test set predictions.

    If a `general` network is given, each room's network is fine-tuned from it and reuses its scaling, and
    the result includes `predicted_general`. Writes `room_models` to `output`, and the predictions, per-room
    errors and skipped rooms to `reports/room_models`. With `dated_by_data`, a model's `saved_at` is the
    timestamp of its room's latest row instead of the current time, and the predictions include `datetime`.
    """
    report_dir = f"{output}/reports/room_models"
    split_df = split_each_room_at_random(training_sets)
    _report_skipped(rooms, split_df, f"{report_dir}/skipped_rooms")
    train, test = train_and_test(split_df.filter(col("room_rows") >= MIN_ROOM_ROWS))
    train = train.withColumn("model_id", col("room_id"))
    test = test.withColumnRenamed(LABEL, "actual")

    models = describe_models(train)
    initial_params = None
    estimate_cols = [col(ROOM_ESTIMATE).alias("predicted")]
    if general:
        models = with_scaling(models, general.mean, general.scale)
        initial_params = general.parameters
        estimate_cols.insert(0, col(GENERAL_ESTIMATE).alias("predicted_general"))
    if dated_by_data:
        by_model = split_df.groupBy(col("room_id").alias("model_id"))
        models = models.join(
            by_model.agg(F.max("datetime").alias("saved_at")), "model_id"
        )
    saved_models = flatten_layers(
        save_room_models(fit_networks(train, models, schedule, initial_params), output)
    )

    keep_cols = [
        "room_id",
        "measurement_id",
        *(["datetime"] if dated_by_data else []),
        "actual",
    ]
    room_models, _ = split_by_possible_match(
        saved_models, rooms.select(col("room_id").cast("long")), "room_id"
    )
    scored_df = score_by_room(
        test, partition_by_room(test), room_models, general, keep_cols
    )
    return report_errors(
        scored_df.select(*keep_cols, *estimate_cols), report_dir, "room_id"
    )


def _compute_epoch_losses(
    history: DataFrame, test: DataFrame
) -> list[tuple[int, float, float]]:
    """Return (epoch, train loss, test loss) tuples, scoring all epochs in one pass over the test set."""
    checkpoints = sorted(
        history.select("epochs", "train_loss", *Network._fields).collect()
    )
    networks = {
        f"epoch_{model['epochs']}": network_from_row(model) for model in checkpoints
    }
    mse_exprs = (avg(F.pow(col(name) - col("actual"), 2)) for name in networks)
    test_losses = score(test, networks, ["actual"]).agg(*mse_exprs).first()
    losses = [
        (model["epochs"], model["train_loss"], loss)
        for model, loss in zip(checkpoints, test_losses)
    ]
    for epoch_metrics in losses:
        log.info("Epoch %d: train loss %s, test loss %s", *epoch_metrics)
    return losses


def _report_skipped(rooms: DataFrame, split_df: DataFrame, path: str) -> None:
    row_counts = split_df.select("room_id", "room_rows").distinct()
    rooms_with_counts = (
        rooms.select("room_id").join(row_counts, "room_id", "left").fillna(0)
    )
    skipped = Table(rooms.sparkSession, path).replace(
        rooms_with_counts.filter(col("room_rows") < MIN_ROOM_ROWS)
    )
    log.info(
        "%d rooms have too few labelled rows; they are listed in %s",
        skipped.read().count(),
        path,
    )
