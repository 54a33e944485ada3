"""Time-based validation, cross-validation and hyperparameter tuning for the general network.

These functions scan the training set several times, so pass a materialized table. They write their
predictions and errors to a directory under `<output>/reports`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, posexplode

from airtally.features.changes import LABEL
from airtally.functions.literals import literal
from airtally.models.evaluation import empty_predictions, report_errors
from airtally.models.fitting import (
    Schedule,
    with_single_model_id,
    describe_models,
    fit_networks,
)
from airtally.models.network import Network
from airtally.models.saved import network_from_row, save_general
from airtally.models.scoring import score
from airtally.models.splits import (
    room_folds,
    split_at_random,
    split_by_time,
    train_and_test,
)
from airtally.operators.salting import join_broadcast_or_salted
from airtally.sources.scratch import staged
from airtally.sources.tables import Table

log = logging.getLogger(__name__)

FOLDS = 5
VALIDATION_SEED = 43

# Hyperparameter grid of (learning rate, dropout) pairs.
CANDIDATES = ((0.001, 0.2), (0.001, 0.0), (0.003, 0.2), (0.003, 0.0))

_CANDIDATE_TYPE = (
    "array<struct<model_id: bigint, learning_rate: double, dropout: double>>"
)


def validate_forward(
    training_set: DataFrame, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train on the first 80% of every session and predict the last 20%."""
    keep_cols = ["measurement_id", "room_id", "datetime", "actual"]
    train, test = train_and_test(staged(split_by_time(training_set)))
    train = with_single_model_id(train)
    test = test.withColumnRenamed(LABEL, "actual")
    if train.isEmpty():
        return empty_predictions(test, keep_cols)
    (network,) = _collect_networks(
        fit_networks(train, describe_models(train), schedule)
    ).values()
    return report_errors(
        score(test, {"predicted": network}, keep_cols),
        f"{output}/reports/forward_validation",
    )


def validate_on_unseen_rooms(
    training_set: DataFrame,
    output: str,
    schedule: Schedule = Schedule(),
    folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate grouped by room and return out-of-fold predictions. All folds are trained together."""
    keep_cols = ["measurement_id", "room_id", "fold", "actual"]
    fold_df = staged(room_folds(training_set, folds))
    df = join_broadcast_or_salted(training_set, fold_df, "room_id", "measurement_id")
    folds = min(folds, fold_df.count())
    test = df.withColumnRenamed(LABEL, "actual")
    if folds < 2:
        return empty_predictions(test, keep_cols)

    fold_ids = explode(literal(list(range(folds)), "array<bigint>"))
    train = df.withColumn("model_id", fold_ids).filter("model_id != fold")
    networks = _collect_networks(fit_networks(train, describe_models(train), schedule))
    out_of_fold_prediction = array(*networks)[col("fold")].alias("predicted")
    predictions = score(test, networks, keep_cols).select(
        *keep_cols, out_of_fold_prediction
    )
    return report_errors(
        predictions, f"{output}/reports/unseen_room_validation", "fold"
    )


def tune(
    training_set: DataFrame,
    output: str,
    schedule: Schedule = Schedule(),
    candidates: Sequence[tuple[float, float]] = CANDIDATES,
) -> DataFrame:
    """Train all candidates together and save the one with the lowest validation MSE.

    The validation set is taken from the train split, so the test set stays untouched.
    """
    keep_cols = ["measurement_id", "actual"]
    report_dir = f"{output}/reports/tuning"
    train_val, _ = train_and_test(split_at_random(training_set))
    train, validation = train_and_test(split_at_random(train_val, VALIDATION_SEED))
    validation = validation.withColumnRenamed(LABEL, "actual")
    if train.isEmpty():
        return empty_predictions(validation, keep_cols).selectExpr(
            "0 AS candidate", "*", "false AS chosen"
        )

    fitted_df = staged(_fit_candidates(train, candidates, schedule))
    networks = _collect_networks(fitted_df)
    scored_df = score(validation, networks, keep_cols).select(
        *keep_cols, posexplode(array(*networks))
    )
    predictions = scored_df.selectExpr(
        "pos + 1 AS candidate", *keep_cols, "col AS predicted"
    )
    predictions = report_errors(predictions, report_dir, "candidate")

    errors = Table(training_set.sparkSession, f"{report_dir}/errors").read()
    mse = dict(sorted(errors.select("candidate", "mse").collect()))
    best_candidate = min(mse, key=mse.get)
    log.info(
        "Validation mean squared error per candidate: %s; saving number %d",
        mse,
        best_candidate,
    )
    save_general(fitted_df.filter(col("model_id") == best_candidate), output)
    return predictions.withColumn("chosen", col("candidate") == best_candidate)


def _fit_candidates(
    train: DataFrame, candidates: Sequence[tuple[float, float]], schedule: Schedule
) -> DataFrame:
    param_grid = [
        {"model_id": model_id, "learning_rate": learning_rate, "dropout": dropout}
        for model_id, (learning_rate, dropout) in enumerate(candidates, start=1)
    ]
    grid_col = literal(param_grid, _CANDIDATE_TYPE)
    models = (
        describe_models(with_single_model_id(train))
        .drop(*param_grid[0])
        .select("*", inline(grid_col))
    )
    return fit_networks(train, models, schedule)


def _collect_networks(fitted_df: DataFrame) -> dict[str, Network]:
    """Collect the few fold or candidate networks to the driver, ordered by `model_id`."""
    models = sorted(fitted_df.select("model_id", *Network._fields).collect())
    return {f"model_{model['model_id']}": network_from_row(model) for model in models}
