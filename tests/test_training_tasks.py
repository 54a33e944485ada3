"""Tests that trainer optimizations preserve results and that tasks are balanced across cores."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from airtally.models.fitting import Schedule, describe_models, fit_networks
from airtally.models.network import (
    PARAMETER_COUNT,
    Learner,
    Network,
    initial_parameters,
)
from airtally.session import ROWS_PER_TASK_SETTING
from tests.learnable import make_training_rows


@pytest.mark.parametrize("size", [70, 71, 72, 73])
def test_train_epoch_matches_reference_adam_with_dropout(size):
    examples = np.random.default_rng(size).normal(size=(size, 12))
    initial_params = initial_parameters(1, 1.0)
    rng = np.random.default_rng(0)
    reference = Learner.starting_from(initial_params)
    shuffled, (momentum, variance) = examples[rng.permutation(size)], np.zeros(
        (2, PARAMETER_COUNT)
    )
    masks = [(rng.random((size, units), np.float32) >= 0.2) / 0.8 for units in (64, 32)]
    for step, offset in enumerate(range(0, size, 32), 1):
        reference.backpropagate(
            shuffled[offset : offset + 32],
            [mask[offset : offset + 32] for mask in masks],
        )
        momentum = 0.9 * momentum + 0.1 * reference.gradient
        variance = 0.999 * variance + 0.001 * reference.gradient**2
        learning_rate = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        reference.parameters -= learning_rate * momentum / (np.sqrt(variance) + 1e-7)
    learner = Learner.starting_from(initial_params)
    learner.train_epoch(examples, 0.001, 0.2, np.random.default_rng(0))
    np.testing.assert_allclose(
        learner.state, np.r_[reference.parameters, momentum, variance], 1e-9, 1e-13
    )


def test_dropout_scaling_applies_to_outputs_of_both_dropout_layers():
    rng = np.random.default_rng(0)
    batch = rng.normal(size=(9, 12))
    params = rng.normal(0, 0.3, PARAMETER_COUNT)
    # Scaling a layer's output is equivalent to scaling the next layer's weights, but not its biases.
    scaled_params = params.copy()
    scaled_params[np.r_[768:2816, 2848:3360]] *= 1.25
    errors = (
        Network(scaled_params, np.zeros(11), np.ones(11)).predict(batch[:, :-1])
        - batch[:, -1]
    )
    masks = [np.full((9, units), 1.25) for units in (64, 32)]
    assert Learner.starting_from(params).backpropagate(batch, masks) == pytest.approx(
        errors @ errors
    )


def test_training_partition_count_is_multiple_of_core_count(spark):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set(ROWS_PER_TASK_SETTING, 400)
    df = make_training_rows(session, dict.fromkeys(range(300), num_cores)).withColumn(
        "model_id", col("room_id")
    )
    models_df = fit_networks(df, describe_models(df), Schedule(epochs=1))
    assert models_df.rdd.getNumPartitions() == 3 * num_cores
    assert models_df.count() == 300
