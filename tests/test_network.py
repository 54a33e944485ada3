"""Tests for neural network numerics, train/test splits and distributed training."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from airtally.features.changes import FEATURES, LABEL
from airtally.models import fitting
from airtally.models.fitting import Schedule, describe_models, fit_networks
from airtally.models.network import (
    PARAMETER_COUNT,
    Learner,
    Network,
    initial_parameters,
)
from airtally.models.saved import network_from_row, save_general
from airtally.models.scaling import apply_scaling, fit_scaling
from airtally.models.splits import split_at_random, split_each_room_at_random
from airtally.sources.inputs import small_table
from tests.learnable import make_training_rows
from tests.support import sorted_tuples


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    batch = rng.normal(size=(9, 12))
    dropout_masks = [(rng.random((9, units)) > 0.2) / 0.8 for units in (64, 32)]
    learner = Learner(rng.normal(0, 0.3, 3 * PARAMETER_COUNT))
    learner.backpropagate(batch, dropout_masks)
    analytic_gradient = learner.gradient.copy()
    numerical_gradient = []
    for index in range(PARAMETER_COUNT):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            learner.parameters[index] += delta
            losses.append(learner.backpropagate(batch, dropout_masks) / len(batch))
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    assert PARAMETER_COUNT == 3393
    np.testing.assert_allclose(analytic_gradient, numerical_gradient, atol=1e-6)


def test_first_step_updates_each_parameter_by_learning_rate():
    initial_params = initial_parameters(1, 0.0)
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(32, 12)).astype(np.float32)
    errors = (
        Network(initial_params, np.zeros(11), np.ones(11)).predict(examples[:, :-1])
        - examples[:, -1]
    )
    learner = Learner.starting_from(initial_params)
    assert learner.train_epoch(examples, 0.001, 0.0, rng) == pytest.approx(
        np.mean(errors**2), rel=1e-5
    )
    large_grad_mask = np.abs(learner.gradient) > 1e-3
    step = initial_params - learner.parameters
    np.testing.assert_allclose(
        step[large_grad_mask],
        0.001 * np.sign(learner.gradient[large_grad_mask]),
        rtol=0.01,
    )


@pytest.mark.parametrize("count", [0, 1, 5, 11, 30_001])
def test_random_split_holds_out_lowest_20_percent_of_hashes(spark, count):
    ids = sorted(
        range(1, count + 1),
        key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest(),
    )
    expected = sorted((row_id,) for row_id in ids[: math.ceil(count / 5)])
    df = spark.range(1, count + 1).selectExpr("id AS measurement_id", "1 AS room_id")
    for split_fn in (split_at_random, split_each_room_at_random):
        assert (
            sorted_tuples(split_fn(df).where("is_test"), "measurement_id") == expected
        )
    assert count != 11 or expected == [(5,), (6,), (8,)]


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = small_table(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "varied double, constant double"
    )
    varied, constant = zip(
        *sorted_tuples(apply_scaling(df, fit_scaling(df, df.columns)))
    )
    assert varied == pytest.approx([-1.224745, 0, 1.224745])
    assert constant == (0, 0, 0)


def fit(df, schedule):
    df = df.withColumn("model_id", col("room_id"))
    return fit_networks(df, describe_models(df), schedule)


def test_sharded_training_generalizes_and_is_independent_of_partitioning(
    spark, strained, monkeypatch
):
    monkeypatch.setattr(fitting, "_COPIES_PER_AVERAGE", 2)
    schedule = Schedule(epochs=40, epochs_per_average=15, shard_rows=500)
    df = make_training_rows(spark, {1: 2400, 2: 400})
    networks = {
        model["model_id"]: network_from_row(model)
        for model in fit(df, schedule).collect()
    }
    for room_id, network in networks.items():
        test_pdf = make_training_rows(spark, {room_id: 300}, seed=5).toPandas()
        errors = network.predict(test_pdf[list(FEATURES)].to_numpy()) - test_pdf[LABEL]
        assert np.mean(errors**2) < 0.2 * test_pdf[LABEL].var()

    repartitioned_df = make_training_rows(
        strained, {1: 2400, 2: 400, 3: 50}
    ).repartition(7)
    retrained = {
        model["model_id"]: network_from_row(model)
        for model in fit(repartitioned_df, schedule).collect()
    }
    for room_id, network in networks.items():
        np.testing.assert_array_equal(network.parameters, retrained[room_id].parameters)


def test_network_save_load_round_trip(spark, tmp_path):
    model_df = fit(make_training_rows(spark, {1: 50}), Schedule(epochs=1))
    for saved, trained in zip(
        save_general(model_df, str(tmp_path)), network_from_row(model_df.first())
    ):
        np.testing.assert_array_equal(saved, trained)
