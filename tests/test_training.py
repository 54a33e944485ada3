"""Tests for training jobs on small tables, including data leakage and insufficient training data."""

import math

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from airtally.features import training
from airtally.features.changes import LABEL
from airtally.models import baselines, fitting, validation
from airtally.models.fitting import Schedule, describe_models, fit_networks
from airtally.models.saved import keep_newest, room_model_table
from airtally.models.splits import split_at_random
from airtally.models.training import train_general, train_rooms
from airtally.sources.inputs import read_tables
from airtally.sources.tables import Table
from tests.learnable import make_training_rows
from tests.support import (
    assert_tables_equal,
    make_co2_model,
    run_reference_query,
    fail_first_attempt,
    physical_plan,
    table,
    sorted_tuples,
)

ONE_EPOCH_SCHEDULE = Schedule(epochs=1)


def test_holdout_rows_do_not_leak_into_general_model(spark, tmp_path):
    df = make_training_rows(spark, {1: 100, 2: 100})
    corrupted_columns = {
        name: when(col("is_test"), 1e6).otherwise(col(name))
        for name in ("co2_value", LABEL)
    }
    models = []
    for input_df in (
        df,
        split_at_random(df).withColumns(corrupted_columns).drop("is_test"),
    ):
        train_general(input_df, str(tmp_path), ONE_EPOCH_SCHEDULE)
        models.append(
            sorted_tuples(
                Table(spark, str(tmp_path / "general_model")).read(),
                "layers",
                "mean",
                "scale",
            )
        )
    assert len(models[1]) == 1 and models[0] == models[1]


def test_cross_validation_does_not_leak_holdout_labels(spark, tmp_path):
    df = make_training_rows(spark, {1: 60, 2: 60, 3: 60})
    corrupted_df = df.withColumn(
        LABEL, when(col("room_id") == 2, 1e3).otherwise(col(LABEL))
    )
    clean_predictions = validation.validate_on_unseen_rooms(
        df, str(tmp_path), ONE_EPOCH_SCHEDULE
    )
    corrupted_predictions = validation.validate_on_unseen_rooms(
        corrupted_df, str(tmp_path), ONE_EPOCH_SCHEDULE
    )
    unchanged_df = clean_predictions.join(
        corrupted_predictions, ["measurement_id", "predicted"], "left_semi"
    )
    assert sorted_tuples(unchanged_df.groupBy("room_id", "fold").count()) == [
        (2, 1, 60)
    ]


def test_training_a_room_replaces_only_its_model(strained, tmp_path):
    def train(rows_per_room, seed):
        rooms_df = strained.range(1, 5).toDF("room_id")
        predictions = train_rooms(
            make_training_rows(strained, rows_per_room),
            rooms_df,
            str(tmp_path),
            Schedule(1, seed),
        )
        models_df = Table(strained, str(tmp_path / "room_models")).read()
        return sorted_tuples(predictions.groupBy("room_id").count()), dict(
            sorted_tuples(models_df, "room_id", "layers")
        )

    prediction_counts, layers_before = train({1: 61, 2: 2, 3: 1}, seed=1)
    assert prediction_counts == [(1, 13), (2, 1)]
    skipped_df = Table(
        strained, str(tmp_path / "reports/room_models/skipped_rooms")
    ).read()
    assert sorted_tuples(skipped_df) == [(3, 1), (4, 0)]
    prediction_counts, layers_after = train({2: 2}, seed=2)
    assert prediction_counts == [(2, 1)]
    assert layers_after[1] == layers_before[1] and layers_after[2] != layers_before[2]


@pytest.mark.parametrize("count", [0, 1])
def test_results_are_empty_without_training_rows(spark, tmp_path, count):
    df = make_training_rows(spark, {1: count})
    output = str(tmp_path)
    results = [
        train_general(df, output, ONE_EPOCH_SCHEDULE),
        train_rooms(df, spark.range(1).toDF("room_id"), output, ONE_EPOCH_SCHEDULE),
        validation.validate_forward(df, output, ONE_EPOCH_SCHEDULE),
        validation.validate_on_unseen_rooms(df, output, ONE_EPOCH_SCHEDULE),
        validation.tune(df, output, ONE_EPOCH_SCHEDULE),
        baselines.fit_ridge(df),
        baselines.train_forest(df, output),
        baselines.train_presence(df, output),
    ]
    assert [result.count() for result in results] == [0] * len(results)
    assert not Table(spark, f"{output}/general_model").version()


@pytest.mark.parametrize("people", [0.0, 3.0])
def test_presence_probability_is_zero_or_one_for_single_class_data(
    spark, tmp_path, people
):
    df = make_training_rows(spark, {1: 30}).withColumn(LABEL, lit(people))
    assert (
        sorted_tuples(baselines.train_presence(df, str(tmp_path)), "probability")
        == [(float(people > 0),)] * 6
    )


def test_random_forest_handles_single_training_row(spark, tmp_path):
    assert (
        baselines.train_forest(make_training_rows(spark, {1: 2}), str(tmp_path)).count()
        == 1
    )


def test_constant_features_have_zero_ridge_coefficients(spark):
    coefficients = dict(
        sorted_tuples(
            baselines.fit_ridge(make_training_rows(spark, {1: 80})),
            "term",
            "coefficient",
        )
    )
    assert coefficients["m3"] == coefficients["m2"] == 0 != coefficients["co2_value"]


@pytest.mark.parametrize("column", ["co2_value", LABEL])
def test_predictions_stay_finite_with_extreme_outliers(spark, tmp_path, column):
    outlier_expr = when(col("measurement_id") % 10 == 0, 1e45).otherwise(col(column))
    df = make_training_rows(spark, {1: 200}).withColumn(column, outlier_expr)
    predictions = sorted_tuples(
        train_general(df, str(tmp_path), ONE_EPOCH_SCHEDULE), "predicted"
    )
    assert len(predictions) == 40 and all(
        math.isfinite(value) for (value,) in predictions
    )


def test_large_labels_are_not_clipped(spark, tmp_path):
    for people in (2e6, 5e6):
        df = make_training_rows(spark, {1: 50}).withColumn(LABEL, lit(people))
        predictions = sorted_tuples(
            train_general(df, str(tmp_path), ONE_EPOCH_SCHEDULE), "predicted"
        )
        assert [value for (value,) in predictions] == pytest.approx(
            [people] * 10, abs=5
        )


def test_training_raises_on_weight_overflow(spark, tmp_path):
    df = make_training_rows(spark, {1: 50}).withColumn(LABEL, col(LABEL) * 1e200)
    with pytest.raises(Exception, match="no longer finite"):
        train_general(df, str(tmp_path), ONE_EPOCH_SCHEDULE)
    assert not Table(spark, str(tmp_path / "general_model")).version()


def test_model_averaging_is_more_frequent_in_early_epochs():
    assert [epochs.stop for epochs in Schedule(epochs=40).intervals()] == [
        1,
        2,
        4,
        8,
        16,
        26,
        36,
        40,
    ]
    assert Schedule(epochs=2, epochs_per_average=1).intervals() == [
        range(1),
        range(1, 2),
    ]


def test_training_many_sharded_models_shuffles_only_model_state(strained, monkeypatch):
    df = make_training_rows(
        strained, {0: 200} | dict.fromkeys(range(1, 300), 12) | {300: 3}
    )
    df, schedule = df.withColumn("model_id", col("room_id")), Schedule(
        epochs=2, shard_rows=8
    )
    train_inputs, original_train = [], fitting._train
    monkeypatch.setattr(
        fitting,
        "_train",
        lambda input_df, *args: train_inputs.append(input_df)
        or original_train(input_df, *args),
    )

    def fit_and_hash_weights():
        models_df = fit_networks(df, describe_models(df), schedule)
        return sorted_tuples(
            models_df.selectExpr("model_id", "xxhash64(parameters) AS weights")
        )

    bucketed_hashes = fit_and_hash_weights()
    second_interval_df = train_inputs[-1]
    plan = physical_plan(second_interval_df)
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange") == 1
        and "Broadcast" not in plan
    )
    assert "examples" not in plan.partition("Exchange")[2]
    model_partitions_df = second_interval_df.select(
        "model_id", spark_partition_id()
    ).distinct()
    assert model_partitions_df.filter("model_id = 0").count() > 4
    monkeypatch.setattr(fitting, "_MAX_BROADCAST_MODELS", 1000)
    assert len(bucketed_hashes) == 301 and fit_and_hash_weights() == bucketed_hashes


def test_stage_counts_are_exact_if_write_tasks_are_retried(
    any_session, odd_dir, monkeypatch
):
    original_staged = training.staged
    monkeypatch.setattr(
        training, "staged", lambda df: original_staged(fail_first_attempt(df))
    )
    pipeline = training.TrainingSetPipeline(
        *read_tables(any_session, odd_dir, "measurements", "rooms")
    )
    training_df, stage_counts = pipeline.staged_with_counts()
    assert_tables_equal(training_df, run_reference_query("training_set", odd_dir))
    assert_tables_equal(stage_counts, run_reference_query("stage_counts", odd_dir))


def test_model_upsert_overwrites_on_equal_timestamp(spark, tmp_path):
    model_table = room_model_table(spark, str(tmp_path))
    for saved_at, bias, expected in (
        (5, 1.0, 1.0),
        (5, 2.0, 2.0),
        (5, 1.0, 1.0),
        (4, 3.0, 1.0),
    ):
        keep_newest(
            model_table,
            table(spark, "room_models", [make_co2_model(1, saved_at, bias)]),
        )
        assert model_table.read().selectExpr("layers[3].bias[0]").collect() == [
            (expected,)
        ]
