"""Test that the model lifecycle avoids unnecessary shuffles of readings, features and models."""

import hashlib
import math

import pytest
from pyspark.sql.functions import col, lit

from airtally.features.changes import stage_features
from airtally.models.fitting import Schedule, describe_models, fit_networks
from airtally.models.occupancy import ROW_KEYS, Estimator
from airtally.models.splits import split_each_room_at_random
from airtally.operators import intervals, salting
from airtally.rooms.slices import sensor_series
from airtally.sources.inputs import read_tables
from airtally.sources.scratch import staged
from airtally.sources.tables import Table
from tests.learnable import make_training_rows
from tests.support import assert_tables_equal, physical_plan, sorted_tuples, work_of
from tests.test_packing import make_feature_rows


@pytest.mark.alone
def test_split_does_not_shuffle_features(spark):
    training_df = staged(make_training_rows(spark, {1: 3000, 2: 2000}))
    with work_of(spark) as metrics:
        split_rows = split_each_room_at_random(training_df).collect()
    assert sum(row.is_test for row in split_rows) == 1000
    assert metrics.bytes_shuffled < 60 * len(split_rows)


@pytest.mark.parametrize("copies, most_rooms", [(1, 100), (1, 2), (2, 100)])
def test_split_is_exact_with_duplicate_ids_and_many_rooms(
    strained, monkeypatch, copies, most_rooms
):
    monkeypatch.setattr(salting, "_MAX_BROADCAST_ROWS", most_rooms)
    expected = []
    for size in (1, 2, 5, 11, 42):
        ids = sorted(
            [*range(size)] * copies,
            key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest(),
        )
        expected += [
            (size, row_id, len(ids), rank < math.ceil(len(ids) / 5))
            for rank, row_id in enumerate(ids)
        ]
    df = strained.createDataFrame(
        [row[:2] for row in expected], "room_id long, measurement_id long"
    )
    assert sorted_tuples(split_each_room_at_random(df)) == sorted(expected)


@pytest.mark.alone
def test_attaching_settings_does_not_shuffle_trained_models(strained):
    training_df = make_training_rows(strained, dict.fromkeys(range(300), 3)).withColumn(
        "model_id", col("room_id")
    )
    with work_of(strained) as metrics:
        models = fit_networks(
            training_df, describe_models(training_df), Schedule(epochs=1)
        ).collect()
    assert sorted((model.model_id, model.mean[1]) for model in models) == [
        (i, 50.1 * i) for i in range(300)
    ]
    assert metrics.bytes_shuffled < 5000 * len(models)


def test_small_upsert_does_not_shuffle_unchanged_models(strained, tmp_path):
    models = Table(strained, str(tmp_path / "models"), ["id"])
    models.replace(strained.range(4).withColumn("age", lit(1)))
    models.upsert(strained.range(2).withColumn("age", lit(0)))
    assert "hashpartitioning" not in physical_plan(models.read())
    assert sorted_tuples(models.read()) == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_readings_are_shuffled_only_when_sessions_exceed_broadcast_limit(
    strained, odd_dir, monkeypatch
):
    tables = read_tables(strained, odd_dir, "measurements", "rooms")
    broadcast_join_df = sensor_series(*tables)
    assert "hashpartitioning" not in physical_plan(broadcast_join_df)
    monkeypatch.setattr(intervals, "_MAX_BROADCAST_DAYS", 1)
    shuffle_join_df = sensor_series(*tables)
    assert "hashpartitioning" in physical_plan(shuffle_join_df)
    assert_tables_equal(broadcast_join_df, shuffle_join_df)


def test_predict_with_labels_matches_left_join(any_session, odd_dir):
    table_names = "measurements", "rooms", "room_models", "general_model"
    measurements, rooms, *models = read_tables(any_session, odd_dir, *table_names)
    estimator = Estimator(*models)
    predictions = staged(estimator.predict(measurements, rooms))
    sampled_readings = sensor_series(measurements, rooms).filter(
        "hash(measurement_id) % 3 = 0"
    )
    labels = staged(
        sampled_readings.selectExpr(*ROW_KEYS, "explode(array(0D, co2_value)) AS label")
    )
    expected = predictions.join(labels, list(ROW_KEYS), "left")
    assert expected.filter("label IS NOT NULL").count() > 0
    assert_tables_equal(
        estimator.predict(measurements, rooms, labels).select(expected.columns),
        expected,
    )


def test_staged_features_round_trip_exactly(spark):
    features_df = make_feature_rows(spark, 300)
    training_df = make_training_rows(spark, {1: 50})
    combined_df = features_df.drop("datetime").unionByName(training_df.drop("datetime"))
    assert sorted_tuples(stage_features(combined_df)) == sorted_tuples(combined_df)
