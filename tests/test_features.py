"""Hand-computed test cases and query plan checks for the feature and training tables."""

import re

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from airtally.features import training
from airtally.features.changes import FEATURES, serving_features
from airtally.features.incremental import FeatureStore
from airtally.features.newest import latest_features
from airtally.ingest.store import MeasurementStore
from airtally.models.occupancy import Estimator
from airtally.models.scoring import score_partitioned_rows, with_models
from airtally.operators import series
from airtally.reports.air import high_co2_episodes
from airtally.reports.usage import occupied_periods
from airtally.rooms.recordings import load_recordings
from airtally.rooms.slices import room_series
from airtally.sources.inputs import read_tables
from airtally.sources.scratch import staged
from tests.learnable import make_training_rows
from tests.support import (
    assert_tables_equal,
    at,
    run_reference_query,
    physical_plan,
    make_room,
    sample_dir,
    table,
    sorted_tuples,
)


def make_ramp_readings(count, device="s", first_id=0):
    """Return CO2 readings of 400, 401, ... at ten-second intervals."""
    return [
        (first_id + step, device, "co2", str(400 + step), at(10 * step))
        for step in range(count)
    ]


def make_site_tables(spark, measurements, rooms):
    return table(spark, "measurements", measurements), table(spark, "rooms", rooms)


def test_change_features_start_after_ninety_warm_up_rows(any_session):
    rows = sorted_tuples(
        serving_features(
            *make_site_tables(
                any_session, make_ramp_readings(100), [make_room(1, 0, 990)]
            )
        ),
        *FEATURES,
    )
    assert len(rows) == 10
    assert rows[0] == pytest.approx(
        (490, 90, 30, 3, 6, 30, 90, 3 / 487, 6 / 484, 30 / 460, 90 / 400)
    )


def test_latest_features_finds_last_complete_row_despite_trailing_zeros(any_session):
    zeros = [(1000 + step, "s", "co2", "0", at(2000 + step)) for step in range(300)]
    rooms = [
        make_room(1, 0, 9000),
        make_room(2, 0, 990),
        make_room(3, 0, 9000, m3=None),
        make_room(4, 2000, 9000),
    ]
    latest_df = latest_features(
        *make_site_tables(any_session, make_ramp_readings(100) + zeros, rooms)
    )
    assert sorted_tuples(latest_df, "room_id", "measurement_id") == [(1, 1002), (2, 99)]


def test_nearest_label_can_be_outside_session(spark):
    camera_readings = [
        (500, "c", "camera", "1", at(500)),
        (501, "c", "camera", "2", at(1000)),
    ]
    training_df = training.training_set(
        *make_site_tables(
            spark, make_ramp_readings(91) + camera_readings, [make_room(1, 0, 900)]
        )
    )
    assert sorted_tuples(training_df, "measurement_id", "camera_value") == [(90, 2)]


def test_overlapping_rooms_share_readings_only_in_per_room_training_sets(spark):
    measurements = [
        *make_ramp_readings(200),
        (500, "c", "camera", '{"value": 1}', at(0)),
    ]
    tables = make_site_tables(
        spark, measurements, [make_room(1, 0, 990), make_room(2, 500, 1990)]
    )

    def count_by_room(df):
        return sorted_tuples(df.groupBy("room_id").count())

    assert count_by_room(training.training_set(*tables)) == [(1, 10), (2, 10)]
    assert count_by_room(training.room_training_sets(*tables)) == [(1, 10), (2, 60)]
    assert count_by_room(training.single_site_training_set(*tables)) == [
        (1, 10),
        (2, 100),
    ]


def test_task_retries_do_not_change_training_set(strained, odd_dir):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("simulated loss of an executor")
            yield batch.slice(len(batch) // 2)

    measurements, rooms = read_tables(strained, odd_dir, "measurements", "rooms")
    flaky_df = measurements.mapInArrow(fail_first_attempt, measurements.schema)
    assert_tables_equal(
        training.training_set(flaky_df, rooms),
        run_reference_query("training_set", odd_dir),
    )


def test_training_set_uses_one_shuffle_and_pushes_down_filters(spark):
    tables = read_tables(spark, sample_dir("sf0.001"), "measurements", "rooms")
    plan = physical_plan(training.training_set(*tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan
    assert sorted(
        re.findall(r"PushedFilters: \[[^\]]*EqualTo\(type,(\w+)\)", plan)
    ) == ["camera", "co2"]


@pytest.mark.parametrize(
    "query, scans",
    [
        (training.training_set, 2),
        (serving_features, 1),
        (lambda *tables: high_co2_episodes(room_series(*tables)), 1),
        (lambda *tables: occupied_periods(room_series(*tables)), 1),
    ],
)
def test_slicing_does_not_rescan_measurements(
    strained, odd_dir, monkeypatch, query, scans
):
    plans = []
    monkeypatch.setattr(
        series, "staged", lambda df: plans.append(physical_plan(df)) or staged(df)
    )
    plans.append(
        physical_plan(query(*read_tables(strained, odd_dir, "measurements", "rooms")))
    )
    assert len(plans) > 1
    assert (
        len(re.findall(r"FileScan parquet.*/measurements\.parquet", "\n".join(plans)))
        == scans
    )


def test_single_room_load_pushes_down_device_and_time_filters(spark, odd_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*) ReadSchema",
        physical_plan(load_recordings(spark, odd_dir, 7)[0]),
    )
    for predicate in (
        "(device_id",
        "GreaterThanOrEqual(datetime",
        "LessThanOrEqual(datetime",
    ):
        assert predicate in pushed_filters


def test_scoring_raises_when_model_is_sorted_after_readings(spark, odd_dir):
    estimator = Estimator(*read_tables(spark, odd_dir, "room_models", "general_model"))
    model = estimator.room_models.limit(1).withColumn("room_id", lit(1))
    df = with_models(
        make_training_rows(spark, {1: 3}), series.Series(("room_id",), ()), model
    )
    with pytest.raises(PythonException, match="room 1 did not arrive before"):
        score_partitioned_rows(
            df.repartition(1).sortWithinPartitions("mean"), None, ["room_id"]
        ).collect()


def test_ordering_and_scoring_share_one_shuffle_and_one_sort(spark):
    table_names = "measurements", "rooms", "room_models", "general_model"
    measurements, rooms, *models = read_tables(
        spark, sample_dir("sf0.001"), *table_names
    )
    plan = physical_plan(Estimator(*models).predict(measurements, rooms))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_late_reading_rewrites_only_affected_hours(spark, tmp_path):
    rooms = [make_room(1, 0, 20_000), make_room(2, 0, 20_000, sensor="quiet")]
    measurements, rooms = make_site_tables(
        spark, make_ramp_readings(1800) + make_ramp_readings(200, "quiet", 5000), rooms
    )
    store = MeasurementStore(spark, str(tmp_path))
    store.seed(measurements)
    feature_store = FeatureStore(store, rooms, str(tmp_path))
    feature_store.catch_up()
    initial_count = feature_store.read().count()

    store.merge(
        table(spark, "messages", [(9000, at(2 * 3600 - 5), "iot/devices/co2/s", "0")])
    )
    for _ in range(2):
        feature_store.catch_up()
    assert_tables_equal(
        feature_store.read(), serving_features(store.measurements.read(), rooms)
    )
    # The zero reading adds one row and invalidates the four rows that use it as a divisor.
    assert feature_store.read().count() == initial_count + 1 - 4
    assert feature_store.features.version() == 2
    rewritten_df = spark.read.parquet(feature_store.features.folder(2))
    assert sorted_tuples(rewritten_df.groupBy("room_id").count()) == [(1, 2 * 360 + 1)]


def test_room_changes_rebuild_feature_table(spark, tmp_path):
    store = MeasurementStore(spark, str(tmp_path))
    store.seed(table(spark, "measurements", make_ramp_readings(100)))
    for volume in (90.0, 120.0):
        feature_store = FeatureStore(
            store,
            table(spark, "rooms", [make_room(1, 0, 990, m3=volume)]),
            str(tmp_path),
        )
        feature_store.catch_up()
        assert sorted_tuples(feature_store.read(), "m3") == [(volume,)] * 10
