"""Tests that the task count scales with input size, so rows per task stay bounded."""

import pytest

from airtally.features.changes import partition_by_room, with_co2_changes
from airtally.features.training import room_training_sets
from airtally.operators.series import Series
from airtally.reports import devices
from airtally.session import ROWS_PER_TASK_SETTING, task_count
from tests.support import at, physical_plan, make_room, table, sorted_tuples

ROWS_PER_TASK = 100


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    session.conf.set("spark.airtally.minSliceRows", 50)
    return session


def measurements(spark):
    """Build enough readings from two sensors for four times the session's task count, plus some camera rows."""
    ids = range(4 * ROWS_PER_TASK * task_count(spark))
    rows = [
        (n, "st"[n % 2], "co2", str(400 + n // 70 + 300 * (n % 97 == 0)), at(n - n % 3))
        for n in ids
    ]
    return table(
        spark,
        "measurements",
        rows + [(-1 - n, "c", "camera", "2", at(n)) for n in ids[::50]],
    )


def assert_distributed_and_unchanged(transform, spark, small_tasks):
    result_df = transform(measurements(small_tasks))
    assert result_df.rdd.getNumPartitions() >= 4 * task_count(spark)
    assert (
        sorted_tuples(result_df) == sorted_tuples(transform(measurements(spark))) != []
    )


def test_co2_changes_partitions_scale_with_input(spark, small_tasks):
    def compute_co2_changes(df):
        df = df.selectExpr("*", "device_id AS room_id", "double(value) AS co2_value")
        return with_co2_changes(df, partition_by_room(df)).select(
            "measurement_id", "co2_change_900s"
        )

    assert_distributed_and_unchanged(compute_co2_changes, spark, small_tasks)


def test_sensor_faults_partitions_scale_with_input(spark, small_tasks):
    assert_distributed_and_unchanged(devices.sensor_faults, spark, small_tasks)


def test_room_training_sets_partitions_scale_with_input(spark, small_tasks):
    def build_training_sets(df):
        rooms = [make_room(1, 0, 10**6), make_room(2, 0, 10**6, "t")]
        return room_training_sets(df, table(df.sparkSession, "rooms", rooms))

    assert_distributed_and_unchanged(build_training_sets, spark, small_tasks)


def test_daily_health_repartitions_without_changing_results(spark, small_tasks):
    health_df = devices.daily_health(measurements(small_tasks))
    assert "REPARTITION_BY_NUM" in physical_plan(health_df)
    assert sorted_tuples(health_df) == sorted_tuples(
        devices.daily_health(measurements(spark))
    )


def test_each_day_of_skewed_device_is_split_into_bounded_slices(spark, small_tasks):
    num_days = 5 * task_count(spark)
    rows_per_day = 2 * ROWS_PER_TASK
    rows = [
        (n, "s", "co2", "400", at(n % num_days * 86_400 + n * 7 % 991))
        for n in range(num_days * rows_per_day)
    ]
    skewed_df = table(small_tasks, "measurements", rows)
    dated_df = skewed_df.selectExpr("*", "date(datetime) AS day")
    series = Series.of(dated_df, ["device_id", "day"], ["measurement_id"])
    assert (
        series.locate(dated_df)
        .groupBy(*series.groups)
        .count()
        .filter(f"count > {ROWS_PER_TASK}")
        .isEmpty()
    )
    expected_df = devices.daily_health(table(spark, "measurements", rows))
    assert sorted_tuples(devices.daily_health(skewed_df)) == sorted_tuples(expected_df)
