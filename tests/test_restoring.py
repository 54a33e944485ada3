"""Test that sessions are fully restored from live and archived rows, scanning only their date partitions."""

import pytest

from airtally.features.queries import room_training_sets
from airtally.ingest.archive import archive_old
from airtally.ingest.queries import restore_archived_rooms
from airtally.ingest.restoring import read_session_measurements, restore
from airtally.ingest.store import MeasurementStore
from airtally.sources.inputs import read_tables
from tests.support import (
    REFERENCE_TIME_PARAMS,
    assert_tables_equal,
    at,
    run_reference_query,
    make_room,
    sample_dir,
    table,
    sorted_tuples,
    work_of,
)

SECONDS_PER_DAY = 86_400


def seed_store(spark, store_dir, time_offsets):
    """Create a store with one reading from sensor `s` per time offset, with IDs starting at 0."""
    store = MeasurementStore(spark, str(store_dir))
    readings = [
        (i, "s", "co2", "500", at(offset)) for i, offset in enumerate(time_offsets)
    ]
    store.seed(table(spark, "measurements", readings))
    return store


def test_restored_rooms_reproduce_original_training_sets(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    store_dir = str(tmp_path / "store")
    restore_dir = str(tmp_path / "copy")
    measurements_df, rooms_df = read_tables(spark, data_dir, "measurements", "rooms")
    store = MeasurementStore(spark, store_dir)
    store.seed(measurements_df)
    archive_result = archive_old(
        store, rooms_df, REFERENCE_TIME_PARAMS["archive_measurements"]["seeded_as_of"]
    )
    assert archive_result.moved and archive_result.kept
    restore_archived_rooms(spark, data_dir, store_dir, restore_dir)
    assert_tables_equal(
        room_training_sets(spark, restore_dir),
        run_reference_query("room_training_sets", data_dir),
    )


def test_deduplicates_partially_archived_rows_and_overlapping_sessions(
    any_session, tmp_path
):
    store = seed_store(any_session, tmp_path, [-1, 0, 5, 10, 11, None])
    store.archive.append(
        store.measurements.read().selectExpr("*", "datetime AS archived_at")
    )
    rooms = [
        make_room(1, 0, 10),
        make_room(2, 5, 10, "s", "s"),
        make_room(3, 11, -1),
        make_room(4, None, 11),
    ]
    restored_df = read_session_measurements(store, table(any_session, "rooms", rooms))
    assert sorted_tuples(restored_df, "measurement_id") == [(1,), (2,), (3,)]


def test_restore_overwrites_only_previous_restore_output(spark, tmp_path):
    store = seed_store(spark, tmp_path / "store", [0, 60])
    rooms_df = table(spark, "rooms", [make_room(1, 0, 10)])
    with pytest.raises(FileExistsError):
        restore(store, rooms_df, str(tmp_path / "store"))
    assert store.measurements.read().count() == 2
    assert restore(store, rooms_df, str(tmp_path / "copy")).read().count() == 1
    assert restore(store, rooms_df.limit(0), str(tmp_path / "copy")).read().isEmpty()


@pytest.mark.alone
def test_prunes_date_partitions_between_sessions(spark, tmp_path):
    store = seed_store(
        spark,
        tmp_path,
        [day * SECONDS_PER_DAY + second for day in range(10) for second in range(100)],
    )
    assert (
        archive_old(store, table(spark, "rooms", []), at(30 * SECONDS_PER_DAY)).kept
        == 0
    )
    rooms_df = table(
        spark,
        "rooms",
        [
            make_room(1, 0, 99),
            make_room(2, 9 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY + 99),
        ],
    )
    with work_of(spark) as metrics:
        assert len(read_session_measurements(store, rooms_df).collect()) == 200
    assert metrics.rows_read < 500
