"""Tests that merge cost is independent of store history and that archiving never drops or duplicates rows."""

import json
from datetime import timedelta

import pytest

from airtally.ingest.archive import archive_old, with_archived
from airtally.ingest.queries import archive_measurements
from airtally.ingest.store import MeasurementStore
from airtally.sources.files import Location
from airtally.sources.tables import Table
from airtally.sources.versions import (
    VersionedFolder,
    find_latest_version,
    manifest_name,
)
from tests.support import (
    REFERENCE_TIME_PARAMS,
    assert_tables_equal,
    at,
    crash_at,
    run_reference_query,
    fail_first_attempt,
    make_room,
    sample_dir,
    table,
    sorted_tuples,
    work_of,
)

SECONDS_PER_DAY = 86_400
STORED_ROWS = 40_000


def messages(spark, ids):
    return table(
        spark,
        "messages",
        [(message_id, at(0), "iot/devices/co2/s", "500") for message_id in ids],
    )


@pytest.fixture
def long_history(spark, tmp_path):
    """Return a factory for a store seeded with even ids across 20 days, one file per day."""

    def make_store(day_expr):
        store = MeasurementStore(spark, str(tmp_path))
        timestamp_expr = f"TIMESTAMP_NTZ '2025-01-01' + make_dt_interval({day_expr})"
        columns = (
            "2 * id AS measurement_id",
            "'s' AS device_id",
            "'co2' AS type",
            "'1' AS value",
        )
        store.seed(
            spark.range(STORED_ROWS).selectExpr(
                *columns, f"{timestamp_expr} AS datetime"
            )
        )
        store.merge(messages(spark, [2 * STORED_ROWS]))
        return store

    return make_store


@pytest.mark.alone
def test_merge_reads_only_files_with_matching_ids(spark, long_history):
    # Every file spans the full id range, so only Bloom filters can prune files.
    store = long_history("int(id % 20)")
    new_id = 3 * STORED_ROWS
    for ids, duplicate_count in (([new_id], 0), ([5000, new_id + 1], 1), ([5001], 0)):
        with work_of(spark) as metrics:
            assert store.merge(messages(spark, ids)) == (1, duplicate_count, 0)
        assert metrics.rows_read <= duplicate_count * STORED_ROWS // 20 + 50


@pytest.mark.alone
def test_merge_skips_files_between_outlier_ids_and_replayed_range(spark, long_history):
    store = long_history("int(id div 2000)")
    with work_of(spark) as metrics:
        replayed_ids = range(2 * STORED_ROWS - 1000, 2 * STORED_ROWS)
        assert store.merge(messages(spark, [2, 40_001, *replayed_ids])) == (501, 501, 0)
    assert metrics.rows_read <= 2 * STORED_ROWS // 20 + 100


def test_latest_version_lookup_avoids_directory_listing(spark, tmp_path, monkeypatch):
    store = MeasurementStore(spark, str(tmp_path))
    store.merge(messages(spark, [1]))
    folder = tmp_path / "measurements"
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "names")

    def count_merge_lookups(message_id):
        exists_calls.clear()
        assert store.merge(messages(spark, [message_id])).inserted == 1
        return len(exists_calls)

    baseline_lookups = count_merge_lookups(2)
    manifest = json.dumps(store.measurements.manifest())
    for version in range(3, 30_001):
        (folder / manifest_name(version)).write_text(manifest)
    assert count_merge_lookups(3) <= baseline_lookups + 30
    assert count_merge_lookups(4) == baseline_lookups
    assert sorted_tuples(Table(spark, str(folder)).read(), "measurement_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_finds_latest_version_from_any_known_version():
    assert all(
        find_latest_version(latest.__ge__, known) == latest
        for latest in range(70)
        for known in range(latest + 1)
    )


def test_slower_concurrent_writer_fails_to_commit(spark, tmp_path):
    slow_writer, fast_writer = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    slow_writer.publish(by="first")

    def write_with_concurrent_commit(folder):
        (Location(spark, folder) / "part").create_text("")
        fast_writer.publish(by="quick")

    with pytest.raises(FileExistsError):
        slow_writer.publish(write_with_concurrent_commit, by="slow")
    assert slow_writer.manifest() == {"version": 3, "by": "quick"}


def test_written_rows_are_counted_once_if_tasks_are_retried(spark, tmp_path):
    target_table = Table(spark, str(tmp_path)).replace(
        fail_first_attempt(spark.range(0, 100, 1, 2))
    )
    assert target_table.append(spark.range(3)).written() == (3, 103)
    assert target_table.append(spark.range(9).subtract(spark.range(9))).written() == (
        0,
        103,
    )


def test_archives_rows_not_needed_by_recent_sessions(spark, tmp_path):
    readings_by_id = {
        1: ("s", -1),
        2: ("s", 0),
        3: ("s", None),
        4: ("c", -60),
        5: ("c", -61),
        6: ("ended", -5),
    }
    store = MeasurementStore(spark, str(tmp_path))
    seed_rows = [
        (row_id, device, "status", "{", at(offset))
        for row_id, (device, offset) in readings_by_id.items()
    ]
    store.seed(table(spark, "measurements", seed_rows))
    rooms_df = table(
        spark,
        "rooms",
        [make_room(1, -60, 0, None, "c"), make_room(2, -60, -1, "ended", None)],
    )
    assert archive_old(store, rooms_df, at(7 * SECONDS_PER_DAY))[1:] == (3, 3)
    assert sorted_tuples(store.archive.read(), "measurement_id") == [(1,), (5,), (6,)]
    assert store.merge(messages(spark, [6, 7])) == (1, 1, 0)
    assert archive_old(store, rooms_df, at(2), timedelta(seconds=1))[1:] == (3, 1)
    run_counts_df = with_archived(store).groupBy("archived_at").count()
    assert sorted_tuples(run_counts_df) == [
        (None, 1),
        (at(2), 3),
        (at(7 * SECONDS_PER_DAY), 3),
    ]


@pytest.mark.alone
def test_archiving_is_idempotent_and_recovers_from_crash_at_each_step(spark, tmp_path):
    folder = sample_dir("sf0.001")
    output = str(tmp_path)
    store = MeasurementStore(spark, str(tmp_path))
    store.seed(spark.read.parquet(f"{folder}/measurements.parquet"))
    seeded_ids = sorted_tuples(store.measurements.read(), "measurement_id")

    def run_archive():
        return archive_measurements(
            spark,
            folder,
            output=output,
            **REFERENCE_TIME_PARAMS["archive_measurements"],
        )

    for table_name in ("archived_measurements", "measurements", "archive_runs"):
        with crash_at(f"{output}/{table_name}"):
            run_archive()
        assert sorted_tuples(with_archived(store), "measurement_id") == seeded_ids
    with crash_at(f"{output}/messages_read"):
        run_archive()
    expected = run_reference_query("archive_measurements", folder)
    assert_tables_equal(run_archive(), expected)
    assert store.merge(spark.read.parquet(f"{folder}/messages.parquet")).inserted == 0
    assert_tables_equal(run_archive(), expected)
    retained_count = expected["archived_at"].null_count
    assert store.measurements.read().count() == retained_count < expected.num_rows
    assert (0, retained_count) in sorted_tuples(
        Table(spark, f"{output}/archive_runs").read(), "moved", "kept"
    )
