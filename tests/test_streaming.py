"""Tests that streaming results are independent of arrival order, batch boundaries, crashes and restarts."""

import tempfile
import time
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from airtally.sources.tables import Table
from airtally.sources.versions import VersionedFolder
from airtally.streaming import queries
from tests import odd_site
from tests.support import (
    REFERENCE_TIME_PARAMS,
    assert_tables_equal,
    at,
    make_co2_model,
    run_reference_query,
    write_input_file,
    make_room,
    submit_checks,
    sorted_tuples,
)

ESTIMATE_COLUMNS = ["predicted_occupancy_room_specific", "predicted_occupancy_general"]

# (job name, streaming source table, output table whose second write is forced to fail)
STREAMS = [
    ("collect_measurements", "messages", "measurements"),
    ("display_last_value", "messages", "last_values"),
    ("stream_features", "messages", "features"),
    ("stream_labels", "messages", "labelled_readings"),
    ("stream_occupancy", "messages", "current_occupancy"),
    ("stream_room_windows", "messages", "room_windows"),
    ("stream_active_devices", "measurements", "last_seen"),
    ("stream_device_uptime", "measurements", "uptime"),
    ("stream_room_changes", "room_changes", "rooms"),
    ("publish_people_counts", "frames", "retained_frames"),
    ("stream_devices_to_store", "sensor_reads", "messages"),
    ("stream_room_board", "room_changes", "room_board"),
    ("publish_co2_readings", "sensor_reads", None),
]


@pytest.fixture(scope="module")
def crashes():
    """Yield a dict mapping a table path to when its next write should crash: "before" or "after" the commit."""
    crash_points = {}
    original_publish = VersionedFolder.publish

    def publish_with_crash(folder, write=None, **metadata):
        crash_point = crash_points.pop(folder.root.path, None)

        def write_and_crash(path):
            write(path)
            raise OSError("simulated crash")

        version = original_publish(
            folder, write_and_crash if crash_point == "before" else write, **metadata
        )
        if crash_point == "after":
            raise OSError("simulated crash")
        return version

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_with_crash)
        yield crash_points


@pytest.fixture(scope="module")
def outcomes(request, spark, crashes, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def check_stream(
        job_name: str, source_table: str, failing_table: str | None
    ) -> None:
        folder = tempfile.mkdtemp(dir=base_dir)
        output = f"{folder}/output"
        tables = odd_site.make_tables(seed=2)
        rows = tables.pop(source_table)
        Random(0).shuffle(rows)
        for table_name, table_rows in tables.items():
            write_input_file(folder, table_name, table_rows)

        def run_job():
            time_params = REFERENCE_TIME_PARAMS.get(job_name, {})
            return getattr(queries, job_name)(
                spark, folder, output, files_per_batch=1, **time_params
            )

        midpoint = len(rows) // 2
        write_input_file(folder, source_table, rows[:midpoint])
        assert_tables_equal(run_job(), run_reference_query(job_name, folder))
        write_input_file(folder, source_table, rows[midpoint:-5])
        write_input_file(folder, source_table, rows[-5:])
        for crash_point in ("before", "after") if failing_table else ():
            crashes[f"{output}/{failing_table}"] = crash_point
            with pytest.raises(
                (StreamingQueryException, OSError), match="simulated crash"
            ):
                run_job()
        assert_tables_equal(run_job(), run_reference_query(job_name, folder))

        if source_table == "messages" and job_name != "display_last_value":
            quarantined_df = Table(spark, f"{output}/rejected_messages").read()
            assert_tables_equal(
                quarantined_df, run_reference_query("message_rejects", folder)
            )
        if source_table == "room_changes":
            quarantined_df = Table(spark, f"{output}/rejected_room_changes").read()
            assert_tables_equal(
                quarantined_df, run_reference_query("rejected_room_changes", folder)
            )
        if source_table == "frames":
            frames = run_reference_query("expire_frames", folder).to_pylist()
            expired_ids = sorted((row["frame_id"],) for row in frames if row["expired"])
            assert (
                sorted_tuples(
                    Table(spark, f"{output}/expired_frames").read(), "frame_id"
                )
                == expired_ids
            )

    yield from submit_checks(request, check_stream)


def test_late_zero_reading_moves_estimate_to_earlier_hour(spark, tmp_path):
    write_input_file(tmp_path, "rooms", [make_room(10, 0, 9000)])
    for table_name in ("room_models", "general_model"):
        write_input_file(tmp_path, table_name, odd_site.make_tables()[table_name])

    def ingest_and_get_feature_time(readings):
        write_input_file(
            tmp_path,
            "messages",
            [
                (offset, at(offset), "iot/devices/co2/s", value)
                for offset, value in readings
            ],
        )
        return queries.stream_occupancy(
            spark, str(tmp_path), str(tmp_path / "output")
        ).first()["features_at"]

    assert ingest_and_get_feature_time(
        [(offset, "500") for offset in [*range(0, 1000, 10), 8000]]
    ) == at(8000)
    assert ingest_and_get_feature_time([(975, "0")]) == at(990)


@contextmanager
def running(job, spark, folder):
    """Run a streaming job on `folder` in the background until the context exits."""
    session = spark.newSession()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, session, str(folder), f"{folder}/output", every=timedelta(seconds=0.2)
        )
        try:
            yield
        finally:
            while not wait([future], timeout=0.1).done:
                for query in session.streams.active:
                    query.stop()


def wait_for_rows(table, columns, expected):
    deadline = time.monotonic() + 120
    while (
        actual := table.version() and sorted_tuples(table.read(), *columns)
    ) != expected:
        assert time.monotonic() < deadline, actual
        time.sleep(0.5)


def test_output_table_is_readable_while_stream_runs(spark, tmp_path):
    last_values = Table(spark, str(tmp_path / "output/last_values"))
    (tmp_path / "messages.parquet").mkdir()
    with running(queries.display_last_value, spark, tmp_path):
        for i in (1, 2):
            write_input_file(tmp_path, "messages", [(i, at(0), "sensor/co2", str(i))])
            wait_for_rows(last_values, ["display_text"], [(f"CO2: {i} ppm",)])


def test_room_board_stream_picks_up_room_and_model_updates(spark, tmp_path):
    write_input_file(
        tmp_path,
        "measurements",
        [(i, "s", "co2", str(301 + i), at(i)) for i in range(100)],
    )
    write_input_file(
        tmp_path, "rooms", [make_room(1, 0, 50), make_room(3, 0, 50, "silent")]
    )
    write_input_file(tmp_path, "general_model", [make_co2_model("general", 0, 1.0)])
    write_input_file(tmp_path, "room_models", [make_co2_model(2, 5, 7.0)])
    for table_name in ("messages", "room_changes"):
        (tmp_path / f"{table_name}.parquet").mkdir()
    board = Table(spark, str(tmp_path / "output/room_board"))
    columns = ["room_id", "latest_co2", *ESTIMATE_COLUMNS]
    with running(queries.stream_room_board, spark, tmp_path):
        wait_for_rows(board, columns, [(1, 351, None, None), (3, None, None, None)])
        add_event = (1, at(0), "add", 2, "new", "s", "c", 90.0, 30.0, *[None] * 4)
        write_input_file(
            tmp_path, "room_changes", [add_event, (2, at(0), "delete", 1, *[None] * 9)]
        )
        wait_for_rows(board, columns, [(2, 400, 7, 1), (3, None, None, None)])
        write_input_file(
            tmp_path,
            "room_models",
            [make_co2_model(2, 6, 8.0), make_co2_model(2, 4, 9.0)],
        )
        write_input_file(tmp_path, "general_model", [make_co2_model("general", 1, 2.0)])
        wait_for_rows(board, columns, [(2, 400, 8, 2), (3, None, None, None)])
    room_df = queries.read_room_board(spark, str(tmp_path / "output"), 2)
    assert sorted_tuples(room_df, "room_name", "change_id", "model_saved_at") == [
        ("new", 1, at(6))
    ]


def test_publisher_collector_and_active_devices_chain_end_to_end(spark, tmp_path):
    logs_dir, outbox_dir, store_dir, devices_dir = (
        str(tmp_path / name) for name in ("logs", "outbox", "store", "devices")
    )
    write_input_file(logs_dir, "frames", [(1, "c", "a.jpg", at(0))])
    write_input_file(logs_dir, "detections", [(1, 0), (1, 0)])
    write_input_file(logs_dir, "classes", [(0, "person")])

    def run_pipeline(sensor_reads):
        write_input_file(logs_dir, "sensor_reads", sensor_reads)
        queries.publish_device_logs(spark, logs_dir, outbox_dir)
        measurements_df = queries.collect_measurements(spark, outbox_dir, store_dir)
        devices_df = queries.stream_active_devices(
            spark, store_dir, devices_dir, as_of=at(900)
        )
        return sorted_tuples(measurements_df, "value"), sorted_tuples(
            devices_df, "device_id", "active"
        )

    initial_values = [("2",), ("612",), ("612",)]
    assert run_pipeline([("s", at(0), 612)] * 2) == (
        initial_values,
        [("c", False), ("s", False)],
    )
    assert run_pipeline([("s/1", at(600), 700)]) == (
        [*initial_values, ("700",)],
        [("c", False), ("s", True)],
    )
    assert sorted_tuples(queries.display_last_value(spark, outbox_dir), "payload") == [
        ("2",),
        ("612",),
        ("700",),
    ]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    Path(tmp_path, "measurements.parquet").mkdir()
    args = spark, str(tmp_path), str(tmp_path / "output")
    assert queries.stream_device_uptime(*args).count() == 0
    write_input_file(tmp_path, "measurements", [(1, "s", "co2", None, at(0))])
    assert queries.stream_device_uptime(*args).count() == 1


def test_publishes_readings_to_single_display_topic(spark, tmp_path):
    write_input_file(
        tmp_path,
        "sensor_reads",
        [("s", at(0), 612), ("s", at(1), 0), ("s", at(2), None)],
    )
    messages_df = queries.publish_co2_readings(spark, str(tmp_path), single_topic=True)
    assert sorted_tuples(messages_df) == [(at(0), "sensor/co2", "612")]
