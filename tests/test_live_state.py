"""Test the results and read costs of stateful streaming queries."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.features.changes import LAG_COLUMNS, LAG_OFFSETS, WARM_UP_ROWS
from airtally.ingest.store import MeasurementStore
from airtally.sources.tables import Table
from airtally.streaming import queries, tails
from airtally.streaming.estimates import compute_lags_on_arrival
from tests import odd_site
from tests.support import (
    assert_tables_equal,
    at,
    make_co2_model,
    crash_at,
    run_reference_query,
    write_input_file,
    make_room,
    table,
    sorted_tuples,
)


def make_co2_message(message_id, seconds, value, sensor="s"):
    return message_id, at(seconds), f"iot/devices/co2/{sensor}", str(value)


@pytest.fixture
def site(tmp_path):
    write_input_file(
        tmp_path, "rooms", [make_room(1, 0, 10**6), make_room(2, 0, 10**6, "t")]
    )
    write_input_file(tmp_path, "general_model", odd_site.make_tables()["general_model"])
    write_input_file(tmp_path, "room_models", [make_co2_model(1, 0, 2.0)])
    return str(tmp_path)


@pytest.fixture
def tables_read(monkeypatch):
    table_names, original_scan = set(), Table._scan

    def scan_spy(scanned_table, *args):
        table_names.add(Path(scanned_table.root.path).name)
        return original_scan(scanned_table, *args)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return table_names


def test_task_emits_one_tail_for_high_volume_room(strained, monkeypatch):
    monkeypatch.setattr(tails, "_PENDING_ROWS", 100)
    duplicated_ids = strained.range(0, 2000, 1, 1).selectExpr(
        "id * 7 % 1000 AS measurement_id"
    )
    readings = duplicated_ids.selectExpr(
        "*", "-measurement_id div 2 AS micros", "1D AS co2_value"
    )
    (single_room_row,) = tails.tails_per_task(
        readings.selectExpr("*", "1 AS room_id"), 3
    ).collect()
    assert np.frombuffer(single_room_row.tail, tails.READING_DTYPE)[
        "measurement_id"
    ].tolist() == [3, 0, 1]
    multi_room_df = tails.tails_per_task(
        readings.selectExpr("*", "measurement_id % 200 AS room_id"), 3
    )
    merged_tail = tails.merge_tails(
        (row.tail for row in multi_room_df.filter("room_id = 7").collect()), 3
    )
    assert merged_tail["measurement_id"].tolist() == [407, 207, 7]


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 250), st.integers(0, 250))
def test_lags_use_only_readings_available_on_arrival(seed, history_count, new_count):
    rng = Random(seed)
    delays = rng.choices([0, 0, 0, 0, 1, 2, 40, 200], k=history_count + new_count)
    readings = [
        (index - delay, index, float(index)) for index, delay in enumerate(delays)
    ]
    expected = []
    for index in range(history_count, len(readings)):
        received = sorted(readings[: index + 1], reverse=True)
        if received[0] == readings[index]:
            expected.append(
                [
                    index,
                    *(
                        received[lag][2] if lag <= index else np.nan
                        for lag in LAG_OFFSETS.values()
                    ),
                ]
            )
    history = np.array(
        sorted(readings[:history_count])[-WARM_UP_ROWS:], tails.READING_DTYPE
    )
    batch = readings[history_count:] + rng.sample(readings, len(readings) // 4)
    actual = compute_lags_on_arrival(
        history, np.array(batch[::-1], tails.READING_DTYPE)
    )
    columns = [actual[name] for name in ("measurement_id", *LAG_COLUMNS.values())]
    np.testing.assert_array_equal(
        np.column_stack(columns), np.reshape(expected, (-1, len(columns)))
    )


@pytest.mark.alone
def test_sensor_to_display_recovers_from_publisher_and_display_crashes(spark, tmp_path):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    for second, crash_target in enumerate(["messages", "display_log", None]):
        values = [700 + second, 612, 612, 0, None, -3]
        write_input_file(
            input_dir,
            "sensor_reads",
            [(device, at(second), value) for device, value in zip("ststst", values)],
        )
        if crash_target:
            with crash_at(f"{output_dir}/{crash_target}"):
                queries.stream_sensor_to_display(spark, input_dir, output_dir)
    display_log = queries.stream_sensor_to_display(spark, input_dir, output_dir)
    assert_tables_equal(
        display_log, run_reference_query("stream_sensor_to_display", input_dir)
    )
    assert sorted_tuples(
        Table(spark, f"{output_dir}/last_values").read(), "display_text"
    ) == [("CO2: 702 ppm",)]


def test_micro_batch_from_store_updates_only_affected_devices(
    spark, tmp_path, tables_read
):
    store = MeasurementStore(spark, str(tmp_path))
    output_dir = tmp_path / "devices"
    first_batch = [make_co2_message(i, 0, 500, f"d{i}") for i in range(50)]
    for messages in (
        first_batch,
        [first_batch[3], make_co2_message(50, 900, 500, "d7")],
    ):
        store.merge(table(spark, "messages", messages))
        tables_read.clear()
        devices_df = queries.stream_active_devices(
            spark, str(tmp_path), str(output_dir), as_of=at(900)
        )
    assert tables_read == {"last_seen"}
    assert (
        devices_df.count(),
        sorted_tuples(devices_df.filter("active"), "device_id"),
    ) == (50, [("d7",)])
    assert Table(spark, f"{output_dir}/last_seen").written() == (1, 51)
    assert list(output_dir.glob("checkpoints/**/2.changelog"))
