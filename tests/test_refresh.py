"""Tests for the end-to-end refresh and the CLI."""

import pyarrow as pa
import pytest

from airtally import cli
from airtally.models.queries import predict_occupancy
from airtally.plans.refresh import refresh_occupancy
from airtally.sources.inputs import SchemaError
from airtally.sources.tables import Table
from tests.support import (
    assert_tables_equal,
    at,
    run_reference_query,
    write_input_file,
    sorted_tuples,
)

OUTPUT_TABLES = ("measurements", "rooms", "predictions", "current_occupancy")
ONE_ROOM_JOBS = ["room_directory", "room_measurements", "room_series", "room_devices"]
ONE_ROOM_JOBS += ["latest_features", "predict_occupancy", "live_occupancy"]


def test_refresh_fails_on_invalid_schema_before_writing(spark, odd_dir, tmp_path):
    write_input_file(tmp_path, "room_models", pa.table({"room_id": [1]}))
    with pytest.raises(SchemaError, match="room_models.layers"):
        refresh_occupancy(spark, [str(tmp_path), odd_dir], str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_cli_job_reads_upstream_job_output(spark, odd_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    result_dir = str(tmp_path / "result")
    cli.main(["apply_room_changes", "--data-dir", odd_dir, "--output", store_dir])
    cli.main(["room_directory", "--data-dir", store_dir, odd_dir, "--save", result_dir])
    expected_ids = sorted(
        run_reference_query("apply_room_changes", odd_dir)["room_id"].to_pylist()
    )
    assert sorted_tuples(Table(spark, result_dir).read(), "room_id") == [
        (room_id,) for room_id in expected_ids
    ]


def test_device_series_filters_by_room_and_device(spark, odd_dir):
    predicate = (pa.compute.field("room_id") == 7) & (
        pa.compute.field("device_id") == "s"
    )
    expected = run_reference_query("device_series", odd_dir).filter(predicate)
    assert expected.num_rows > 0
    assert_tables_equal(
        cli.jobs()["device_series"](spark, odd_dir, room_id=7, device_id="s"), expected
    )
