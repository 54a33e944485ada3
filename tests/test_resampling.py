"""Test that resampling is partitioned by block, so no single task processes an entire long session."""

import pytest

from airtally.reports import usage
from airtally.reports.queries import resample_room_series
from tests.support import assert_tables_equal, run_reference_query, physical_plan


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_time_grid_stops_at_session_end_for_any_block_size(
    strained, odd_dir, monkeypatch, block_size
):
    monkeypatch.setattr(usage, "_GRID_STEPS_PER_BLOCK", block_size)
    assert_tables_equal(
        resample_room_series(strained, odd_dir),
        run_reference_query("resample_room_series", odd_dir),
    )


def test_no_shuffle_partitions_by_room_id_alone(strained, odd_dir):
    plan_lines = physical_plan(resample_room_series(strained, odd_dir)).splitlines()
    room_exchanges = [
        line for line in plan_lines if "Exchange hashpartitioning(room_id" in line
    ]
    assert room_exchanges and all(
        "block" in line or "tick" in line or "_grouping" in line
        for line in room_exchanges
    )
