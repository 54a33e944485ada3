"""Test that the interval join of measurements and sessions sorts on precomputed columns."""

from airtally.rooms.slices import session_measurements
from tests.support import at, physical_plan, make_room, table, sorted_tuples


def test_sort_keys_contain_no_datetime_expressions(strained):
    offsets = {1: 5, 2: 4000, 3: 9000, 4: None}
    measurements = table(
        strained,
        "measurements",
        [(i, "s", "co2", "400", at(offset)) for i, offset in offsets.items()],
    )
    joined_df = session_measurements(
        measurements, table(strained, "rooms", [make_room(1, 0, 4000)])
    )
    sort_nodes = [
        line for line in physical_plan(joined_df).splitlines() if "Sort [" in line
    ]
    assert sort_nodes and not any("datetime" in node for node in sort_nodes)
    assert sorted_tuples(joined_df, "measurement_id") == [(1,), (2,)]
