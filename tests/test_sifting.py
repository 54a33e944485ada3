"""Test that filtering measurements for many sessions does not shuffle the measurements."""

import pytest

from airtally.ingest.store import MeasurementStore
from airtally.rooms.derived import read_session_measurements
from tests.support import at, make_room, table, work_of


@pytest.mark.alone
def test_filtering_by_many_devices_does_not_shuffle_measurements(strained, tmp_path):
    rows = [(i, f"s{i % 500}", "co2", str(i), at(i)) for i in range(30_000)]
    store = MeasurementStore(strained, str(tmp_path))
    store.seed(table(strained, "measurements", rows))
    rooms_df = table(
        strained,
        "rooms",
        [make_room(room_id, 0, 30_000, f"s{room_id}") for room_id in range(400)],
    )
    with work_of(strained) as metrics:
        actual = read_session_measurements(store, rooms_df).collect()
    assert sorted(actual) == [row for row in rows if row[0] % 500 < 400]
    assert metrics.bytes_shuffled < 2 * len(rows)
