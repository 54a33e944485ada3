"""Tests that archiving shuffles rows only to write them."""

import pytest

from airtally.ingest.archive import archive_old, with_archived
from airtally.ingest.store import MeasurementStore
from tests.support import at, make_room, table, sorted_tuples, work_of


@pytest.mark.alone
def test_archive_shuffle_size_is_close_to_one_full_write(strained, tmp_path):
    rows = [(i, "st"[i % 2], "co2", str(i % 900), at(i)) for i in range(10_000)]
    store = MeasurementStore(strained, str(tmp_path))
    with work_of(strained) as seed_metrics:
        store.seed(table(strained, "measurements", rows))
    rooms_df = table(
        strained,
        "rooms",
        [
            make_room(1, 7000, 9000),
            make_room(2, 6000, 8000),
            make_room(3, 0, 7999, "t"),
        ],
    )
    with work_of(strained) as archive_metrics:
        assert archive_old(store, rooms_df, at(7 * 86_400 + 8000))[1:] == (7000, 3000)
    assert archive_metrics.bytes_shuffled < 1.5 * seed_metrics.bytes_shuffled
    assert sorted(sorted_tuples(with_archived(store).drop("archived_at"))) == rows
