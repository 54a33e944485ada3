"""Test that reading a large table after an upsert shuffles only the potentially affected rows."""

import pytest

from airtally.sources.tables import DELETED, Table
from tests.support import work_of


@pytest.mark.alone
def test_rooms_without_changes_are_not_shuffled(strained, tmp_path):
    feature_table = Table(strained, str(tmp_path / "features"), ["room_id", "id"])
    feature_table.replace(
        strained.range(120_000).selectExpr("id % 100 AS room_id", "id", "1 AS value")
    )
    changes = strained.range(0, 300, 100).selectExpr(
        "0L AS room_id", "id", "5 AS value"
    )
    feature_table.upsert(changes.withColumn(DELETED, changes.id == 0))
    with work_of(strained) as metrics:
        assert tuple(
            feature_table.read().selectExpr("count(*)", "sum(value)").first()
        ) == (119_999, 120_007)
    assert metrics.bytes_shuffled < 120_000
