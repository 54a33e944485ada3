"""Test that key filters match a semi-join and are pushed down to every scan of an upserted table."""

import pytest

from airtally.operators.pruning import MAX_COLLECTED_ROWS, filter_by_keys
from airtally.sources.inputs import small_table
from airtally.sources.tables import DELETED, Table
from tests.support import physical_plan, sorted_tuples


@pytest.fixture(scope="module")
def hours(spark, tmp_path_factory):
    table = Table(spark, str(tmp_path_factory.mktemp("hours")), ["room_id"])
    table.replace(spark.range(2000).selectExpr("id AS room_id", "'old' AS state"))
    table.upsert(spark.range(2, 5).selectExpr("id AS room_id", "'new' AS state"))
    table.upsert(
        spark.range(4, 6).selectExpr(
            "id AS room_id", "'new' AS state", f"true AS {DELETED}"
        )
    )
    return table.read().select("state", "room_id")


@pytest.mark.parametrize(
    "count, pushed",
    [(4, "In(room_id"), (MAX_COLLECTED_ROWS + 1, "LessThanOrEqual(room_id")],
)
def test_key_filter_is_pushed_down_to_every_scan(spark, hours, count, pushed):
    ids = range(0, 2 * count, 2)
    keys_df = small_table(
        spark, [(room_id,) for room_id in [*ids, 0, None]], "room_id long"
    )
    filtered_df = filter_by_keys(hours, keys_df, "room_id")
    scans = [
        line for line in physical_plan(filtered_df).splitlines() if "FileScan" in line
    ]
    assert len(scans) == 3 and all(pushed in scan for scan in scans)
    assert sorted_tuples(filtered_df) == [
        ("new", 2),
        *(("old", room_id) for room_id in ids if room_id not in (2, 4)),
    ]


def test_null_key_matches_no_rows(spark, hours):
    assert filter_by_keys(
        hours, small_table(spark, [(None,)], "room_id long"), "room_id"
    ).isEmpty()
