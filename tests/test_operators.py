"""Test the operators against brute-force implementations, on both sliced and unsliced series."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead

from airtally.operators.asof import Timeline
from airtally.operators.components import connected_components
from airtally.operators.intervals import (
    join_intervals,
    resolve_overlaps,
    anti_join_intervals,
)
from airtally.operators.salting import top_n_per_key
from airtally.operators.series import Series
from airtally.sources.inputs import small_table
from tests.support import assert_tables_equal, at, physical_plan, sorted_tuples

EVENT_SCHEMA = "key string, time timestamp_ntz, id bigint, value bigint"
INTERVAL_SCHEMA = "key string, rank bigint, start timestamp_ntz, end timestamp_ntz"
ORDER_COLUMNS = ["time", "id"]
PARAMETRIZE_KEYS = pytest.mark.parametrize(
    "keys", [["key"], []], ids=["keyed", "keyless"]
)


def events(seed, count):
    """Generate skewed events: about half share one hot key, and a third of those share one timestamp."""
    rng = Random(seed)
    return [
        (
            rng.choice(["hot"] * 4 + ["a", "b", "", None]),
            at(rng.choice([100.000001, rng.randrange(300), rng.randrange(300)])),
            seed * 10_000 + i,
            rng.choice([None, *range(-5, 50)]),
        )
        for i in range(count)
    ]


@PARAMETRIZE_KEYS
def test_sliced_windows_match_native_windows(strained, keys):
    df = small_table(strained, events(1, 900), EVENT_SCHEMA)
    series = Series.of(df, keys, ORDER_COLUMNS)
    assert series.locate(df).select(series.cuts.column).distinct().count() > 15

    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    value = col("value")
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(desc, ORDER_COLUMNS))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def assert_columns_match(actual_df, **expected):
        assert_tables_equal(
            actual_df.select("id", *expected),
            df.withColumns(expected).select("id", *expected),
        )

    for lag_offset, lead_offset in ((90, 7), (1, 1)):
        shifted_df = series.shifted(
            df, {"a": (value, lag_offset), "b": (value, -lead_offset)}
        )
        assert_columns_match(
            shifted_df,
            a=lag(value, lag_offset).over(window),
            b=lead(value, lead_offset).over(window),
        )
    forward_df = series.running(df, sums={"a": col("id")}, maxima={"b": value})
    assert_columns_match(
        forward_df, a=F.sum("id").over(window), b=F.max(value).over(window)
    )
    backward_df = series.running(
        df, maxima={"a": value}, backward=True, include_current=False
    )
    assert_columns_match(backward_df, a=F.max(value).over(following_window))
    count = F.count("*")
    assert_columns_match(
        series.numbered(df, "a", "b"),
        a=count.over(window),
        b=count.over(Window.partitionBy(*keys)),
    )


def test_hot_key_with_identical_timestamps_is_partitioned_evenly(spark):
    df = spark.range(3_000_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "0 AS time", "id"
    )
    series = Series.of(df, ["key"], ORDER_COLUMNS)
    group_sizes_df = series.locate(df).groupBy(*series.groups).count()
    assert group_sizes_df.agg(F.max("count")).first()[0] < 150_000
    assert group_sizes_df.filter("key >= 0").count() == 5000


def test_short_series_are_not_sliced(spark):
    assert Series.of(
        small_table(spark, events(1, 900), EVENT_SCHEMA), ["key"], ORDER_COLUMNS
    ).groups == ("key",)


@PARAMETRIZE_KEYS
@pytest.mark.parametrize("right_rows", [0, 5, 400])
def test_asof_joins_match_brute_force(strained, keys, right_rows):
    left = events(1, 500)
    right = events(2, right_rows)

    def find_expected_matches(key, time):
        candidates = sorted(
            (t, i) for k, t, i, _ in right if not keys or (key is not None and k == key)
        )
        before = [event for event in candidates if event[0] <= time][-1:]
        after = [event for event in candidates if event[0] > time][:1]
        nearest = sorted(before + after, key=lambda event: abs(event[0] - time))[:1]
        within_tolerance = [
            event for event in nearest if abs(event[0] - time) <= timedelta(seconds=2)
        ]
        return [
            matches[0][1] if matches else None
            for matches in (before, after, nearest, within_tolerance)
        ]

    timeline = Timeline.of(
        *(small_table(strained, side, EVENT_SCHEMA) for side in (left, right)),
        keys,
        ORDER_COLUMNS,
    )
    joined_dfs = [
        timeline.latest("match"),
        timeline.following("match"),
        timeline.nearest("match"),
    ]
    joined_dfs.append(timeline.nearest("match", timedelta(seconds=2)))
    expected = [
        (event_id, find_expected_matches(key, time)) for key, time, event_id, _ in left
    ]
    for index, joined_df in enumerate(joined_dfs):
        actual_df = joined_df.select("id", col("match.id").alias("partner"))
        assert sorted_tuples(actual_df) == [
            (event_id, match_ids[index]) for event_id, match_ids in expected
        ]


def test_nearest_breaks_ties_towards_earlier_row(spark):
    right = [
        ("k", at(10), 1, 1),
        ("k", at(10), 2, 2),
        ("k", at(20), 3, 3),
        ("k", at(20), 4, 4),
    ]
    left = [("k", at(second), second, 0) for second in (0, 10, 14, 15, 16, 20, 1000)]
    timeline = Timeline.of(
        small_table(spark, left, EVENT_SCHEMA),
        small_table(spark, right, EVENT_SCHEMA),
        ["key"],
        ORDER_COLUMNS,
    )
    matches = sorted_tuples(timeline.nearest("match"), "id", "match.value")
    assert [value for _, value in matches] == [1, 2, 2, 2, 3, 4, 4]


def intervals(count):
    rng = Random(3)
    rows = [
        ("a", -1, at(250), datetime(9999, 12, 31)),
        ("b", -2, None, at(300)),
        ("b", -3, at(0), None),
    ]
    for rank in rng.sample(range(count), count):
        start = rng.randrange(300)
        length = rng.choice([-5, 0, 1, 10, 10, 60])
        rows.append(
            (
                rng.choice(["hot"] * 8 + ["a", "", None]),
                rank,
                at(start),
                at(start + length),
            )
        )
    return rows


def covering(interval_rows, keys, key, time):
    candidates = [
        row for row in interval_rows if not keys or (key is not None and row[0] == key)
    ]
    return [
        rank
        for _, rank, start, end in candidates
        if start and end and start <= time <= end
    ]


def test_interval_joins_match_nested_loop_join(any_session):
    points = events(1, 300) + [("a", None, -1, 0), ("a", datetime(3000, 1, 1), -2, 0)]
    interval_rows = intervals(40)
    input_dfs = small_table(any_session, points, EVENT_SCHEMA), small_table(
        any_session, interval_rows, INTERVAL_SCHEMA
    )
    ranks = {
        event_id: covering(interval_rows, ["key"], key, time) if time else []
        for key, time, event_id, _ in points
    }
    expected_pairs = sorted(
        (event_id, rank) for event_id in ranks for rank in ranks[event_id]
    )
    assert (
        sorted_tuples(join_intervals(*input_dfs, ["key"], "time"), "id", "rank")
        == expected_pairs
    )
    expected_unmatched = sorted(
        (event_id,) for event_id in ranks if not ranks[event_id]
    )
    assert (
        sorted_tuples(anti_join_intervals(*input_dfs, ["key"], "time"), "id")
        == expected_unmatched
    )


def test_intervals_of_any_length_use_single_equi_join_on_hour(strained):
    year_seconds = 365 * 86_400
    interval_rows = [
        ("a", 1, at(0), at(year_seconds)),
        ("a", 2, at(0), datetime(9999, 12, 31)),
        ("a", 3, at(0), at(10)),
    ]
    timestamps = [
        datetime(1970, 1, 1),
        at(5),
        at(4096 * 3600 + 5),
        at(year_seconds),
        at(year_seconds + 1),
    ]
    points_df = small_table(
        strained, [("a", time, i, 0) for i, time in enumerate(timestamps)], EVENT_SCHEMA
    )
    joined_df = join_intervals(
        points_df,
        small_table(strained, interval_rows, INTERVAL_SCHEMA),
        ["key"],
        "time",
    )
    assert sorted_tuples(joined_df, "id", "rank") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (4, 2),
    ]
    (join_node,) = (
        line for line in physical_plan(joined_df).splitlines() if "Join" in line
    )
    assert "SortMergeJoin" in join_node and "_hour" in join_node.partition(", Inner")[0]


def test_top_n_per_key_uses_salting_for_large_n(spark):
    top_n_df = top_n_per_key(
        spark.range(9000).selectExpr("id", "id % 2 AS key"), "key", ["id"], 1500
    )
    assert sorted_tuples(top_n_df) == [(i, i % 2, i // 2 + 1) for i in range(3000)]
    assert "salt" in physical_plan(top_n_df)


@PARAMETRIZE_KEYS
def test_resolve_overlaps_selects_lowest_rank_at_each_timestamp(any_session, keys):
    interval_rows = intervals(300)
    segments = resolve_overlaps(
        small_table(any_session, interval_rows, INTERVAL_SCHEMA), keys, "rank"
    ).collect()
    for key in ("hot", "a", "b", ""):
        key_segments = [row for row in segments if not keys or row.key == key]
        for time in (
            at(second + offset)
            for second in range(-1, 370, 3)
            for offset in (-1e-6, 0, 1e-6)
        ):
            ranks = covering(interval_rows, keys, key, time)
            actual = [
                (row.rank, row.covering)
                for row in key_segments
                if row.start <= time <= row.end
            ]
            assert actual == ([(min(ranks), len(ranks))] if ranks else [])


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (1000, 2000),
    ]
    expected = [(node, 0) for node in range(300)] + [
        (node, 1000) for node in [*range(1000, 1200), 2000]
    ]
    components_df = connected_components(small_table(spark, edges, "a int, b int"))
    assert sorted_tuples(components_df) == [*expected, (5000, 5000)]
