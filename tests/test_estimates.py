"""Test that approximate queries and clustering stay within their error bounds."""

import numpy as np
import pytest

from airtally.reports import devices, queries
from airtally.reports.clusters import cluster_rooms
from airtally.sources.inputs import small_table
from tests.support import (
    run_reference_query,
    make_room,
    run_sql,
    sample_dir,
    table,
    sorted_tuples,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def test_approx_quantiles_are_readings_within_rank_tolerance(spark, folder):
    readings = (
        run_reference_query("clean_readings", folder).to_pandas().query("type == 'co2'")
    )
    sorted_readings = {
        device: np.sort(group.reading)
        for device, group in readings.groupby("device_id")
    }
    estimates = queries.approx_co2_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == [
        (device, len(group)) for device, group in sorted_readings.items()
    ]
    for device, count, *values in estimates:
        for quantile, value in zip((0.05, 0.5, 0.95), values, strict=True):
            ranks = np.flatnonzero(sorted_readings[device] == value) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1


def test_approx_device_counts_are_within_tolerance(spark, folder):
    exact = run_sql(
        """
        WITH heard AS (SELECT *, datetime::DATE AS day FROM measurements WHERE type IN ('co2', 'camera'))
        SELECT type, day, count(*), count(DISTINCT device_id),
               (SELECT count(DISTINCT device_id) FROM heard week
                WHERE week.type = heard.type AND week.day BETWEEN heard.day - 6 AND heard.day)
        FROM heard WHERE day IS NOT NULL GROUP BY type, day ORDER BY type, day
        """,
        folder,
    )
    estimates = sorted_tuples(queries.approx_device_counts(spark, folder))
    for estimated, row in zip(estimates, exact.to_pylist(), strict=True):
        expected = tuple(row.values())
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_device_counts_are_within_tolerance_at_high_cardinality(spark):
    measurements = spark.range(400_000).selectExpr(
        "'co2' AS type",
        "string(id % 300000) AS device_id",
        "timestamp_ntz '2025-01-01' + make_dt_interval(int(id / 200000)) AS datetime",
    )
    estimates = sorted_tuples(
        devices.device_counts(measurements), "day", "devices_day", "devices_week"
    )
    assert [count for row in estimates for count in row[1:]] == pytest.approx(
        [2e5, 2e5, 2e5, 3e5], rel=0.05
    )


def test_busiest_devices_meet_frequency_threshold(spark, folder):
    counts = (
        run_sql("SELECT device_id FROM measurements", folder)
        .to_pandas()
        .device_id.value_counts()
    )
    total = counts.sum()
    expected = [
        (device, count, total)
        for device, count in counts.items()
        if count >= 0.015 * total
    ]
    assert sorted_tuples(queries.approx_busiest_devices(spark, folder)) == sorted(
        expected
    )


def test_clusters_are_converged_compact_and_deterministic(spark, strained):
    result = (
        queries.cluster_rooms(spark, sample_dir("sf0.01"))
        .toPandas()
        .sort_values("room_id")
    )
    series = run_reference_query("room_series", sample_dir("sf0.01")).to_pandas()
    means = series.pivot_table("reading", "room_id", "type").dropna()
    rooms_with_volume = run_sql(
        "SELECT room_id FROM rooms WHERE m3 IS NOT NULL", sample_dir("sf0.01")
    )["room_id"]
    means = means[means.index.isin(rooms_with_volume.to_pylist())]
    np.testing.assert_allclose(
        result[["mean_co2", "mean_people"]], means[["co2", "camera"]]
    )

    features = result[["m3", "mean_co2", "mean_people"]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.cluster.unique()) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.cluster).all()
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * (points.to_numpy() ** 2).sum()
    rerun_df = queries.cluster_rooms(strained, sample_dir("sf0.01"))
    assert sorted_tuples(rerun_df, "room_id", "cluster") == list(
        zip(result.room_id, result.cluster)
    )


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        ([], []),
        ([5, 5], [0, 0]),
        ([9, 5, 9, 7], [0, 1, 0, 2]),
        ([1] * 40 + [2, 50, 900, 9000], [0] * 41 + [1, 2, 3]),
    ],
)
def test_identical_rooms_share_a_cluster(spark, volumes, expected):
    rooms = table(
        spark,
        "rooms",
        [make_room(room_id, 0, 1, m3=float(m3)) for room_id, m3 in enumerate(volumes)],
    )
    readings = [
        (room_id, device_type, 1.0)
        for room_id in range(len(volumes))
        for device_type in ("co2", "camera")
    ]
    readings = small_table(
        spark, readings, "room_id bigint, type string, reading double"
    )
    assert sorted_tuples(cluster_rooms(readings, rooms), "room_id", "cluster") == list(
        enumerate(expected)
    )
