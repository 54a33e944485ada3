"""Check queries against hand-computed results on small synthetic sites covering ties and boundary values."""

import math
from datetime import date

import pytest

from airtally.cli import jobs
from tests.support import (
    at,
    make_co2_model,
    write_input_file,
    make_room,
    submit_checks,
    sorted_tuples,
)

DAY = date(2025, 6, 16)


def measured(*series: tuple[str, str, list[tuple]]) -> list[tuple]:
    """Build measurement rows with sequential IDs from (device, type, [(second, value), ...]) tuples."""
    rows = [
        (device, device_type, str(value), at(second))
        for device, device_type, values in series
        for second, value in values
    ]
    return [(measurement_id, *row) for measurement_id, row in enumerate(rows)]


def make_room_change(
    change_id, second, change_type, room_id, m3=50.0, start_time="23:00:10"
) -> tuple:
    form_fields = f"form {change_id}", "s", "c", m3, 20.0, DAY, start_time, None, None
    return change_id, at(second), change_type, room_id, *form_fields


WARM_UP = [(second, 500) for second in range(90)]
SITES = {
    # Readings 90 to 92 have complete features. The general model predicts 2, 4 and 3 people; room 1's predicts 3 fewer.
    "scored": {
        "measurements": measured(
            ("s", "co2", [*WARM_UP, (100, 600), (400, 800), (400, 700)]),
            ("c", "camera", [(100, 2), (400, 3)]),
        ),
        "rooms": [make_room(1, 0, 1000), make_room(2, 0, 100)],
        "general_model": [make_co2_model("general", 0, 0.0)],
        "room_models": [make_co2_model(1, 100, -3.0), make_co2_model(9, 0, 0.0)],
    },
    "edited": {
        "measurements": measured(
            ("s", "co2", [(0, 500)]), ("c", "camera", [(300, "broken")])
        ),
        "rooms": [
            make_room(1, 0, 10),
            make_room(2, 10, 20, camera="d"),
            make_room(3, 21, 30),
            make_room(4, 30, 0),
        ],
        "room_changes": [
            *[make_room_change(1, 300, "update", 1, start_time="24:00:00")] * 2,
            make_room_change(2, 301, "add", 1),
            make_room_change(3, 0, "delete", 2),
            make_room_change(4, 299, "update", 2),
            make_room_change(5, 5, "add", 2, m3=0.0),
            make_room_change(6, 300, "update", 3, m3=-1.0),
            make_room_change(7, 0, "delete", 4),
        ],
    },
    "aired": {
        "measurements": measured(
            (
                "s",
                "co2",
                [
                    (0, 1000),
                    (60, 1001),
                    (120, 800),
                    (180, 799),
                    (481, 1200),
                    (601, 900),
                ],
            ),
            (
                "c",
                "camera",
                [(0, 1), (300, 3), (180, 5), (300, 0), (600, 2), (600, "null")],
            ),
        ),
        "rooms": [make_room(1, 0, 600)],
    },
    # From reading 90 on, the change over 30 readings is 250 + 10 * people - 0.5 * the lagged reading.
    "ventilated": {
        "measurements": measured(
            ("s", "co2", [*WARM_UP[:60], (60, 400), (61, 600), *WARM_UP[62:]]),
            ("s", "co2", [(120, 460), (180, 560), (240, 800)]),
            ("c", "camera", [(120, 1), (180, 1), (240, 30)]),
        ),
        "rooms": [make_room(1, 0, 240)],
    },
    "watched": {
        "frames": [
            (1, "c", "image_20250616_230000.jpg", at(0)),
            (2, "c", "image_20250616_230500.jpg", at(300)),
            (3, "c", "image_20250616_230500.jpg", at(301)),
        ],
        "detections": [(1, 0), (1, 0), (1, 1), (3, 0), (1, 7), (8, 0)],
        "classes": [(0, "person"), (1, "person poster")],
        "rooms": [make_room(1, 0, 300)],
    },
}

Z = math.sqrt(1.5)
# Query name -> (site, columns to compare with an optional WHERE clause, expected rows).
EXPECTED = {
    "predict_occupancy": (
        "scored",
        "*",
        [
            (1, 90, at(100), -1, 2),
            (1, 91, at(400), 1, 4),
            (1, 92, at(400), 0, 3),
            (2, 90, at(100), None, 2),
        ],
    ),
    "predict_with_refitted_scaler": (
        "scored",
        "room_id, measurement_id, predicted_occupancy_room_specific, predicted_occupancy_general",
        [(1, 90, -3, 0), (1, 91, Z - 3, Z), (1, 92, -3, 0), (2, 90, None, 0)],
    ),
    "smooth_occupancy": (
        "scored",
        "room_id, measurement_id, estimate, window_rows, smoothed",
        [(1, 90, -1, 1, -1), (1, 91, 1, 3, 0), (1, 92, 0, 3, 0), (2, 90, 2, 1, 2)],
    ),
    "site_occupancy": ("scored", "*", [(at(0), 1, 0, 0), (at(300), 1, 0.5, 0.5)]),
    "evaluate_saved_models": (
        "scored",
        "*",
        [
            (1, 3, 22 / 3, 1 / 3, -8 / 3, 1 / 3, "general"),
            (2, 1, None, 0, None, 0, "general"),
        ],
    ),
    "worst_predictions": (
        "scored",
        "room_id, position, measurement_id, actual, predicted",
        [(1, 1, 91, 3, 4), (1, 2, 90, 2, 2), (1, 3, 92, 3, 3), (2, 1, 90, 2, 2)],
    ),
    "feature_importance": (
        "scored",
        "* WHERE feature IN ('co2_value', 'm3')",
        [("co2_value", 1 / 3, 22 / 3), ("m3", 1 / 3, 1 / 3)],
    ),
    "feature_drift": (
        "scored",
        "* WHERE feature = 'co2_value'",
        [(DAY, "co2_value", 4, 2.75, 8.25**0.5, 1)],
    ),
    "model_store_audit": (
        "scored",
        "*",
        [
            (1, at(100), 3, 2, "stale"),
            (2, None, 1, 1, "missing"),
            (9, at(0), 0, 0, "orphan"),
        ],
    ),
    "clock_time_changes": (
        "scored",
        "measurement_id, change_30s, change_60s, change_300s WHERE room_id = 1 AND co2_value > 500",
        [(90, 100, 100, None), (91, None, None, 200), (92, None, None, 100)],
    ),
    "apply_room_changes": (
        "edited",
        "room_id, room_name, m3, start_measurements, end_measurements",
        [
            (1, "form 1", 50, None, None),
            (2, "form 5", 0, at(10), at(86_405)),
            (3, "room 3", 90, at(21), at(30)),
        ],
    ),
    "room_history": (
        "edited",
        "room_id, version, opened_by, closed_by, valid_to WHERE room_id < 3",
        [
            (1, 1, None, 1, at(300)),
            (1, 2, 1, None, None),
            (2, 1, None, 3, at(0)),
            (2, 2, 5, None, None),
        ],
    ),
    "rejected_room_changes": ("edited", "change_id", [(6,)]),
    "validate_room_changes": (
        "edited",
        "change_id, sizes_ok, co2_active, camera_active, valid",
        [
            (1, True, True, True, True),
            (2, True, False, True, False),
            (4, True, True, False, False),
            (5, True, True, False, False),
            (6, False, True, True, False),
        ],
    ),
    "overlapping_sessions": ("edited", "*", [(1, 2, "s", at(10), at(10))]),
    "device_daily_health": (
        "aired",
        "*",
        [("camera", "c", DAY, 6, 1, 2, 1, 300), ("co2", "s", DAY, 6, 0, 0, 0, 301)],
    ),
    "unassigned_readings": ("aired", "*", [("co2", "s", DAY, 1, at(601), at(601))]),
    "session_coverage": (
        "aired",
        "*",
        [(1, "camera", 5, 600, 300, 0), (1, "co2", 5, 600, 301, 301)],
    ),
    "resample_room_series": (
        "aired",
        "* WHERE date_format(grid_at, 'mm:ss') IN ('00:50', '04:50', '05:00', '08:00')",
        [
            (1, at(50), 1000, 1),
            (1, at(290), 799, 5),
            (1, at(300), 799, 0),
            (1, at(480), 799, 0),
        ],
    ),
    "room_usage_rollup": (
        "aired",
        "* WHERE level IN ('all', 'hour')",
        [
            ("all", "", -1, -1, 5, 5, 960, 1200, 2.2, 5),
            ("hour", "room 1", 1, 23, 5, 5, 960, 1200, 2.2, 5),
        ],
    ),
    "occupied_periods": (
        "aired",
        "*",
        [(1, 1, at(0), at(300), 3, 3, 5), (1, 2, at(600), at(600), 1, 2, 2)],
    ),
    "high_co2_episodes": (
        "aired",
        "*",
        [(1, 1, at(60), at(180), 1001, 5), (1, 2, at(481), None, 1200, 2)],
    ),
    "room_previews": (
        "aired",
        "position, measurement_id",
        [(1, 0), (2, 6), (3, 1), (4, 2), (5, 3)],
    ),
    "device_series": (
        "aired",
        "reading WHERE type = 'camera'",
        [(0,), (1,), (2,), (3,), (5,)],
    ),
    "ventilation_fit": ("ventilated", "*", [(1, 3, 250, 10, 0.5)]),
    "co2_sensor_faults": (
        "ventilated",
        "measurement_id, local_median, spike, stuck WHERE measurement_id > 58",
        [(59, 500, False, True), (92, 500, True, False)],
    ),
    "co2_lag_correlation": (
        "ventilated",
        "*",
        [(1, 0, 3, 290 / math.sqrt(91_600)), (1, 1, 2, None), (1, 2, 1, None)],
    ),
    "people_per_frame": ("watched", "frame_id, people", [(1, 2), (2, 0), (3, 1)]),
    "class_histogram": (
        "watched",
        "frame_id, class_id, objects",
        [(1, 0, 2), (1, 1, 1), (2, 0, 0), (2, 1, 0), (3, 0, 1), (3, 1, 0)],
    ),
    "class_count_maps": (
        "watched",
        "objects WHERE frame_id = 3",
        [('{"person":1,"person poster":0}',)],
    ),
    "room_objects": (
        "watched",
        "*",
        [(1, 0, "person", 2, 1, 2, 1), (1, 1, "person poster", 2, 1, 1, 0.5)],
    ),
    "expire_frames": (
        "watched",
        "frame_id, expired_at",
        [(1, at(301)), (2, None), (3, None)],
    ),
    "misnamed_frames": ("watched", "frame_id, seconds_after_name", [(3, 1)]),
}


@pytest.fixture(scope="module")
def sites(tmp_path_factory):
    sites_dir = tmp_path_factory.mktemp("sites")
    for site, tables in SITES.items():
        for table_name, rows in tables.items():
            write_input_file(sites_dir / site, table_name, rows)
    return sites_dir


@pytest.fixture(scope="module")
def results(request, spark, sites):
    def run_query(name: str) -> list[tuple]:
        site, selection, _ = EXPECTED[name]
        columns, _, condition = selection.partition(" WHERE ")
        return sorted_tuples(
            jobs()[name](spark, str(sites / site)).filter(condition or "true"),
            *columns.split(", "),
        )

    yield from submit_checks(request, run_query)


@pytest.mark.parametrize("case", [(name,) for name in EXPECTED], ids=list(EXPECTED))
def test_query_matches_hand_computed_rows(results, case):
    def approx_if_numeric(value):
        return pytest.approx(value, abs=1e-9) if type(value) in (int, float) else value

    assert results[case].result() == [
        tuple(map(approx_if_numeric, row)) for row in EXPECTED[case[0]][2]
    ]


def test_device_is_recent_for_exactly_five_minutes(spark, sites):
    input_dir = str(sites / "edited")
    recent = [
        sorted_tuples(jobs()["recent_devices"](spark, input_dir, at(now)))
        for now in (0, 300, 301)
    ]
    assert recent == [[("camera", "c"), ("co2", "s")]] * 2 + [[("camera", "c")]]
