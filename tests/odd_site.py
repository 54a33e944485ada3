"""Synthetic input tables for a small site, covering ties, boundary cases and corrupt data."""

import math
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path
from random import Random

from airtally.models.network import LAYER_SIZES
from tests.support import at, write_input_file, make_room

# Deliberately corrupted or unusual device values.
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "null",
    "true",
    "false",
    "0",
    "-3",
    "0612",
    "612 ppm",
    '"612 ppm"',
    '" 7 "',
    '"1e3"',
    '"NaN"',
    "NaN",
    '"1e999"',
    "6.5e2",
    "[1]",
    "[1,]",
    "{}",
    '{"value": 4}',
    '{"value":"5"}',
    "{'value': 1}",
    '{"value": {"value": 2}}',
    '{"Value": 9}',
    '{"value": 3',
    " 800\n",
    "1,2",
    '"６４０"',
]

ROOMS = [
    make_room(10, 0, 4000),
    make_room(11, 0, 4000),
    make_room(7, 1500, 2800, camera="c2"),
    make_room(12, 4000, 9000),
    make_room(13, 9000, 0),
    make_room(14, None, 9000),
    make_room(15, 0, 9000, m3=None),
    make_room(20, 0, 9000, sensor="both", camera="both", m3=0.0),
    make_room(21, 0, 9000, sensor="", camera="silent"),
    make_room(22, 100, 100, sensor=None, camera=None),
    (
        23,
        None,
        "None",
        "c2",
        50.0,
        20.0,
        datetime(1969, 12, 31),
        datetime(9999, 12, 31),
    ),
    (2**40, " Büro ", "s", None, 60.0, 20.0, at(0.5), at(3599.999999)),
]


def make_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table except `images`."""
    rng = Random(seed)
    sent_readings = _make_sent_readings(rng)
    frames = [
        (
            frame_id,
            rng.choice(["c", "c", "c2", None, "None"]),
            "shots/image_20250616_230000.jpg",
            at(second),
        )
        for frame_id, second in enumerate(rng.choices(range(0, 6000, 50), k=150))
    ]
    sensor_reads = [
        (
            rng.choice(["s", "s", None]),
            at(second),
            rng.choice([None, 0, -1, *range(500, 520)]),
        )
        for second in rng.choices(range(0, 4000, 20), k=600)
    ]
    stored = [row for row in sent_readings if rng.random() < 0.7]
    unstored = sorted(set(sent_readings) - set(stored))
    latest_readings = [
        (100, "c", "camera", "1", at(57_300)),
        (101, "c2", "camera", "1", at(57_299)),
    ]
    return {
        "measurements": stored + latest_readings,
        "messages": _make_messages(
            rng, unstored + rng.sample(stored, len(stored) * 2 // 3)
        ),
        "rooms": ROOMS,
        "room_changes": _make_room_changes(rng),
        "sensor_reads": sensor_reads + [("s", at(700), 505)] * 120,
        "frames": frames,
        "detections": [
            (rng.randrange(10, 170), rng.choice([0, 0, 1, 2, 3, 99]))
            for _ in range(500)
        ],
        "classes": [
            (0, "person"),
            (1, "person poster"),
            (2, "chair"),
            (3, "person"),
            (4, "globe"),
        ],
        "depth_maps": _make_depth_maps(rng),
        "room_models": [
            (room_id, at(3000), *make_saved_network(rng))
            for room_id in (7, 10, 20, 404)
        ],
        "general_model": [("general", at(0), *make_saved_network(rng))],
    }


def write(data_dir: Path, seed: int = 1) -> str:
    """Write the generated tables to `data_dir` and return its path."""
    for name, rows in make_tables(seed).items():
        write_input_file(data_dir, name, rows)
    return str(data_dir)


def make_saved_network(rng: Random) -> tuple:
    """Return the `layers`, `mean` and `scale` of an untrained network."""

    def sample_normal(count: int) -> list[float]:
        return [rng.gauss(0, 0.3) for _ in range(count)]

    layers = [
        ([sample_normal(n_in) for _ in range(n_out)], sample_normal(n_out))
        for n_in, n_out in pairwise(LAYER_SIZES)
    ]
    return (
        layers,
        [900.0, 80.0, 30.0, *sample_normal(8)],
        [100.0, 20.0, 5.0, *[50.0] * 4, *[0.5] * 4],
    )


def _make_sent_readings(rng: Random) -> list[tuple]:
    """Generate device readings on a five-second grid, so timestamp ties and exact boundary values are common."""
    intervals = [0, 5, 10, 10, 10, 10, 15, 20, 30] * 12 + [300, 305]
    rows = []
    for device, kind, count in [
        ("s", "co2", 480),
        ("s", "humidity", 20),
        ("both", "co2", 220),
        ("", "co2", 200),
        ("None", "co2", 200),
        ("c", "camera", 350),
        ("c2", "camera", 60),
        ("both", "camera", 90),
        ("stray", "CO2", 5),
        ("stray", "co2", 5),
    ]:
        second = rng.choice([-60, 0])
        for _ in range(count):
            second += rng.choice(intervals)
            occupancy = max(0, round(4 * math.sin(second / 400)) + rng.randrange(2))
            value = str(
                900
                + round(200 * math.sin(second / 400 - 1))
                + rng.choice([0, 1, 5, 250, -100])
            )
            if kind == "camera":
                value = rng.choice(["{}", '{{"value": {}}}']).format(occupancy)
            value = rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.1 else value
            rows.append((device, kind, value, at(second)))
    rows += [
        ("s", "co2", str(rng.choice([700, 800, 1000, 1100])), at(2000))
        for _ in range(700)
    ]
    rows += [("both", "co2", "777", at(4999 + micros / 1e6)) for micros in range(55)]
    rows += [("c", "camera", "9", at(2000)), ("s", "co2", "500", None)]
    rows += [("None", "co2", "400", datetime(1969, 12, 31, 23, 59, 59, 500_000))] * 3
    rng.shuffle(rows)
    return [(2**33 + 3 * i, *row) for i, row in enumerate(rows)]


def _make_messages(rng: Random, readings: list[tuple]) -> list[tuple]:
    rows = [
        (key, time, f"iot/devices/{kind}/{device}", value)
        for key, device, kind, value, time in readings
    ]
    topics = [
        None,
        "sensor/co2",
        "sensor/co2",
        "iot/devices",
        "iot/devices/co2",
        "iot/devices//",
    ]
    topics += ["iot/devices2/co2/s", " iot/devices/co2/s", "iot/devices/co2/s/raw"]
    rows += [(i, at(500 - i), topic, str(600 + i)) for i, topic in enumerate(topics)]
    return rows + rng.choices(rows, k=100)


def _make_room_changes(rng: Random) -> list[tuple]:
    dates = [None, date(2025, 6, 16), date(2025, 6, 16), date(2025, 6, 17)]
    times = [
        None,
        "23:10:00",
        "23:10:00",
        "00:30:00",
        "24:00:00",
        "9:00:00",
        "23:10:00\n",
        "23:10",
    ]
    rows = [
        (
            i - 20,
            at(rng.randrange(-400, 9000, 5)),
            rng.choice(["add", "add", "update", "update", "delete", "Add"]),
            rng.choice([None, 10, 12, 12, 12, 12, 13, 30, 31, 32, 33, 34]),
            rng.choice([None, "", f"version {i}"]),
            rng.choice([None, "s", "s", "both", "c"]),
            rng.choice([None, "c", "c2", "both"]),
            rng.choice([None, -1.0, 0.0, 70.0, 80.0, 90.0]),
            rng.choice([None, 20.0, 25.0, 30.0]),
            *(rng.choice(values) for values in (dates, times, dates, times)),
        )
        for i in range(120)
    ]
    return rows + rng.choices(rows, k=20)


def _make_depth_maps(rng: Random) -> list[tuple]:
    def sample_depths(count: int) -> list[float | None]:
        invalid_depths = [None, math.nan, math.inf, 0.0, -500.0]
        return [
            rng.choice(invalid_depths + [rng.uniform(1e3, 5e3)] * 45)
            for _ in range(count)
        ]

    sizes = [None, math.nan, 1e-4, 1e-3]
    return [
        *((i, 9, 13, rng.choice(sizes), sample_depths(117)) for i in range(10, 50)),
        (0, 20, 20, 1e-4, [2000.0] * 400),
        (1, 1, 70, 1e-4, [2000.0] * 70),
        (2, 1, 1, 1e-4, [5.0]),
        (3, 4, 4, 1e-4, sample_depths(15)),
        (4, 4, 4, 1e-4, None),
        (5, 0, 4, 1e-4, []),
        (6, -2, -2, 1e-4, sample_depths(4)),
        (7, 10, 10, 1e-4, [0.0] * 100),
        (8, 10, 10, 0.0, [1000.0, 2000.0] * 50),
        (9, 65536, 65536, 1e-4, []),
        (999, 2, 2, 1e-4, [None, math.nan, 1.0, 2.0]),
    ]
