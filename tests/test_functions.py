"""Test column expressions on hand-picked inputs."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from airtally.functions import times, topics
from airtally.functions.json_values import is_json, json_number
from airtally.ingest.readings import clean_readings
from airtally.sources.inputs import InputCatalog, small_table
from tests.support import at, physical_plan, table, sorted_tuples


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = small_table(spark, [(value,) for value in inputs], f"given {data_type}")
    return dict(df.select("given", column_fn(col("given"))).collect())


def test_only_strict_json_is_valid(spark):
    valid = [
        "612",
        " 612\n",
        "-0",
        "1e999",
        "null",
        "true",
        '""',
        "[1]",
        '{"value": 3}',
        '{"a":[{"b":"]"}]}',
    ]
    # Synthetic, deliberately malformed payloads.
    invalid = [None, "", " ", "612 ppm", "1,2", "0612", "+1", "1.", ".5", "NaN", "[1,]"]
    invalid += ["{bad", "{'value': 3}", '{"value": 3} ppm', '{"value": 03}']
    invalid += ['1,"END"]', "1],[2", '"a\tb"', "\ufeff1", "1\x0b", '"a']
    assert evaluate(spark, is_json, valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_is_json_matches_standard_library(spark, rng):
    def is_parseable(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    tokens = [*'[]{},:"-.e \n\\', "0", "1", "12", "true", "null", '"a"', '{"value": ']
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(500)}
    assert evaluate(spark, is_json, texts) == {
        text: is_parseable(text) for text in texts
    }


def test_is_json_handles_large_and_deeply_nested_values(spark):
    nested = "[" * 5000 + "]" * 5000
    digits = "1" * 1200
    long_key_json = '{"' + "n" * 60_000 + '": 1}'
    valid = [nested, digits, long_key_json, f'["a", {digits}, ":"]']
    # Synthetic, deliberately malformed payloads.
    invalid = [
        nested[:-1],
        f"{nested} ppm",
        f"{nested},1",
        f'{nested},"a":1',
        f"{nested}}}",
        f"0{digits}",
        " " * 2000,
    ]
    invalid += [
        long_key_json.replace('n"', 'n\t"'),
        long_key_json.replace('n"', 'n\\x"'),
        f"[{nested},NaN]",
        f'[{nested},"\\q"]',
    ]
    actual = evaluate(spark, is_json, valid + invalid)
    assert [actual[text] for text in valid + invalid] == [
        text in valid for text in valid + invalid
    ]


def test_json_number_parses_long_literals(spark):
    long_decimal = "612.5" + "0" * 1200
    numbers = {
        long_decimal: 612.5,
        f" {long_decimal}e1\n": 6125,
        "9" * 1200: None,
        f"{long_decimal} ppm": None,
    }
    wrapped = f'{{"value":{long_decimal}}}'
    assert evaluate(spark, json_number, [*numbers, wrapped]) == numbers | {
        wrapped: None
    }
    assert evaluate(spark, lambda text: json_number(text, unwrap=True), [wrapped]) == {
        wrapped: 612.5
    }


def test_json_number_parses_sensor_values(spark):
    numbers = {"612": 612, "-1.5": -1.5, "6930e-1": 693, '"700"': 700, '" 7 "': 7}
    numbers |= {'"1e3"': 1000, '"+.5"': 0.5}
    numbers |= {
        "true": 1,
        "false": 0,
        " 0\n": 0,
        '"\\u0036"': 6,
        "1" + "0" * 200: 1e200,
    }
    invalid = [None, "null", '"abc"', '""', "[1]", '{"value": 3}', '"NaN"', '"inf"']
    invalid += ['"1e999"', "1e999", "9" * 400, '"true"']
    invalid += [
        "612 ppm",
        '"612 ppm"',
        '"7,5"',
        '"６４０"',
        '"\\t7"',
        '"7\\n"',
        '"7d"',
        '"0x10"',
    ]
    assert evaluate(
        spark, json_number, [*numbers, *invalid]
    ) == numbers | dict.fromkeys(invalid)


def test_camera_payload_is_unwrapped_one_level(spark):
    expected = {
        "3": 3,
        '{"value": 3}': 3,
        ' {"lens":"wide","value":"4"}': 4,
        '{"value": true}': 1,
    }
    expected |= dict.fromkeys(
        ['{"n": 3}', '{"Value": 3}', '{"value": {"value": 3}}', '[{"value": 3}]']
    )
    assert (
        evaluate(spark, lambda text: json_number(text, unwrap=True), expected)
        == expected
    )


def test_topic_segments(spark):
    def parse_topic(topic):
        return struct(
            topics.is_subscribed(topic),
            topics.topic_type(topic),
            topics.topic_device(topic),
        )

    expected = {
        "iot/devices/co2/a": (True, "co2", "a"),
        "iot/devices/co2/a/x/y": (True, "co2", "a"),
        "iot/devices//": (True, "", ""),
        "iot/devices/co2": (True, "co2", None),
        "iot/devices": (True, None, None),
        "iot/devices2/co2/a": (False, "co2", "a"),
        None: (False, None, None),
    }
    assert evaluate(spark, parse_topic, expected) == expected


def test_malformed_times_of_day_return_null(spark):
    def combine_with_date(text):
        return times.combine_date_time(lit(date(2025, 1, 1)), text)

    malformed = [None, "", "24:00:00", "9:00:00", "09:00", "09:00:60", "09:00:00.5"]
    malformed += ["09:00:00\n", " 09:00:00"]
    assert evaluate(spark, combine_with_date, malformed) == dict.fromkeys(malformed)


def test_camera_count_is_parsed_despite_oversized_json_fields(any_session):
    large_fields = [
        '"deep": ' + "[" * 1001 + "]" * 1001,
        '"long": ' + "7" * 1200,
        f'"{"n" * 60_000}": 1',
    ]
    values = {"3": 3, "true": 1, '" 2.5e0 "': 2.5, "0." + "5" * 1200: 5 / 9}
    values |= dict.fromkeys(['"true"', "1e999", "null", "[3]", '{"value": 3}', "03"])
    expected = {f'{{"value": 3, {field}}}': 3 for field in large_fields}
    expected |= {
        f'{{{field}, "value": {value}}}': values[value]
        for field in large_fields
        for value in values
    }
    expected |= {
        f'{{"inner": {{"value": 3}}, {large_fields[0]}}}': None,
        f'{{"value": 3, {large_fields[1]}}} 4': None,
    }
    rows = [
        (i, "d", device_type, text, at(0))
        for i, text in enumerate(expected)
        for device_type in ("camera", "co2")
    ]
    readings = clean_readings(table(any_session, "measurements", rows))
    actual = sorted_tuples(readings, "measurement_id", "type", "reading")
    assert actual == [
        (i, "camera", number) for i, number in enumerate(expected.values()) if number
    ]


def test_typical_values_are_parsed_in_whole_stage_codegen(spark, odd_dir):
    plan_lines = physical_plan(
        clean_readings(InputCatalog(spark, odd_dir)["measurements"])
    ).splitlines()
    parse_nodes = [line for line in plan_lines if "parseJson" in line]
    assert (
        len(parse_nodes) == 1
        and "*(" in parse_nodes[0][:20]
        and "from_json" not in parse_nodes[0]
    )
