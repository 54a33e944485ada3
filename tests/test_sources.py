"""Tests for the input catalog, output tables, staging and JSON dumps."""

import json
import re
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from airtally.ingest.dump import read_dump, write_dump
from airtally.ingest.queries import import_measurement_dump
from airtally.ingest.store import MeasurementStore, measurement_table
from airtally.plans.maintenance import compact_table
from airtally.session import with_defaults
from airtally.sources import tables
from airtally.sources.inputs import InputCatalog, SchemaError, small_table
from airtally.sources.scratch import (
    get_shared_folder,
    staged,
    tidy_but_for_result,
    tidy_staging,
)
from airtally.sources.tables import DELETED, Table
from airtally.streaming.queries import stream_device_uptime
from airtally.streaming.rooms import RoomWindows
from tests.support import (
    arrow_table,
    at,
    write_input_file,
    make_room,
    table,
    sorted_tuples,
)


def pairs(spark, *rows):
    return small_table(spark, rows, "id bigint, text string")


def test_upsert_updates_inserts_and_deletes_rows(spark, tmp_path):
    target_table = Table(spark, str(tmp_path), ["id"])
    target_table.upsert(pairs(spark, (1, "a"), (2, "b"), (3, "c")))
    target_table.upsert(
        pairs(spark, (2, "B"), (3, None), (4, None)).withColumn(DELETED, col("id") == 3)
    )
    assert sorted_tuples(target_table.read()) == [(1, "a"), (2, "B"), (4, None)]
    target_table.upsert(
        pairs(spark, (2, None), (3, "back")).withColumn(DELETED, col("id") == 2),
        position=7,
    )
    for _ in range(2):
        reopened_table = Table(spark, str(tmp_path))
        assert sorted_tuples(reopened_table.read()) == [
            (1, "a"),
            (3, "back"),
            (4, None),
        ]
        assert reopened_table.position() == 7
        reopened_table.compact()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    target_table = Table(spark, str(tmp_path)).replace(pairs(spark, (1, "old")))
    snapshot_df = target_table.read()
    with pytest.raises(PySparkException):
        target_table.replace(
            spark.range(9).selectExpr(
                "id", "IF(id = 8, raise_error('broken'), 'new') AS text"
            )
        )
    assert sorted_tuples(target_table.read()) == [(1, "old")]
    assert sorted_tuples(target_table.replace(pairs(spark, (2, "new"))).read()) == [
        (2, "new")
    ]
    assert sorted_tuples(snapshot_df) == [(1, "old")]


def test_append_once_is_idempotent(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    for position in (1, 2, 2, 1):
        target_table.append_once(pairs(spark, (position, "x")), position)
    assert sorted_tuples(target_table.read(), "id") == [(1,), (2,)]
    assert sorted_tuples(target_table.appended(1, 2), "id") == [(2,)]


def test_measurement_table_filters_by_date_and_preserves_edge_case_values(
    spark, tmp_path
):
    rows = [
        (1, "", "", None, None),
        (2, "s", "co2", "1", at(0)),
        (3, "s", "CO2", "1", at(3600)),
    ]
    target_table = measurement_table(spark, str(tmp_path)).replace(
        table(spark, "measurements", rows)
    )
    assert sorted_tuples(target_table.read()) == rows
    assert sorted_tuples(target_table.read([date(2025, 6, 17)])) == rows[2:]
    assert (
        sorted_tuples(
            InputCatalog(spark, str(tmp_path)).read(
                "measurements", since=date(2025, 6, 17)
            )
        )
        == rows[2:]
    )


def test_merge_returns_message_counts_and_preserves_existing_rows(spark, tmp_path):
    topic = "iot/devices/co2/s"
    messages = [
        (1, at(9000), topic, "2"),
        (2, at(0), topic, "3"),
        (3, None, topic, "4"),
    ] * 2
    store = MeasurementStore(spark, str(tmp_path))
    store.seed(table(spark, "measurements", [(1, "s", "co2", "1", at(0))]))
    assert store.merge(table(spark, "messages", messages)) == (1, 1, 1)
    assert store.merge(table(spark, "messages", messages)) == (0, 2, 1)
    assert sorted_tuples(store.measurements.read(), "measurement_id", "value") == [
        (1, "1"),
        (2, "3"),
    ]
    assert sorted_tuples(store.rejects.read(), "message_id", "reason") == [
        (3, "no_time")
    ]


def test_compaction_preserves_partitioning_without_double_counting(spark, tmp_path):
    store = MeasurementStore(spark, str(tmp_path))
    windows = RoomWindows(
        store, table(spark, "rooms", [make_room(1, 0, 60)]), str(tmp_path)
    )
    for i in range(3):
        store.merge(table(spark, "messages", [(i, at(i), "iot/devices/co2/s", "500")]))
        if i == 1:
            compact_table(spark, str(tmp_path / "measurements"))
        windows.catch_up()
    assert sorted_tuples(windows.read(), "co2_readings") == [(3,)] * 5
    assert store.measurements.read([at(0).date()]).count() == 3


def folders_read(df):
    return {re.search(r"table_version=\d+", path)[0] for path in df.inputFiles()}


def test_small_upserts_are_compacted_without_rewriting_base_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    target_table = Table(spark, str(tmp_path), ["id"]).replace(
        pairs(spark, (1, "a"), (2, "b"), (3, "c"))
    )
    target_table.upsert(pairs(spark, (2, None)).withColumn(DELETED, lit(True)))
    for i in range(8):
        target_table.upsert(pairs(spark, (1, str(i))))
    assert sorted_tuples(target_table.read()) == [(1, "7"), (3, "c")]
    assert folders_read(target_table.read()) == {"table_version=1", "table_version=10"}
    assert sorted_tuples(spark.read.parquet(target_table.folder(10)), "id") == [
        (1,),
        (2,),
    ]


def test_compacted_versions_keep_date_partitions_and_are_consumed_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    store = MeasurementStore(spark, str(tmp_path))
    for i in range(4):
        store.merge(
            table(spark, "messages", [(i, at(i * 1800), "iot/devices/co2/s", "500")])
        )
        if i in (0, 3):
            uptime_df = stream_device_uptime(
                spark, str(tmp_path), str(tmp_path / "follower")
            )
    assert sorted_tuples(store.measurements.read([at(0).date()]), "measurement_id") == [
        (0,),
        (1,),
    ]
    assert folders_read(store.measurements.read()) == {
        f"table_version={version}" for version in (1, 3, 4)
    }
    assert store.rejects.version() == 1
    assert sorted_tuples(uptime_df, "measurements") == [(1,)] * 4


def test_many_small_appends_are_compacted_into_few_directories(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    for i in range(1, 101):
        target_table.append(spark.range(i, i + 1, numPartitions=1))
    assert len(folders_read(target_table.read())) == 9
    assert sorted_tuples(target_table.read()) == [(i,) for i in range(1, 101)]
    assert sorted_tuples(target_table.appended(60, 70)) == [(i,) for i in range(61, 71)]
    assert sorted_tuples(
        target_table.compact().appended(2, 3).union(target_table.appended(99, 101))
    ) == [(3,), (100,)]


def test_incremental_read_skips_processed_files(spark, tmp_path):
    (tmp_path / "classes.parquet").mkdir()
    for i in range(2):
        pq.write_table(
            arrow_table("classes", [(i, "new")]), tmp_path / f"classes.parquet/a [{i}]"
        )
        with InputCatalog(spark, str(tmp_path)).unread(
            "classes", Table(spark, str(tmp_path / "record"))
        ) as df:
            assert sorted_tuples(df) == [(i, "new")]


def test_input_catalog_prefers_first_directory_and_detects_changes(spark, tmp_path):
    write_input_file(tmp_path / "landed", "rooms", [make_room(1, 0, 1)])
    catalog = InputCatalog(spark, [str(tmp_path / "written"), str(tmp_path / "landed")])
    initial_fingerprint = catalog.fingerprint("rooms")
    assert catalog.fingerprint("rooms") == initial_fingerprint
    write_input_file(tmp_path / "landed", "rooms", [make_room(2, 0, 1)])
    assert catalog.fingerprint("rooms") != initial_fingerprint
    assert sorted_tuples(catalog["rooms"], "room_id") == [(1,), (2,)]
    Table(spark, str(tmp_path / "written/rooms")).replace(
        table(spark, "rooms", [make_room(3, 0, 1)])
    )
    assert sorted_tuples(catalog["rooms"], "room_id") == [(3,)]
    with pytest.raises(FileNotFoundError, match="no table 'frames'"):
        catalog.check("frames")


def test_schema_validation_reports_all_errors(spark, tmp_path):
    write_input_file(tmp_path, "classes", pa.table({"class_id": ["0"]}))
    with pytest.raises(
        SchemaError,
        match="class_id should be bigint but is string.*class_name .* missing",
    ):
        InputCatalog(spark, str(tmp_path)).check("classes")


def first_input_path(df):
    return Path(urlsplit(df.inputFiles()[0]).path)


def test_staging_cleanup_keeps_only_files_referenced_by_result(spark):
    staged_dfs = []

    @tidy_but_for_result
    def double_ids():
        staged_dfs.append(staged(spark.range(2)))
        staged_dfs.append(staged(staged_dfs[0].selectExpr("2 * id AS id")))
        return staged_dfs[1].filter("id > 0")

    with tidy_staging():
        assert sorted_tuples(double_ids()) == [(2,)]
        assert [first_input_path(df).exists() for df in staged_dfs] == [False, True]
    assert not first_input_path(staged_dfs[1]).exists()


def test_job_cleans_up_only_its_own_files_in_shared_staging_directory(spark):
    existing_path = first_input_path(staged(spark.range(1)))
    with tidy_staging():
        job_path = first_input_path(staged(spark.range(1)))
        assert job_path.exists() and job_path.is_relative_to(
            urlsplit(get_shared_folder(spark)).path
        )
    assert existing_path.exists() and not job_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_dump_round_trip_preserves_json_values_and_types(any_session, tmp_path):
    json_types = {
        "612": "number",
        "1e999": "number",
        "0." + "1" * 50: "number",
        '"612"': "string",
        '""': "string",
    }
    json_types |= {
        '"a\\"\\n再\u2028"': "string",
        '"null"': "string",
        "true": "boolean",
        " null\n": "null",
    }
    json_types |= {'{"value":\r\n {"_id": 1}}': "object", "[1, null]": "array"}
    json_types |= {
        '["a",1e999]': "array",
        '{"a":1,"type":"x"}': "object",
        "1" * 1200: "number",
    }
    json_types |= {
        "[" * 1001 + "]" * 1001: "array",
        '{"' + "n" * 60_000 + '": 1}': "object",
    }
    json_types |= {"612 ppm": "missing", None: "missing"}
    rows = [
        (2**40 + i, ["", 'a"\n'][i % 2], "", value, at([None, 0.000001][i % 2]))
        for i, value in enumerate(json_types)
    ]
    write_dump(table(any_session, "measurements", rows), str(tmp_path / "dump"))
    loaded = sorted_tuples(
        import_measurement_dump(any_session, str(tmp_path / "dump"), str(tmp_path))
    )
    assert [(*row[:3], row[4]) for row in loaded] == [
        (*row[:3], row[4]) for row in rows
    ]
    for (original, expected_type), (*_, value, _, actual_type) in zip(
        json_types.items(), loaded, strict=True
    ):
        assert actual_type == expected_type
        assert (
            value is None
            if expected_type == "missing"
            else json.loads(value) == json.loads(original)
        )


def test_read_dump_accepts_reordered_and_extra_fields(spark, tmp_path):
    lines = [
        '{"_id": 1, "type": "value", "value": ["a", 1e999]}',
        "",
        '{"value": 2, "tags": [1], "_id": 2}',
    ]
    (tmp_path / "dump.json").write_text(
        "\n".join([*lines, '{"_id": 3, "meta": {"value": 3}}'])
    )
    values = sorted_tuples(read_dump(spark, str(tmp_path)), "measurement_id", "value")
    assert values == [(1, '["a", 1e999]'), (2, "2"), (3, None)]


def test_read_dump_raises_descriptive_error_on_invalid_timestamp(spark, tmp_path):
    (tmp_path / "dump.json").write_text(
        '{"_id": 7, "device_id": "s", "type": "co2", "datetime": "noon"}\n'
    )
    with pytest.raises(
        PySparkException,
        match="Document 7 has a datetime that cannot be parsed: 'noon'",
    ):
        read_dump(spark, str(tmp_path)).collect()


def test_read_dump_preserves_raw_value_with_many_trailing_fields(spark, tmp_path):
    scalars = [1, "null", r'"\\"', r'"\",\"x\":"'] * 2
    trailing_fields = "".join(
        f', "{name}": {value}' for name, value in zip("abcdefgh", scalars)
    )
    values = [
        '["a",1e999]',
        r'"\\\",\"b\":\"c"',
        json.dumps(dict.fromkeys(map(str, range(50_000)), 1)),
    ]
    lines = (
        f'{{"value": {value}{trailing_fields}, "_id": {i}}}'
        for i, value in enumerate(values)
    )
    (tmp_path / "dump.json").write_text("\n".join(lines))
    assert sorted_tuples(
        read_dump(spark, str(tmp_path)), "measurement_id", "value"
    ) == list(enumerate(values))


def test_overlapping_contexts_share_defaults_and_preserve_user_config(spark):
    session = spark.newSession()
    defaults = {"spark.made.up": "1", "spark.chosen": "1"}
    session.conf.set("spark.chosen", "2")
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(with_defaults(session, defaults))
        first_stack.close()
        assert [session.conf.get(name) for name in defaults] == ["1", "2"]
    assert [session.conf.get(name, None) for name in defaults] == [None, "2"]
