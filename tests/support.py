"""Helpers for building small tables and comparing results."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.definitions import load_query
from airtally.models.network import LAYER_SIZES
from airtally.sources.inputs import small_table
from airtally.sources.schemas import SCHEMAS
from airtally.sources.versions import VersionedFolder

START = datetime(2025, 6, 16, 23)

# Timestamps assumed by the reference SQL queries.
_STORE_FILLED_AT = datetime(2025, 6, 17, 15)
REFERENCE_TIME_PARAMS = {
    "recent_devices": {"as_of": _STORE_FILLED_AT},
    "stream_active_devices": {"as_of": _STORE_FILLED_AT},
    "archive_measurements": {
        "seeded_as_of": _STORE_FILLED_AT,
        "as_of": datetime(2025, 7, 5),
    },
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.001`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `START`, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return small_table(spark, list(rows), SCHEMAS[name])


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def write_input_file(
    data_dir: str | Path, name: str, rows: pa.Table | Iterable[tuple]
) -> None:
    """Append one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    data = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
    # Write then rename, so a running stream never reads a partial file.
    pq.write_table(data, table_dir / ".writing")
    (table_dir / ".writing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_room(
    room_id: int,
    start: float | None,
    end: float | None,
    sensor="s",
    camera="c",
    m3=90.0,
) -> tuple:
    """Build a row for the `rooms` table."""
    return room_id, f"room {room_id}", sensor, camera, m3, 30.0, at(start), at(end)


def make_co2_model(key: int | str, saved_at: float, bias: float) -> tuple:
    """Build a saved model row that predicts `bias` plus one person for every 100 ppm above 400."""
    sizes = pairwise(LAYER_SIZES)
    layers = [
        {"weights": np.eye(n_out, n_in).tolist(), "bias": [0.0] * n_out}
        for n_in, n_out in sizes
    ]
    layers[-1]["bias"] = [bias]
    return key, at(saved_at), layers, [400.0] + [0.0] * 10, [100.0] * 11


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class SparkWorkMetrics:
    """Spark job, input and shuffle metrics for a block of code."""

    jobs: int = 0
    rows_read: int = 0
    bytes_shuffled: int = 0


@contextmanager
def work_of(spark: SparkSession) -> Iterator[SparkWorkMetrics]:
    """Yield metrics, populated on exit, for all jobs started on any thread during the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = SparkWorkMetrics()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker, metrics.jobs = spark.sparkContext.statusTracker(), len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_data = context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage_data.inputRecords()
        metrics.bytes_shuffled += stage_data.shuffleWriteBytes()


@contextmanager
def crash_at(path: str) -> Iterator[None]:
    """Crash the first write to the table at `path` before it commits, and assert that the block raises."""
    original_publish = VersionedFolder.publish

    def publish_with_crash(folder: VersionedFolder, write=None, **metadata) -> int:
        def write_and_crash(target: str) -> None:
            write(target)
            raise OSError("simulated crash")

        return original_publish(
            folder, write_and_crash if folder.root.path == path else write, **metadata
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(VersionedFolder, "publish", publish_with_crash)
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("simulated loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in set(re.findall(r"\w+", statement)):
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.register(name, pq.read_table(path))
            elif name in SCHEMAS:
                connection.register(name, arrow_table(name, []))
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Compute a query's expected result from its reference SQL."""
    return run_sql(load_query(name), data_dir)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (_sort_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-7, atol=1e-9, err_msg=name
            )
        else:
            mismatches = (
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            )
            assert next(mismatches, None) is None, name


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_fields = [
        field for field in data.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return data.sort_by([(field.name, "ascending") for field in sort_keys])


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Run `check` in a thread pool for each selected test's `case`. Intended for module-scoped fixtures.

    Small Spark jobs leave most cores idle, so running them concurrently is much faster.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params["case"]
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
