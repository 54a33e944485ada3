"""Shared fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airtally.operators.cuts import MIN_SLICE_ROWS_SETTING
from airtally.session import build_session
from airtally.sources.schemas import SCHEMAS
from tests import odd_site
from tests.support import write_input_file
from tests.together import ConcurrentTestRunner


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The many tiny test jobs benefit from neither the optimizing JIT compiler nor a large young generation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn1g",
            "spark.ui.showConsoleProgress": "false",
            # `work_of` looks up every stage of its jobs, and a full status store evicts skipped stages immediately.
            "spark.ui.retainedStages": "100000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths on small tables and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with unsliced series and broadcast joins, and once with sliced series and shuffle joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing the `odd_site` tables."""
    return odd_site.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table except `general_model` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_input_file(
            data_dir,
            name,
            odd_site.make_tables()[name] if name == "general_model" else [],
        )
    return str(data_dir)


@pytest.fixture(scope="module", autouse=True)
def together(request: pytest.FixtureRequest) -> ConcurrentTestRunner:
    return ConcurrentTestRunner(request)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    runner = pyfuncitem.funcargs["together"]
    if pyfuncitem not in runner.tests:
        return None
    runner.run(pyfuncitem)
    return True
