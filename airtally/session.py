"""Spark session defaults."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import wraps
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.app.name": "airtally",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by high-volume devices, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and training rerun the same plans, whose generated classes overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Use one class loader for all sessions so streaming and batch jobs share those classes.
    "spark.sql.artifact.isolation.enabled": "false",
}

ROWS_PER_TASK_SETTING = "spark.airtally.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# A stored reading takes about ten bytes, so Spark's default sizes would put over ten million in one task.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the number of tasks for a stage that sorts the given number of `rows`."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = math.ceil(rows / rows_per_task(spark))
    return max(
        shuffle_partitions, spark.sparkContext.defaultParallelism, required_tasks
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan whose rows are expensive to process, if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def small_tasks(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce partition sizes to keep all cores busy, unless the user has configured them."""
    return with_defaults(spark, _SMALL_TASK_SETTINGS)


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to run within `small_tasks`. Its first argument must be the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with small_tasks(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, skipping keys that the user has already set.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
