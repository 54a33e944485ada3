"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from airtally.sources.files import Location
from airtally.sources.metrics import observe_metrics

# Plain encoding is faster to write and keeps the on-disk size close to the in-memory size.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


class _StagingFolder(Location):
    """A uniquely named staging folder that is owned by this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "staged"))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)


_job_staging_folders: ContextVar[list[_StagingFolder] | None] = ContextVar(
    "staged_in_job", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/airtally/{prefix}-{uuid.uuid4().hex}"


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, which determine whether a downstream join can broadcast the result.
    """
    path = _new_staging_folder(rows.sparkSession).path
    rows.write.options(**_NO_DICTIONARY_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_bucketed(rows: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
    """Stage `rows` bucketed by `keys`, so later joins on those keys shuffle only the other side.

    Input partitioned with `repartition(num_buckets, *keys)` produces one file per bucket.
    """
    spark = rows.sparkSession
    table_name = f"airtally_staged_{uuid.uuid4().hex}"
    # Bucketing metadata requires a catalog table. Dropping it leaves the files and existing plans intact.
    writer = rows.write.options(
        **_NO_DICTIONARY_OPTIONS, path=unquote(_new_staging_folder(spark).uri())
    )
    writer.bucketBy(num_buckets, *keys).saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def stage_with_metrics(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Stage `rows` and return them with the aggregates that `observe_metrics` collects during the write."""
    rows, get_metrics = observe_metrics(rows, **aggregates)
    return staged(rows), get_metrics()


@contextmanager
def tidy_staging() -> Iterator[None]:
    """On exit, delete the staging folders created within the block or decorated function."""
    staging_folders: list[_StagingFolder] = []
    token = _job_staging_folders.set(staging_folders)
    try:
        yield
    finally:
        _job_staging_folders.reset(token)
        for folder in staging_folders:
            folder.remove()


def tidy_but_for_result[**Arguments](
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Wrap `step` in `tidy_staging`, retaining the folders that its lazily evaluated result reads."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_folders = _job_staging_folders.get()
        with tidy_staging():
            result = step(*args, **kwargs)
            staging_folders = _job_staging_folders.get()
            input_folder_names = {path.split("/")[-2] for path in result.inputFiles()}
            for folder in [
                folder
                for folder in staging_folders
                if folder.path.split("/")[-1] in input_folder_names
            ]:
                staging_folders.remove(folder)
                if outer_folders is not None:
                    outer_folders.append(folder)
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_staging_folder(spark: SparkSession) -> _StagingFolder:
    folder = _StagingFolder(spark)
    staging_folders = _job_staging_folders.get()
    if staging_folders is not None:
        staging_folders.append(folder)
    return folder
