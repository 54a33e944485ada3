"""Batch and streaming readers for a job's input tables."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.sources.files import Location
from airtally.sources.following import follow
from airtally.sources.metrics import measured
from airtally.sources.schemas import SCHEMAS
from airtally.sources.scratch import staged
from airtally.sources.tables import Table

# A directory of tables, or several directories that are searched in order.
DataDir = str | Sequence[str]

_FILE_LIST = "path string, modificationTime timestamp, length bigint"
# Above this many new files, read the whole table instead of passing individual paths.
_MAX_NAMED_FILES = 100_000
_GLOB_CHARACTER = r"[\\{}\[\]*?]"


class SchemaError(ValueError):
    """Raised when a declared input column is missing or has the wrong type."""


class InputCatalog:
    """Resolves tables by name and reads them with their declared schemas.

    A table is either `<directory>/<name>`, a versioned table written by another job, or
    `<directory>/<name>.parquet`, a plain Parquet file or directory.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        directories = data_dir if isinstance(data_dir, list | tuple) else [data_dir]
        self.folders = [str(directory).rstrip("/") for directory in directories]

    def __getitem__(self, name: str) -> DataFrame:
        """Read an entire table."""
        return self.read(name)

    def read(
        self, name: str, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read a table, pruning days before `since` and after `until` only if it is a date-partitioned `Table`."""
        source = self._find(name)
        if isinstance(source, Table):
            return _select_schema_columns(source.read(since=since, until=until), name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(source)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream rows as they arrive in a plain Parquet table or another job's versioned table."""
        source = self._find(name)
        if isinstance(source, Table):
            return follow(source, SCHEMAS[name])
        directory, _, file_name = source.rpartition("/")
        # The default maxFileAge would skip late uploads whose files are over a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{directory}/{{{file_name}}}")

    @contextmanager
    def unread(self, name: str, checkpoint: Table) -> Iterator[DataFrame]:
        """Yield the unprocessed rows of a growing table, then update `checkpoint` if the block succeeds.

        The result may also include rows that have already been processed.
        """
        source = self._find(name)
        if isinstance(source, Table):
            end_version = source.version()
            yield _select_schema_columns(
                source.appended(checkpoint.position(), end_version), name
            )
            checkpoint.replace(small_table(self.spark, [], _FILE_LIST), end_version)
            return
        files_df, new_files = self._files(source), None
        if checkpoint.version():
            files_df = files_df.join(checkpoint.read(), files_df.columns, "left_anti")
            new_files = files_df.coalesce(1).limit(_MAX_NAMED_FILES + 1).toArrow()
        if new_files is None or len(new_files) > _MAX_NAMED_FILES:
            files_df = staged(files_df)
            yield self.read(name)
        else:
            files_df = self.spark.createDataFrame(new_files, files_df.schema).coalesce(
                1
            )
            escaped_paths = (
                re.sub(_GLOB_CHARACTER, r"\\\g<0>", path)
                for path in new_files["path"].to_pylist()
            )
            yield self.spark.read.schema(SCHEMAS[name]).parquet(*escaped_paths)
        checkpoint.append(files_df)

    def check(self, *names: str) -> None:
        """Raise `SchemaError` if any declared column of these tables is missing or has the wrong type."""
        errors = []
        for name in names:
            source = self._find(name)
            df = (
                source.read()
                if isinstance(source, Table)
                else self.spark.read.parquet(source)
            )
            actual_types = dict(df.dtypes)
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
        if errors:
            raise SchemaError("; ".join(errors))

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes whenever a file in these tables does. Reads only metadata."""
        return " ".join(self.fingerprints(*names).values())

    def fingerprints(self, *names: str) -> dict[str, str]:
        """Return the `fingerprint` of each table, computed in a single Spark job."""
        sources = {name: self._find(name) for name in names}
        fingerprints = {
            name: src.folder(src.version())
            for name, src in sources.items()
            if isinstance(src, Table)
        }
        if unversioned := [name for name in names if name not in fingerprints]:
            hash_dfs = (
                self._files(sources[name]).select(lit(name), xxhash64("*"))
                for name in unversioned
            )
            hash_aggs = {
                name: bit_xor(when(col("name") == name, col("hash")))
                for name in unversioned
            }
            fingerprints |= measured(
                reduce(DataFrame.union, hash_dfs).toDF("name", "hash"), **hash_aggs
            )
        return {name: str(fingerprints[name]) for name in names}

    def _files(self, path: str) -> DataFrame:
        return self.spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop(
            "content"
        )

    def _find(self, name: str) -> Table | str:
        for directory in self.folders:
            table = Table(self.spark, f"{directory}/{name}")
            parquet_path = f"{directory}/{name}.parquet"
            if table.version():
                return table
            if Location(self.spark, parquet_path).exists():
                return parquet_path
        raise FileNotFoundError(
            f"There is no table '{name}' in {', '.join(self.folders)}."
        )


def read_tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    catalog = InputCatalog(spark, data_dir)
    return [catalog[name] for name in names]


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(rows, pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)
