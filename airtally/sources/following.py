"""A streaming source for rows that another job appends to its table, using table versions as offsets."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.sources.files import get_task_filesystem
from airtally.sources.tables import DELETED, ORIGIN, Table, parts_after
from airtally.sources.versions import VERSION, find_latest_version, manifest_name

_BYTES_PER_TASK = 32 << 20
_BYTES_PER_OPENED_FILE = 1 << 20


def follow(table: Table, schema: str) -> DataFrame:
    """Stream the `schema` columns of `table`, emitting each row once after its version is committed."""
    # Spark rejects a source name that another session in the application has already registered.
    source_name = f"airtally_table_{uuid.uuid4().hex}"

    class TableSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _NewRows(self.options["path"], to_arrow_schema(schema))

    table.spark.dataSource.register(TableSource)
    return table.spark.readStream.load(table.root.uri(), source_name, schema)


@dataclass
class _Files(InputPartition):
    paths: list[str]
    after: int


class _NewRows(DataSourceStreamReader):
    def __init__(self, uri: str, schema: pa.Schema):
        self._uri = uri
        self._schema = schema
        self._known = 0

    def initialOffset(self) -> dict:
        return {"version": 0}

    def latestOffset(self) -> dict:
        fs, root = get_task_filesystem(self._uri)

        def manifest_exists(version: int) -> bool:
            return fs.get_file_info(f"{root}/{manifest_name(version)}").is_file

        self._known = find_latest_version(manifest_exists, self._known)
        return {"version": self._manifest(self._known)["version"]}

    def partitions(self, start: dict, end: dict) -> list[_Files]:
        fs, root = get_task_filesystem(self._uri)
        partitions = {0: _Files([], start["version"])}
        total_bytes = 0
        for version, _ in parts_after(self._manifest(end["version"]), start["version"]):
            for file_info in fs.get_file_info(
                FileSelector(f"{root}/{VERSION}={version}", recursive=True)
            ):
                if (
                    file_info.extension == "parquet"
                    and "/_" not in file_info.path.removeprefix(root)
                ):
                    partition = partitions.setdefault(
                        total_bytes // _BYTES_PER_TASK, _Files([], start["version"])
                    )
                    partition.paths.append(file_info.path)
                    total_bytes += file_info.size + _BYTES_PER_OPENED_FILE
        return list(partitions.values())

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        fs, _ = get_task_filesystem(self._uri)
        for path in partition.paths:
            with pq.ParquetFile(path, filesystem=fs) as parquet_file:
                for batch in parquet_file.iter_batches(
                    columns=[*self._schema.names, ORIGIN, DELETED]
                ):
                    if ORIGIN in batch.schema.names:
                        batch = batch.filter(
                            pc.greater(batch[ORIGIN], partition.after).fill_null(True)
                        )
                    if DELETED in batch.schema.names:
                        batch = batch.filter(pc.invert(batch[DELETED]).fill_null(True))
                    yield batch.select(self._schema.names).cast(self._schema)

    def _manifest(self, version: int) -> dict:
        fs, root = get_task_filesystem(self._uri)
        with fs.open_input_stream(f"{root}/{manifest_name(version)}") as stream:
            return json.load(stream)
