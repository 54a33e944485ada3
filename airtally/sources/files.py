"""Basic file operations on any file system that Spark can access."""

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def get_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a `Location.uri`, since tasks cannot use the Hadoop API."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern. Intended for small directories."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return [status.getPath().getName() for status in statuses or ()]

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(f".draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
