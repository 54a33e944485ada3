"""Incrementally discover photos uploaded since the last scan, without listing the whole directory tree.

Each folder, typically one per camera and day, has an offset: its modification time when it was last listed.
Adding a file updates that time, regardless of the photo's age. Tasks compare the offsets and list only the
modified folders; an anti-join against the table of ingested files then identifies the new files. Object stores
have no folder modification times, so there every folder is treated as modified.
"""

import re
import time
from collections.abc import Iterator
from datetime import timedelta
from functools import partial, reduce

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from airtally.operators.pruning import build_key_filter
from airtally.session import task_count
from airtally.sources.files import Location
from airtally.sources.inputs import small_table
from airtally.sources.listing import (
    FILE,
    as_file,
    entries_of,
    visit_folders,
    with_content,
    with_path,
)
from airtally.sources.scratch import staged, stage_with_metrics
from airtally.sources.tables import DELETED, Table
from airtally.vision.photos import HIDDEN, described_files, matches

# Folders unmodified for this long are checked only at startup and once every `TURNS_PER_QUIET_FOLDER` polls.
QUIET_AFTER = timedelta(days=2)
TURNS_PER_QUIET_FOLDER = 64

# File systems round modification times, so a more recent one may mask a later change and is unsafe as an offset.
_SETTLED_AFTER_SECONDS = 2

_OFFSET_SCHEMA = (
    f"folder string, modified bigint, listed_at double, skipped array<struct<{FILE}>>"
)
_SCAN_RESULT_SCHEMA = f"kind string, {_OFFSET_SCHEMA}, {FILE}"


class UploadTracker:
    """Track matching files under `photo_dir` using the `photo_folders` and `photo_files` tables in `output`.

    Each version of `photo_files` is one batch. A batch is processed before the next is written, so only the last
    can be incomplete after an interruption. Folder paths are relative to `photo_dir`, with a leading slash.
    """

    def __init__(self, spark: SparkSession, photo_dir: str, pattern: str, output: str):
        if not Location(spark, photo_dir).exists():
            raise FileNotFoundError(f"There is no folder {photo_dir}.")
        self.spark = spark
        self.uri = Location(spark, photo_dir).uri()
        self.pattern = pattern
        self.folders = Table(spark, f"{output}/photo_folders", ["folder"])
        self.files = Table(spark, f"{output}/photo_files", ["folder", "name"])

    def look(self, poll_number: int) -> DataFrame | None:
        """Return the scan results for new and modified folders, or None if there are no such folders."""
        to_scan = small_table(self.spark, [("", None, None, None)], _OFFSET_SCHEMA)
        known_folders = (
            self.folders.read() if self.folders.version() else to_scan.limit(0)
        )
        if self.folders.version():
            is_active = col("listed_at") > time.time() - QUIET_AFTER.total_seconds()
            is_due = (
                pmod(F.hash("folder"), TURNS_PER_QUIET_FOLDER)
                == poll_number % TURNS_PER_QUIET_FOLDER
            )
            to_scan = (
                known_folders.filter(is_active | is_due)
                if poll_number
                else known_folders
            )
        level_results = []
        metrics = {
            "all": count("*"),
            "subfolders": count_if(expr("kind = 'subfolder'")),
        }
        while True:
            scan_results, counts = stage_with_metrics(self._visited(to_scan), **metrics)
            level_results += [scan_results] if counts["all"] else []
            if not counts["subfolders"]:
                return reduce(DataFrame.union, level_results) if level_results else None
            to_scan = scan_results.filter("kind = 'subfolder'").join(
                known_folders, "folder", "left_anti"
            )

    def new_batches(
        self, scan_results: DataFrame, size: int | None
    ) -> Iterator[tuple[DataFrame, int]]:
        """Record new files in batches of at most `size`, oldest first, yielding `last_batch` after each."""
        new_files = scan_results.filter("kind = 'file'").select(
            "folder", *StructType.fromDDL(FILE).names
        )
        if self.files.version():
            folder_filter = build_key_filter(
                scan_results.filter("kind = 'listed'"), "folder"
            )
            new_files = new_files.join(
                folder_filter(self.files.read()), self.files.key, "left_anti"
            )
        new_files, counts = stage_with_metrics(new_files, files=count("*"))
        if not counts["files"] and self.files.version():
            return
        for batch in (
            _iter_backlog_batches(new_files, size)
            if size and (counts["files"] or 0) > size
            else [new_files]
        ):
            self.files.append(batch)
            yield self.last_batch()

    def last_batch(self) -> tuple[DataFrame, int]:
        """Return the last batch's files with their content (null for deleted files) and the batch number."""
        version = self.files.version()
        num_partitions = min(self.files.written().last, task_count(self.spark)) or 1
        batch = self.files.appended(version - 1, version).repartition(num_partitions)
        return self._described(with_content(batch, self.uri)), version

    def advance(self, scan_results: DataFrame) -> None:
        """Commit the offsets of the listed folders. Call this after their files have been processed."""
        offsets = scan_results.filter("kind IN ('listed', 'gone')").withColumn(
            DELETED, expr("kind = 'gone'")
        )
        self.folders.upsert(
            offsets.select(*StructType.fromDDL(_OFFSET_SCHEMA).names, DELETED)
        )

    def skipped(self) -> DataFrame:
        """Return the empty and hidden files that were skipped, without their content."""
        files = self.folders.read().select("folder", inline("skipped"))
        return self._described(files.withColumn("content", lit(None)))

    def _visited(self, offsets: DataFrame) -> DataFrame:
        repartitioned = offsets.repartition(self.spark.sparkContext.defaultParallelism)
        return visit_folders(
            repartitioned,
            self.uri,
            partial(_scan_folder, pattern=self.pattern),
            _SCAN_RESULT_SCHEMA,
        )

    def _described(self, files: DataFrame) -> DataFrame:
        return described_files(with_path(files, self.uri), keep_empty=True)


def _iter_backlog_batches(backlog: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield batches of up to `size` files, sorting and numbering once so each batch reads only its own pages."""
    id_columns = {"task": spark_partition_id(), "id": monotonically_increasing_id()}
    sorted_files = staged(
        backlog.orderBy("modificationTime", "folder", "name").withColumns(id_columns)
    )
    start, remaining = 0, size
    # IDs have gaps only between partitions, so a batch is an ID range that may span several partitions.
    for _, first_id, last_id in sorted(
        sorted_files.groupBy("task").agg(F.min("id"), F.max("id")).collect()
    ):
        while (end := first_id + remaining - 1) <= last_id:
            yield sorted_files.filter(col("id").between(start, end)).drop(*id_columns)
            start = end + 1
            first_id = end + 1
            remaining = size
        remaining -= last_id - first_id + 1
    if remaining < size:
        yield sorted_files.filter(col("id") >= start).drop(*id_columns)


def _scan_folder(
    files: FileSystem, root: str, offset: dict, pattern: str
) -> Iterator[dict]:
    """Yield a folder's subfolders, ingestible files and new offset, or nothing if it is unchanged."""
    folder, now = offset["folder"], time.time()
    status = files.get_file_info(root + folder)
    if folder and status.type != FileType.Directory:
        yield {"kind": "gone", "folder": folder}
        return
    # An empty file may be an upload in progress, and writing to it does not update the folder's modification time.
    empty_paths = [
        f"{root}{folder}/{file['name']}"
        for file in offset["skipped"] or ()
        if not file["length"]
    ]
    if status.mtime_ns and status.mtime_ns == offset["modified"]:
        if not any(file.size for file in files.get_file_info(empty_paths)):
            return
    skipped = []
    for entry in entries_of(files, root + folder):
        name = entry.base_name
        if entry.type == FileType.Directory:
            yield {"kind": "subfolder", "folder": f"{folder}/{name}"}
        elif entry.is_file and matches(name, pattern):
            file = as_file(entry)
            if entry.size and not re.search(HIDDEN, f"{folder}/{name}"):
                yield {"kind": "file", "folder": folder, **file}
            else:
                skipped.append(file)
    is_mtime_stable = (
        status.mtime_ns and abs(now - status.mtime_ns / 1e9) > _SETTLED_AFTER_SECONDS
    )
    modified = status.mtime_ns if is_mtime_stable else None
    yield {
        "kind": "listed",
        "folder": folder,
        "modified": modified,
        "listed_at": now,
        "skipped": skipped,
    }
