"""Versioned Parquet tables that commit rows and job progress atomically.

A stream writes thousands of small versions, so they are compacted in tiers: every eighth write merges
the previous seven, every eighth merged version merges the previous seven of its tier, and so on. Reads
therefore open few directories, and writes avoid copying the full history.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from airtally.operators.pruning import split_by_possible_match
from airtally.operators.salting import fits_broadcast
from airtally.sources.metrics import observe_metrics
from airtally.sources.versions import VERSION, VersionedFolder

DELETED = "_deleted"
# The version that first wrote a row, stored when the row is compacted into a later version.
ORIGIN = "table_origin"
MERGE_EVERY = 8

_DAY_COLUMN = "table_day"
# Below this row count, a shuffle is faster than scanning twice.
_MIN_ROWS_TO_FILTER = 100_000

Position = int | str | dict

# An active version and the number of writes it contains. The count is 0 for a full overwrite.
_Part = tuple[int, int]


class TableLayout(NamedTuple):
    """A table's key and storage layout.

    If `day_of` is set, files are partitioned by that column's date and sorted by `sort_by`.
    `options` are passed to the Parquet writer.
    """

    key: Sequence[str] = ()
    day_of: str | None = None
    sort_by: Sequence[str] = ()
    options: dict = {}


class WriteCounts(NamedTuple):
    """Row counts for the `last` write and the `total` since the table was last overwritten."""

    last: int = 0
    total: int = 0


class Table(VersionedFolder):
    """A versioned table with a `TableLayout`, supporting overwrite, append and upsert.

    A write may record a `position`, the job's offset in its input. This lets a restarted job
    resume with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str, *layout, **named_layout):
        super().__init__(spark, path)
        self.layout = TableLayout(*layout, **named_layout)

    @property
    def key(self) -> list[str]:
        """The primary key columns."""
        return list(self.layout.key)

    def position(self) -> Position:
        """Return the position recorded by the last write, or 0 if nothing has been written."""
        return self.manifest().get("position", 0)

    def has_reached(self, position: int) -> bool:
        """Return whether a write has committed at or beyond this monotonically increasing `position`."""
        return self.manifest().get("position", -1) >= position

    def written(self) -> WriteCounts:
        """Return the row counts observed during writes."""
        return WriteCounts(*self.manifest().get("written", ()))

    def oldest_version_in_use(self) -> int:
        """Return the version of the last overwrite. Older version directories can be deleted manually."""
        return _parts(self._required_manifest(), "rows")[0][0]

    def replace(self, rows: DataFrame, position: Position = 0) -> Self:
        """Overwrite the table with `rows`."""
        self.manifest()
        return self._write(rows, "rows", {}, position)

    def append(self, rows: DataFrame, position: Position = 0) -> Self:
        """Append `rows`, whose keys must not already exist in the table."""
        return self._write(rows, "rows", self.manifest(), position)

    def append_once(self, rows: DataFrame, position: int) -> Self:
        """Append `rows` unless the table has already reached this monotonically increasing `position`."""
        return self if self.has_reached(position) else self.append(rows, position)

    def upsert(self, rows: DataFrame, position: Position = 0) -> Self:
        """Insert or update one row per key. A row with `DELETED` set to true deletes its key instead."""
        rows = rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))
        if manifest := self.manifest():
            return self._write(rows, "changes", manifest, position)
        return self.replace(rows.filter(~col(DELETED)).drop(DELETED), position)

    def compact(
        self, deleted_keys_df: DataFrame | None = None, position: Position | None = None
    ) -> Self:
        """Rewrite the table as one version in its stored layout, excluding the keys in `deleted_keys_df`."""
        manifest = self._required_manifest()
        self.layout, rows = TableLayout(**manifest["layout"]), self._current(manifest)
        rows = (
            rows
            if deleted_keys_df is None
            else rows.join(deleted_keys_df, self.key, "left_anti")[rows.columns]
        )
        return self._write(rows, "rows", {}, position or manifest["position"])

    def read(
        self,
        days: Sequence[date] | None = None,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Read the current snapshot. If the layout has `day_of`, prune partitions outside the requested days."""
        manifest = self._required_manifest()
        predicate = (
            _day_filter(days, since, until) if manifest["layout"]["day_of"] else "true"
        )
        return self._current(manifest, predicate).drop(ORIGIN)

    def appended(self, after: int, through: int) -> DataFrame:
        """Return the rows first written between versions `after` (exclusive) and `through` (inclusive)."""
        manifest = self._required_manifest()
        rows = self._scan(manifest, parts_after(manifest, after)).filter(
            f"{DELETED} IS NOT TRUE"
        )
        return rows.filter(col(ORIGIN).between(after + 1, through)).drop(
            DELETED, ORIGIN
        )

    def _current(self, manifest: dict, predicate: Column | str = "true") -> DataFrame:
        rows = self._scan(manifest, _parts(manifest, "rows"), predicate)
        if change_parts := _parts(manifest, "changes"):
            key = manifest["layout"]["key"]
            changes_df = self._scan(manifest, change_parts, predicate)
            latest_df = (
                _latest_per_key(changes_df, key)
                if len(change_parts) > 1
                else changes_df
            )
            resolved_df = latest_df.filter(f"NOT {DELETED}")
            total_rows = WriteCounts(*manifest["written"]).total
            if len(key) == 1 and fits_broadcast(total_rows):
                # Broadcast explicitly: Spark estimates from file size and would otherwise shuffle
                # wide rows, such as models, for just a few keys.
                changes_df = broadcast(changes_df.select(*key))
            elif len(key) > 1 and total_rows >= _MIN_ROWS_TO_FILTER:
                rows, unchanged_df = split_by_possible_match(rows, changes_df, key[0])
                resolved_df = resolved_df.unionByName(unchanged_df)
            rows = rows.join(changes_df, key, "left_anti").unionByName(resolved_df)
        return rows.select(*_schema(manifest).names, ORIGIN)

    def _write(
        self, rows: DataFrame, kind: str, previous: dict, position: Position
    ) -> Self:
        parts = {name: _parts(previous, name) for name in ("rows", "changes")}
        to_merge = []
        write_count = 1
        while [count for _, count in parts[kind][1 - MERGE_EVERY :]] == [
            write_count
        ] * (MERGE_EVERY - 1):
            to_merge += [parts[kind].pop() for _ in range(MERGE_EVERY - 1)]
            write_count *= MERGE_EVERY
        if to_merge:
            rows = self._scan(previous, to_merge).unionByName(
                rows, allowMissingColumns=True
            )
            # Sort merged changes by key so that lookups of a few keys can skip most files.
            rows = (
                _latest_per_key(rows, self.key).orderBy(*self.key)
                if kind == "changes"
                else rows.hint("rebalance")
            )
        if self.layout.day_of:
            rows = rows.withColumn(
                _DAY_COLUMN, col(self.layout.day_of).cast("date")
            ).hint("rebalance", _DAY_COLUMN)
        observed_df, get_metrics = observe_metrics(
            rows, new=count_if(isnull(ORIGIN)) if to_merge else F.count("*")
        )

        def write_version(path: str) -> dict:
            _build_writer(observed_df, self.layout).parquet(path)
            new_count = get_metrics()["new"] or 0
            return {
                "written": WriteCounts(
                    new_count,
                    WriteCounts(*previous.get("written", ())).total + new_count,
                )
            }

        metadata = {
            "kind": kind,
            "writes": write_count if previous else 0,
            "builds_on": parts,
        }
        schema = rows.drop(DELETED, ORIGIN, _DAY_COLUMN).schema.jsonValue()
        self.publish(
            write_version,
            **metadata,
            position=position,
            layout=self.layout._asdict(),
            schema=schema,
        )
        return self

    def _scan(
        self, manifest: dict, parts: list[_Part], predicate: Column | str = "true"
    ) -> DataFrame:
        schema = _schema(manifest).add(DELETED, "boolean").add(ORIGIN, "long")
        reader = self.spark.read.schema(
            schema.add(VERSION, "long").add(_DAY_COLUMN, "date")
        )
        rows = reader.option("basePath", self.root.path).parquet(
            *(self.folder(part[0]) for part in parts)
        )
        return (
            rows.filter(predicate)
            .withColumn(ORIGIN, coalesce(ORIGIN, VERSION))
            .drop(VERSION, _DAY_COLUMN)
        )

    def _required_manifest(self) -> dict:
        if manifest := self.manifest():
            return manifest
        raise FileNotFoundError(f"No table has been written to {self.root.path}.")


def parts_after(manifest: dict, version: int) -> list[_Part]:
    """Return the parts that contain all rows first written after `version`."""
    return [
        part
        for kind in ("rows", "changes")
        for part in _parts(manifest, kind)
        if part[0] > version
    ]


def _parts(manifest: dict, kind: str) -> list[_Part]:
    new_parts = (
        [(manifest["version"], manifest["writes"])]
        if manifest.get("kind") == kind
        else []
    )
    return manifest["builds_on"][kind] + new_parts if manifest else []


def _build_writer(rows: DataFrame, layout: TableLayout) -> DataFrameWriter:
    options = {"compression": "zstd", **layout.options}
    if not layout.day_of:
        return rows.write.options(**options)
    return (
        rows.sortWithinPartitions(_DAY_COLUMN, *layout.sort_by)
        .write.partitionBy(_DAY_COLUMN)
        .options(**options)
    )


def _day_filter(
    days: Sequence[date] | None, since: date | None, until: date | None
) -> Column:
    in_days = lit(True) if days is None else col(_DAY_COLUMN).isin(list(days))
    in_range = col(_DAY_COLUMN).between(str(since or date.min), str(until or date.max))
    return in_days & in_range if since or until else in_days


def _latest_per_key(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(desc_nulls_first(ORIGIN))
    )
    return changes_df.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _schema(manifest: dict) -> StructType:
    return StructType.fromJson(manifest["schema"])
