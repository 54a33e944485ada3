"""The measurement store and incremental refresh of its derived tables."""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
)

from airtally.ingest.messages import (
    select_accepted,
    select_rejected,
    with_reject_reason,
)
from airtally.operators.pruning import prune_by_id_ranges
from airtally.sources.metrics import measured
from airtally.sources.scratch import cached
from airtally.sources.tables import Position, Table

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]
RebaseFn = Callable[[DataFrame, Position], DataFrame]

# Sorted readings compress to a few bytes each, so without this cap very few tasks would read a high-volume day.
_ROWS_PER_FILE = 1_000_000

_MIN_ID_SENTINEL = -(2**63)


class MergeCounts(NamedTuple):
    """Counts of the distinct messages in one merge, by outcome."""

    inserted: int
    already_stored: int
    rejected: int


def measurement_table(
    spark: SparkSession, folder: str, name: str = "measurements"
) -> Table:
    """Return a measurement table laid out for file skipping on date, type, device and id."""
    sort_cols = ["type", "device_id", "datetime"]
    options = {
        "maxRecordsPerFile": _ROWS_PER_FILE,
        **_bloom_filter_options("measurement_id"),
    }
    return Table(
        spark, f"{folder}/{name}", ["measurement_id"], "datetime", sort_cols, options
    )


def content_hash(df: DataFrame) -> Column:
    """Return a row hash over all columns."""
    # `xxhash64` skips nulls, so also hash the JSON to detect a value shifting into an adjacent null column.
    return xxhash64(to_json(struct(*df.columns)), *df.columns)


def content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint for detecting changes to a set of distinct rows."""
    return str(
        measured(df.select(content_hash(df).alias("hash")), hash=bit_xor("hash"))[
            "hash"
        ]
    )


def get_table_position(table: Table) -> dict:
    """Return a store table's position, in which `highest` is the high-water mark (an upper bound) of its ids.

    The ids are scanned only if no merge has written to the table yet.
    """
    if position := table.position():
        return position
    max_id = table.read().agg(F.max(*table.key)).first()[0] if table.version() else None
    return {"highest": _MIN_ID_SENTINEL if max_id is None else max_id}


class MeasurementStore:
    """Manages the `measurements`, `archived_measurements` and `rejected_messages` tables in a folder.

    Messages are deduplicated by id against the tables themselves, so merges are idempotent and a
    stream needs neither a watermark nor unbounded state. Ids increase in arrival order, so only ids
    at or below the high-water mark are looked up, and most batches read no existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.measurements = measurement_table(spark, folder)
        self.archive = measurement_table(spark, folder, "archived_measurements")
        options = _bloom_filter_options("message_id")
        self.rejects = Table(
            spark, f"{folder}/rejected_messages", ["message_id"], options=options
        )

    def seed(self, measurements: DataFrame) -> None:
        """Initialize the store from existing measurements. No-op if it is already initialized."""
        if not self.measurements.version():
            self.measurements.replace(measurements)

    def merge(self, messages: DataFrame) -> MergeCounts:
        """Insert valid messages that are not already stored or archived, and quarantine invalid ones."""

        def build_id_stats(condition: Column) -> Column:
            ids = when(condition, col("message_id"))
            return array(count(ids), F.min(ids), F.max(ids))

        with cached(with_reject_reason(messages.distinct())) as validated_df:
            is_valid = col("reason").isNull()
            id_stats = measured(
                validated_df.select("message_id", "reason"),
                good=build_id_stats(is_valid),
                bad=build_id_stats(~is_valid),
            )
            valid_stats, invalid_stats = (
                id_stats[name] or [0, None, None] for name in ("good", "bad")
            )
            _append_new_rows(
                [self.rejects], select_rejected(validated_df), *invalid_stats
            )
            inserted = _append_new_rows(
                [self.measurements, self.archive],
                select_accepted(validated_df),
                *valid_stats,
            )
        counts = MergeCounts(inserted, valid_stats[0] - inserted, invalid_stats[0])
        log.info("Messages: %d inserted, %d already stored, %d rejected", *counts)
        return counts

    def keep_in_step(
        self,
        table: Table,
        basis: Position,
        build: Transform,
        update: Transform,
        rebase: RebaseFn | None = None,
    ) -> None:
        """Refresh a derived table. No-op if it is already up to date.

        `update` converts unprocessed measurements to upserts. `build` does a full rebuild from all
        measurements; it runs on the first refresh and after the store is overwritten, compacted or
        archived. `basis` identifies the table's other inputs. If it has changed, `rebase` runs instead
        of `update` and also receives the previous basis. Without `rebase`, a change triggers `build`.
        """
        source = self.measurements
        previous = table.position()
        current = {"basis": basis, "through": source.version()}
        needs_rebuild = (
            not previous or previous["through"] < source.oldest_version_in_use()
        )
        if needs_rebuild or (previous["basis"] != basis and not rebase):
            table.replace(build(source.appended(0, current["through"])), current)
        elif previous != current:
            new_df = source.appended(previous["through"], current["through"])
            table.upsert(
                (
                    update(new_df)
                    if previous["basis"] == basis
                    else rebase(new_df, previous["basis"])
                ),
                current,
            )


class DerivedTable(Protocol):
    """A refreshable result computed from a measurement store."""

    store: MeasurementStore

    def catch_up(self) -> None:
        """Process the measurements stored since the last call."""

    def read(self) -> DataFrame:
        """Return the current result."""


def _append_new_rows(
    tables: list[Table], df: DataFrame, row_count: int, min_id: int, max_id: int
) -> int:
    """Append rows whose id is in none of `tables` to the first table, and return the number appended."""
    target = tables[0]
    if not row_count and target.version():
        return 0
    position = get_table_position(target)
    if target.version() and min_id <= position["highest"]:
        existing_ids = reduce(
            DataFrame.union,
            (table.read().select(target.key) for table in tables if table.version()),
        )
        may_exist = col(*target.key) <= position["highest"]
        candidate_df = df.filter(may_exist)
        new_df = df.filter(~may_exist | isnull(*target.key))
        unmatched_df = candidate_df.join(
            prune_by_id_ranges(existing_ids, candidate_df, *target.key),
            target.key,
            "left_anti",
        )
        df = unmatched_df.unionByName(new_df)
    if row_count:
        position["highest"] = max(position["highest"], max_id)
    return target.append(df, position).written().last


def _bloom_filter_options(column: str) -> dict:
    # Parquet builds Bloom filters of ten sizes and keeps the smallest that meets the FPP, so small files stay small.
    column_options = {"enabled": True, "fpp": 0.001, "candidates.number": 10}
    global_options = {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 2 << 20,
    }
    return global_options | {
        f"parquet.bloom.filter.{name}#{column}": value
        for name, value in column_options.items()
    }
