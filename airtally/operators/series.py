"""Skew-tolerant window functions over ordered series of any length.

`Window.partitionBy(key)` sends all rows of a key to one task. `Series.of` detects skewed keys and
splits them into slices of roughly equal size. Windows then run per slice, and each slice receives
only the context it needs from the others: adjacent rows (`pad`) or partial aggregates (`running`).
A split can fall between any two rows, so even a burst at a single timestamp is distributed. Sliced
rows are materialized once, so that computing this context does not repeat upstream scans and joins.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
)

from airtally.operators.cuts import SplitPoints, find_split_points, min_slice_rows
from airtally.session import rows_per_task, task_count
from airtally.sources.scratch import staged

_BORROWED = "_borrowed"


class _Fold(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    total: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Series:
    """One series per value of `keys`, each sorted by `order`, which must end with an id column.

    Use `Series.of`, or the constructor for series that are known to be short.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    longest: int = 0
    cuts: SplitPoints | None = None
    total: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
    ) -> "Series":
        """Create a `Series` with split points for any skewed keys.

        Runs a small sampling job unless `at_most`, an upper bound on the row count, fits in one slice.
        """
        if at_most is not None and at_most <= min_slice_rows(rows.sparkSession):
            return cls(tuple(keys), tuple(order), at_most)
        split_points, max_series_rows, total_rows = find_split_points(rows, keys, order)
        return cls(tuple(keys), tuple(order), max_series_rows, split_points, total_rows)

    def within(self, *keys: str) -> "Series":
        """Subpartition the same slices by `keys`. Windows over both series share one shuffle."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def groups(self) -> tuple[str, ...]:
        """The partition columns that identify a slice in the output of `locate`."""
        return (*self.keys, self.cuts.column) if self.cuts else self.keys

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window over one slice."""
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index as a helper column that later steps reuse."""
        if not self.cuts or self.cuts.column in rows.columns:
            return rows
        return self.cuts.locate(rows)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition the output of `locate` for `window`, with enough partitions to keep each sort small.

        Spark never exceeds the session's shuffle partition count on its own, and coalesces partitions by
        compressed size, which is a small fraction of the memory that sorted readings need.
        """
        spark = rows.sparkSession
        if self.total <= 2 * rows_per_task(spark) or not self.groups:
            return rows
        return rows.repartition(task_count(spark, self.total), *self.groups)

    def to_every_slice(self, per_key: DataFrame) -> DataFrame:
        """Replicate each row of `per_key` to all slices of its key."""
        if not self.cuts:
            return per_key
        slices = sequence(*self.cuts.slice_range)
        return per_key.withColumn(self.cuts.column, explode(slices))

    def pad(
        self,
        rows: DataFrame,
        before: int = 0,
        after: int = 0,
        empty_slices: bool = False,
    ) -> DataFrame:
        """Pad each slice with copies of adjacent rows, so `window` can read across slice boundaries.

        If `empty_slices` is set, slices with no rows are padded too.
        """
        rows, padding_source = self._settled(rows)
        padded = rows.withColumn(_BORROWED, lit(False))
        if not self.cuts:
            return padded
        if before == after == 1:
            padding_source = self._first_and_last(padding_source)
        for count, backward in ((before, False), (after, True)):
            if count:
                padding = self._lend(padding_source, count, backward, empty_slices)
                padded = padded.unionByName(padding.withColumn(_BORROWED, lit(True)))
        return padded

    @staticmethod
    def unpad(rows: DataFrame) -> DataFrame:
        """Drop the rows that `pad` added."""
        return rows.filter(f"{_BORROWED} IS NOT TRUE").drop(_BORROWED)

    def shifted(
        self, rows: DataFrame, columns: Mapping[str, tuple[Column | str, int]]
    ) -> DataFrame:
        """For each `name: (value, n)`, add a column that lags `value` by n rows, or leads it if n < 0."""
        offsets = [0, *(offset for _, offset in columns.values())]
        padded = self.pad(rows, before=max(offsets), after=-min(offsets))
        window = self.window
        lags = {
            name: lag(value, offset).over(window)
            for name, (value, offset) in columns.items()
        }
        return self.unpad(self.dealt(padded).withColumns(lags))

    def running(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        backward: bool = False,
        include_current: bool = True,
    ) -> DataFrame:
        """Add running sums and maxima over each series, in reverse order if `backward` is set.

        Nulls are ignored. With no input values, a sum is 0 and a maximum is null.
        """
        aggregates = {
            name: _Fold(value, F.sum, _null_safe_add)
            for name, value in (sums or {}).items()
        }
        aggregates |= {
            name: _Fold(value, F.max, greatest)
            for name, value in (maxima or {}).items()
        }
        (rows, sliced_rows), prior_totals = self._settled(rows), dict.fromkeys(
            aggregates, lit(None)
        )
        if self.cuts:
            earlier_slices = self._earlier_slices(backward)
            rows = self._with_slice_totals(
                rows,
                sliced_rows,
                per_slice={
                    name: agg.total(agg.value) for name, agg in aggregates.items()
                },
                across={
                    name: agg.total(name).over(earlier_slices)
                    for name, agg in aggregates.items()
                },
            )
            prior_totals = {name: col("_carried")[name] for name in aggregates}
        slice_window = _leading_frame(
            self.groups, self.order, backward, include_current
        )
        totals = {
            name: agg.combine(
                agg.total(agg.value).over(slice_window), prior_totals[name]
            )
            for name, agg in aggregates.items()
        }
        return self.dealt(rows).withColumns(totals).drop("_carried")

    def numbered(
        self,
        rows: DataFrame,
        position: str,
        length: str | None = None,
        order: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Add a 1-based row number within each series and, optionally, the series length.

        `order` may give the same sort order as expressions, so their values need not be shuffled.
        """
        rows, sliced_rows = self._settled(rows)
        window = self.window.orderBy(*(order or self.order))
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(window).cast("long")
        row_count = F.count("*").over(full_frame)
        if self.cuts:
            cross_slice_totals = {
                "before": F.sum("rows").over(self._earlier_slices()),
                "length": F.sum("rows").over(Window.partitionBy(*self.keys)),
            }
            rows = self._with_slice_totals(
                rows, sliced_rows, {"rows": F.count("*")}, cross_slice_totals
            )
            row_number = _null_safe_add(row_number, col("_carried.before"))
            row_count = coalesce("_carried.length", row_count)
        columns = (
            {position: row_number, length: row_count}
            if length
            else {position: row_number}
        )
        return self.dealt(rows).withColumns(columns).drop("_carried")

    def _settled(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Assign slices if needed and stage the result for reuse. Return all rows and the sliced subset."""
        if not self.cuts:
            return rows, None
        if self.cuts.column in rows.columns:
            # Filtering on an unmaterialized slice index would inline the binary search, doubling at each step.
            return rows, rows.filter(self.cuts.applies)
        rows = staged(self.locate(rows))
        return rows, rows.filter(self.cuts.in_slice)

    def _earlier_slices(self, backward: bool = False) -> WindowSpec:
        return _leading_frame(
            self.keys, [self.cuts.column], backward, include_current=False
        )

    def _with_slice_totals(
        self,
        rows: DataFrame,
        sliced_rows: DataFrame,
        per_slice: Mapping[str, Column],
        across: Mapping[str, Column],
    ) -> DataFrame:
        """Add a `_carried` struct of the `across` window expressions over the `per_slice` aggregates."""
        # Joining on a struct is null-safe: unlike plain columns, null struct fields compare as equal.
        slice_id = struct(*self.groups)
        totals = (
            sliced_rows.groupBy(*self.groups)
            .agg(*(total.alias(name) for name, total in per_slice.items()))
            .select(
                *self.groups, *(total.alias(name) for name, total in across.items())
            )
            .select(slice_id.alias("_slice_id"), struct(*across).alias("_carried"))
        )
        # Safe to broadcast: one row per slice, a few per task, unless `within` has subpartitioned the slices.
        if self.keys == self.cuts.keys:
            totals = broadcast(totals)
        return rows.join(totals, slice_id == col("_slice_id"), "left").drop("_slice_id")

    def _first_and_last(self, rows: DataFrame) -> DataFrame:
        """Return the first and last row of each slice in a single pass."""
        row = struct(*self.order, *rows.drop(*self.groups, *self.order).columns)
        boundary_rows = array_distinct(array(F.min(row), F.max(row)))
        return (
            rows.groupBy(*self.groups)
            .agg(boundary_rows.alias("ends"))
            .select(*self.groups, inline("ends"))
        )

    def _lend(
        self, rows: DataFrame, count: int, backward: bool, empty_slices: bool
    ) -> DataFrame:
        """Copy the last `count` rows of each slice to the following slices that need them as padding."""
        slice_index = col(self.cuts.column)
        reverse_window = Window.partitionBy(*self.groups).orderBy(
            *_sort_columns(self.order, not backward)
        )
        boundary_rows = rows.withColumn(
            "_rank", F.row_number().over(reverse_window)
        ).filter(f"_rank <= {count}")
        series_window = Window.partitionBy(*self.keys).orderBy(
            *_sort_columns(self.order, backward)
        )
        if empty_slices:
            min_slice, max_slice = self.cuts.slice_range
            last_slice = min_slice if backward else max_slice
        else:
            full_frame = series_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            last_slice = last(slice_index).over(full_frame)
        # A row is needed as padding until `count` later rows supersede it, which may span several
        # slices if they are short.
        last_target_slice = coalesce(
            lead(slice_index, count).over(series_window), last_slice
        )
        target_slices = sequence(slice_index + (-1 if backward else 1), col("_reach"))
        return (
            boundary_rows.withColumn("_reach", last_target_slice)
            .filter(col("_reach") != slice_index)
            .withColumn(self.cuts.column, explode(target_slices))
            .drop("_rank", "_reach")
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def _sort_columns(order: Sequence[str], backward: bool) -> list[Column]:
    return [desc(name) if backward else asc(name) for name in order]


def _leading_frame(
    keys: Sequence[str], order: Sequence[str], backward: bool, include_current: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*_sort_columns(order, backward))
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
