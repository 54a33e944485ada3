"""Detect skewed keys that would overload a task and compute split points for their rows.

Split points are estimated from a small uniform sample. They only affect load balancing across
tasks: every row is still processed, and results do not depend on where the splits fall.
"""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    map_from_arrays,
    nvl2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from airtally.functions.literals import MICROSECOND_TIMESTAMP_OPTIONS, literal
from airtally.session import rows_per_task, task_count
from airtally.sources.scratch import cached

MIN_SLICE_ROWS_SETTING = "spark.airtally.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 64_000

_UNSPLIT = -1
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 64
_SAMPLES_PER_KEYLESS_SLICE = 4


@dataclass(frozen=True)
class SplitPoints:
    """Slice boundaries for long series. With only a few per task, they fit in the query plan as literals.

    Keys are represented by their hash. Each boundary in `places` holds that hash, `_key`, and the
    values of the `order` columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    long_keys: list[int]
    places: list[dict]
    place_type: DataType
    column: str = field(default_factory=lambda: f"_slice_{uuid.uuid4().hex[:8]}")

    @cached_property
    def applies(self) -> Column:
        """Whether the row belongs to a series that is split."""
        return _key_hash(self.keys).isin(self.long_keys)

    @property
    def in_slice(self) -> Column:
        """Equivalent of `applies` for the output of `locate` that supports Parquet predicate pushdown."""
        return col(self.column) > _UNSPLIT

    @cached_property
    def slice_range(self) -> tuple[Column, Column]:
        """The minimum and maximum slice index for the row's key."""
        bound_keys = [bound["_key"] for bound in self.places]
        ranges = [
            (bisect_left(bound_keys, key), bisect_right(bound_keys, key))
            for key in self.long_keys
        ]
        range_by_key = map_from_arrays(
            literal(self.long_keys, "array<bigint>"),
            literal(ranges, "array<array<int>>"),
        )
        key_range = when(self.applies, range_by_key[_key_hash(self.keys)]).otherwise(
            lit([_UNSPLIT, _UNSPLIT])
        )
        return key_range[0], key_range[1]

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the slice index as `column`: the number of boundaries at or before the row, or -1 if unsplit.

        Uses a binary search with one projection per step, which keeps it within Spark's codegen.
        """
        sort_key = when(self.applies, _sort_key(self.keys, self.order))
        rows = rows.withColumns({"_place": sort_key, self.column: lit(0)})
        index = col(self.column)
        for pivots in self._search_levels:
            go_right = when(col("_place") >= get(pivots, index), 1).otherwise(0)
            rows = rows.withColumn(self.column, 2 * index + go_right)
        return rows.withColumn(self.column, nvl2("_place", index, lit(_UNSPLIT))).drop(
            "_place"
        )

    @cached_property
    def _search_levels(self) -> list[Column]:
        """The pivots for each binary search level: the median boundary, the two quartiles, and so on."""
        steps = [
            2**power for power in reversed(range(max(1, len(self.places).bit_length())))
        ]
        return [
            literal(self.places[step - 1 :: 2 * step], ArrayType(self.place_type))
            for step in steps
        ]


def min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per slice."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[SplitPoints | None, int, int]:
    """Return the split points, if any, and estimated row counts of the longest series and the whole input.

    Candidates are the largest keys, a few per task, plus any other key large enough to fill a task.
    Without keys, splitting is the only source of parallelism, so the threshold is much lower.
    """
    spark = rows.sparkSession
    target_slices = _SLICES_PER_TASK * task_count(spark)
    min_rows = min_slice_rows(spark)
    rows_per_sample = max(1, min_rows // _SAMPLES_PER_SLICE)
    min_samples = min_rows // rows_per_sample if keys else _SAMPLES_PER_KEYLESS_SLICE

    # Unlike `sample`, a filter on the id is pushed down below joins and parsing, so this is a plain scan.
    is_sampled = xxhash64(order[-1]) <= 2**64 // rows_per_sample - 2**63 - 1
    with cached(
        rows.filter(is_sampled).select(_sort_key(keys, order).alias("place"))
    ) as samples:
        key_counts = samples.select("place._key").rollup("_key").count()
        top_counts = dict(
            key_counts.orderBy(desc("count")).limit(target_slices + 1).collect()
        )
        total_samples = top_counts.pop(None, 0)
        half_task_samples = rows_per_task(spark) // (2 * rows_per_sample)
        samples_per_slice = max(
            min_samples,
            min(sum(top_counts.values()) // target_slices, half_task_samples),
        )
        skewed_keys = [
            key for key, count in top_counts.items() if count >= 2 * samples_per_slice
        ]
        if len(skewed_keys) == target_slices:
            skewed_keys = [
                key
                for key, _ in key_counts.dropna()
                .filter(col("count") >= 2 * samples_per_slice)
                .collect()
            ]
        split_points = None
        if skewed_keys:
            bounds = _evenly_spaced_bounds(
                samples.filter(col("place._key").isin(skewed_keys)), samples_per_slice
            )
            split_points = SplitPoints(
                tuple(keys),
                tuple(order),
                skewed_keys,
                bounds,
                samples.schema["place"].dataType,
            )
    return (
        split_points,
        max(top_counts.values(), default=0) * rows_per_sample,
        total_samples * rows_per_sample,
    )


def _evenly_spaced_bounds(samples: DataFrame, samples_per_slice: int) -> list[dict]:
    """Return sorted slice boundaries spaced about `samples_per_slice` samples apart."""
    # Downsampling leaves at most `_SAMPLES_PER_SLICE` rows per slice to sort, regardless of input size.
    stride = min(samples_per_slice, _SAMPLES_PER_SLICE)
    row_number = F.row_number().over(Window.partitionBy("place._key").orderBy("place"))
    downsampled = samples.sample(stride / samples_per_slice, seed=0).withColumn(
        "number", row_number
    )
    bounds = downsampled.filter(col("number") % stride == 0)
    return json.loads(
        bounds.agg(
            to_json(sort_array(collect_list("place")), MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()[0]
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys, lit(0))


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_key_hash(keys).alias("_key"), *order)
