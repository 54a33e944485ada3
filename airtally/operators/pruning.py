"""Key lookups that use data skipping to avoid a full scan of a large table."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from airtally.sources.metrics import measured

# A longer IN list would cost more than its pruning saves, so a coarser filter is used instead.
MAX_COLLECTED_ROWS = 366

_ID_CELLS = 128
_HASH_BUCKETS = 1 << 20

KeyFilter = Callable[[DataFrame], DataFrame]


def collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect a materialized table, or return None if it has more than `MAX_COLLECTED_ROWS` rows.

    Runs as a single task that stops early.
    """
    collected = rows.coalesce(1).take(MAX_COLLECTED_ROWS + 1)
    return collected if len(collected) <= MAX_COLLECTED_ROWS else None


def build_key_filter(lookup_keys: DataFrame, column: str) -> KeyFilter:
    """Build a reusable semi-join on `column`, with predicates that let Parquet scans skip files and pages.

    `lookup_keys` is read several times, so pass a materialized or cached table.
    """
    values = lookup_keys.select(column).dropna()
    collected = collect_if_small(values)
    if collected is None:
        collected = collect_if_small(values.distinct())
    if collected is not None:
        return lambda rows: rows.filter(
            col(column).isin(sorted({value for (value,) in collected}))
        )
    in_range = col(column).between(
        *lookup_keys.agg(F.min(column), F.max(column)).first()
    )
    return lambda rows: rows.filter(in_range).join(
        values.distinct(), column, "left_semi"
    )[rows.columns]


def filter_by_keys(rows: DataFrame, lookup_keys: DataFrame, column: str) -> DataFrame:
    """Apply `build_key_filter` to a single table."""
    return build_key_filter(lookup_keys, column)(rows)


def split_by_possible_match(
    rows: DataFrame, lookup_keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `lookup_keys` on `column`.

    `rows` is not shuffled. Only the hash buckets of the lookup keys are broadcast, so the broadcast
    size is bounded regardless of the number of keys.
    """
    bucket = pmod(xxhash64(column), lit(_HASH_BUCKETS))
    key_buckets = broadcast(lookup_keys.select(bucket.alias("_bucket")).distinct())
    same_bucket = bucket == col("_bucket")
    return rows.join(key_buckets, same_bucket, "left_semi"), rows.join(
        key_buckets, same_bucket, "left_anti"
    )


def prune_by_id_ranges(
    rows: DataFrame, lookup_keys: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the rows whose integer `column` is in `lookup_keys`, skipping large id gaps.

    Dense ids become range predicates, which use file statistics. Sparse ids become an IN list, which can
    also use Bloom filters. Parquet cannot use Bloom filters in an OR with a range, so each has its own scan.
    """
    ids = lookup_keys.select(column).dropna()
    id_col = col(column)
    stats = measured(
        ids, count=F.count("*"), lowest=F.min(id_col), highest=F.max(id_col)
    )
    if (stats["count"] or 0) <= MAX_COLLECTED_ROWS:
        return rows.filter(id_col.isin([value for (value,) in ids.collect()]))
    width = (stats["highest"] - stats["lowest"]) // _ID_CELLS + 1
    buckets = ids.groupBy(expr(f"{column} div {width}")).agg(
        F.count("*"), F.min(id_col), F.max(id_col)
    )
    sparse_ids, dense_ranges = [], []
    for _, count, min_id, max_id in buckets.collect():
        if count <= 2:
            sparse_ids += [min_id, max_id]
        else:
            dense_ranges.append(id_col.between(min_id, max_id))
    return rows.filter(id_col.isin(sparse_ids)).union(
        rows.filter(reduce(or_, dense_ranges))
    )
