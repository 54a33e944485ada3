"""Intermediate tables and bounded samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from airtally.session import with_defaults
from airtally.sources.scratch import staged

_SPARK_CONF = {
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split partitions that remain skewed after salting, even if the next step needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory, clean up its shuffle files, and read it back."""
    with with_defaults(df.sparkSession, _SPARK_CONF):
        return staged(df)


def bounded_sample(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct non-null values of a column by hash, for model fitting.

    The sample does not depend on partitioning, and duplicate values count once.
    """
    unit_hash = shiftrightunsigned(xxhash64(lit("sample"), column), 1) / 2.0**63
    candidates = df.filter(
        col(column).isNotNull() & (unit_hash <= 2 * max_rows / max(df.count(), 1))
    )
    return candidates.select(column).distinct().orderBy(unit_hash).limit(max_rows)
