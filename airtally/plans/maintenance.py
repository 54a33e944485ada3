"""Maintenance for tables written by long-running jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.tables import Table

log = logging.getLogger(__name__)


def compact_table(spark: SparkSession, path: str) -> DataFrame:
    """Compact a table's many small versions into one. Its writer must be stopped during compaction."""
    table = Table(spark, path).compact()
    log.info(
        "The versions of %s below %d are no longer needed",
        path,
        table.oldest_version_in_use(),
    )
    return table.read()
