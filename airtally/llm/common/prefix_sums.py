"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    spark_partition_id,
    struct,
    zeroifnull,
)

from airtally.llm.common.staging import stored


def with_exclusive_prefix_sums(
    df: DataFrame, group: Column, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """For each named value, add a column with its sum over the preceding rows of the same group.

    Rows are range-partitioned by `group` and `order_by`, so a large group spans many partitions. Each
    partition computes local running totals, offset by the totals of the preceding partitions. Nulls form
    their own group, and ties are ordered arbitrarily. `df` is read twice to find the partition bounds.
    """
    keyed = df.withColumn("_group", struct(group.alias("value")))
    partitioned = stored(
        keyed.repartitionByRange("_group", *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    range_offsets = range_totals.select(
        "_group",
        "_range",
        count("*").over(preceding_ranges).alias("_earlier"),
        struct(
            *(F.sum(name).over(preceding_ranges).alias(name) for name in values)
        ).alias("_carried"),
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
    broadcast_offsets = broadcast(range_offsets.filter("_earlier > 0"))

    range_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = (
        (
            zeroifnull(col("_carried")[name])
            + zeroifnull(F.sum(value).over(preceding_rows))
        ).alias(name)
        for name, value in values.items()
    )
    return partitioned.join(broadcast_offsets, ["_group", "_range"], "left").select(
        *df.columns, *prefix_sums
    )
