"""Append-only message log, written by publishers and consumed by the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from airtally.sources.scratch import staged
from airtally.sources.tables import Table

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_ROW_BITS = 33


class MessageLog:
    """Wraps the `messages` table in a folder. Its position tracks each sender's last batch and the next id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.messages = Table(spark, f"{folder}/messages")

    def publish(self, sender: str, messages: DataFrame, batch_number: int) -> None:
        """Append rows of `received_at`, `topic` and `payload`, skipping batches that were already published.

        Every row, including duplicates, gets an id greater than all ids in earlier batches. If `messages`
        is sorted, the ids preserve its order.
        """
        position = self.messages.position() or {"next_id": 0, "batches": {}}
        if position["batches"].get(sender, -1) >= batch_number:
            return
        row_index = monotonically_increasing_id() % (1 << _ROW_BITS)
        indexed_df = staged(
            messages.withColumns({"task": spark_partition_id(), "place": row_index})
        )
        num_partitions, id_stride = indexed_df.selectExpr(
            "nvl(max(task), 0) + 1", "nvl(max(place), 0) + 1"
        ).first()
        message_id = expr(
            f"{position['next_id']}L + task * {id_stride}L + place AS message_id"
        )
        position["next_id"] += num_partitions * id_stride
        position["batches"][sender] = batch_number
        self.messages.append(
            indexed_df.select(message_id, "received_at", "topic", "payload"), position
        )
