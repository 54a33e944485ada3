"""Convert readings to device messages, and device messages to measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from airtally.functions import topics
from airtally.functions.json_values import is_json


def filter_valid_reads(sensor_reads: DataFrame) -> DataFrame:
    """Drop reads where `co2` is null or zero. The sensor reports zero when it is not ready."""
    return sensor_reads.filter(col("co2") != 0)


def co2_messages(sensor_reads: DataFrame, single_topic: bool = False) -> DataFrame:
    """Build one message per valid read, on the sensor's topic or, if `single_topic`, the display topic."""
    sensor_topic = topics.device_topic(topics.CO2, col("device_id"))
    topic = lit(topics.DISPLAY_TOPIC) if single_topic else sensor_topic
    return filter_valid_reads(sensor_reads).select(
        "read_at", topic.alias("topic"), col("co2").cast("string").alias("payload")
    )


def head_count_messages(counts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one message per row of `device_id` and `people`, with `passthrough_cols` as the leading columns."""
    return counts.select(
        *passthrough_cols,
        topics.device_topic(topics.CAMERA, col("device_id")).alias("topic"),
        col("people").cast("string").alias("payload"),
    )


def with_reject_reason(messages: DataFrame) -> DataFrame:
    """Add `reason`: the first validation rule that a message fails, or null if it is valid."""
    topic = col("topic")
    reason = (
        when(~topics.is_subscribed(topic), "not_subscribed")
        .when(topics.topic_device(topic).isNull(), "bad_topic")
        .when(~is_json(col("payload")), "bad_json")
        .when(col("received_at").isNull(), "no_time")
    )
    return messages.withColumn("reason", reason)


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Convert messages with no reject `reason` to measurements. Does not deduplicate."""
    return validated_df.filter(col("reason").isNull()).select(
        col("message_id").alias("measurement_id"),
        topics.topic_device(col("topic")).alias("device_id"),
        topics.topic_type(col("topic")).alias("type"),
        col("payload").alias("value"),
        col("received_at").alias("datetime"),
    )


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return messages with a reject `reason`. Does not deduplicate."""
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select("message_id", "topic", "payload", "reason")
