"""Topics of device messages: `iot/devices/<type>/<device_id>`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, when

# The names that devices use on the wire.
DEVICE_TOPICS = "iot/devices"
DISPLAY_TOPIC = "sensor/co2"
CO2 = "co2"
CAMERA = "camera"
UNKNOWN_DEVICE = "None"


def device_or_unknown(device_id: Column) -> Column:
    """Return the device id, or the shared `UNKNOWN_DEVICE` id for devices without a serial number."""
    return coalesce(device_id, lit(UNKNOWN_DEVICE))


def device_topic(device_type: str, device_id: Column) -> Column:
    """Build the topic that a device publishes to."""
    return concat(lit(f"{DEVICE_TOPICS}/{device_type}/"), device_or_unknown(device_id))


def is_subscribed(topic: Column, subscription: str = f"{DEVICE_TOPICS}/#") -> Column:
    """Return whether `topic` matches `subscription`; false for null. A trailing `/#` also matches subtopics."""
    root = subscription.removesuffix("/#")
    is_subtopic = topic.startswith(f"{root}/") if root != subscription else lit(False)
    return topic.isNotNull() & ((topic == root) | is_subtopic)


def topic_type(topic: Column) -> Column:
    """Extract the device type (third segment) from a topic, or null if it is missing."""
    return _topic_segment(topic, 3)


def topic_device(topic: Column) -> Column:
    """Extract the device id (fourth segment) from a topic, or null if it is missing."""
    return _topic_segment(topic, 4)


def _topic_segment(topic: Column, position: int) -> Column:
    # Unlike `split`, `substring_index` operates directly on the bytes and does not allocate an array.
    prefix, parent_prefix = (
        substring_index(topic, "/", count) for count in (position, position - 1)
    )
    return when(parent_prefix != topic, substring_index(prefix, "/", -1))
