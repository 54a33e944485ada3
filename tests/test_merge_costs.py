"""Test that message ingestion avoids unnecessary per-message work."""

import pytest
from pyspark.sql.functions import col

from airtally.functions.topics import topic_device, topic_type
from airtally.ingest.store import MeasurementStore
from airtally.sources.inputs import small_table
from tests.support import at, table, work_of


@pytest.mark.alone
def test_replayed_message_does_not_reshuffle_new_messages(strained, tmp_path):
    def measure_shuffle_bytes(first_id: int) -> int:
        store = MeasurementStore(strained, str(tmp_path / str(first_id)))
        store.seed(table(strained, "measurements", [(0, "s", "co2", "400", at(0))]))
        rows = [(i, at(i), "iot/devices/co2/s", "400") for i in range(first_id, 20_000)]
        with work_of(strained) as metrics:
            assert store.merge(table(strained, "messages", rows)) == (
                19_999,
                1 - first_id,
                0,
            )
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(0) < 1.1 * measure_shuffle_bytes(1)


def test_topic_segments_match_split_on_slash(spark):
    topics = [
        "",
        "/",
        "//",
        "///",
        "////",
        "a",
        "a/b",
        "a/b/",
        "a/b/c",
        "a/b/ü/é",
        "/b//d/",
        "a/b/c/d/e/f",
    ]
    df = small_table(spark, [(topic,) for topic in [*topics, None]], "topic string")
    topic_col = col("topic")
    for topic, *segments in df.select(
        topic_col, topic_type(topic_col), topic_device(topic_col)
    ).collect():
        assert segments == [*(topic or "").split("/"), None, None, None][2:4]
