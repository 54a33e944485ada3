"""Synthetic training data whose head count label is derived from the features."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from airtally.features.changes import FEATURES, LABEL
from airtally.sources.inputs import small_table
from tests.support import at

SCHEMA = "measurement_id bigint, room_id bigint, datetime timestamp_ntz, " + ", ".join(
    f"{name} double" for name in (*FEATURES, LABEL)
)


def make_training_rows(
    spark: SparkSession, rows_per_room: dict[int, int], seed: int = 0
) -> DataFrame:
    """Generate rows with the training table schema. Each room's rows are independent of the other rooms."""
    rows = []
    for room_id, count in rows_per_room.items():
        rng = np.random.default_rng([seed, room_id])
        for index in range(count):
            co2 = rng.uniform(400, 1400)
            changes = rng.normal(0, 20, 4)
            people = max(0, round((co2 - 650) / 50 + changes[2] / 20))
            features = (co2, 50.1 * room_id, 30.0, *changes, *(changes / co2))
            rows.append(
                (
                    room_id * 10**6 + index,
                    room_id,
                    at(index // 2),
                    *features,
                    float(people),
                )
            )
    return small_table(spark, rows, SCHEMA)
