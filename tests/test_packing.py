"""Test that training examples are shuffled in a compact, lossless encoding."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.features.changes import (
    FEATURES,
    LABEL,
    partition_by_room,
    has_all_features,
    with_co2_changes,
)
from airtally.models import packing
from airtally.models.fitting import (
    Schedule,
    with_single_model_id,
    describe_models,
    fit_networks,
)
from airtally.operators import salting
from airtally.sources.scratch import staged
from tests.learnable import make_training_rows
from tests.support import sorted_tuples, work_of


def make_feature_rows(spark, count: int, rooms: int = 1):
    readings_df = spark.range(count).selectExpr(
        "id AS measurement_id",
        f"id % {rooms} AS room_id",
        "id AS datetime",
        "double(400 + pmod(hash(id), 100)) AS co2_value",
        "90.1D AS m3",
        "30.1D AS m2",
        f"double(id % 7) AS {LABEL}",
    )
    return staged(
        with_co2_changes(readings_df, partition_by_room(readings_df)).where(
            has_all_features()
        )
    )


def test_unpacked_examples_match_scaled_rows(spark):
    df = make_feature_rows(spark, 300).drop("datetime")
    df = df.unionByName(make_training_rows(spark, {1: 50}).drop("datetime"))
    examples_pdf = (
        df.select("*", packing.example().alias("example"))
        .toPandas()
        .sample(frac=1, random_state=0)
    )
    packed = packing.pack(
        examples_pdf.measurement_id.to_numpy(),
        np.array(list(examples_pdf.example), float).ravel(),
    )
    mean, scale = np.random.default_rng(0).uniform(1, 9, (2, len(FEATURES)))
    expected = examples_pdf.sort_values("measurement_id")[[*FEATURES, LABEL]].to_numpy()
    expected = (expected - [*mean, 0]) / [*scale, 1]
    np.testing.assert_array_equal(
        packing.unpack(packed, np.append(mean, scale)), expected
    )


@pytest.mark.alone
def test_training_shuffles_under_50_bytes_per_example(spark):
    df = with_single_model_id(make_feature_rows(spark, 10_000))
    with work_of(spark) as metrics:
        fit_networks(df, describe_models(df), Schedule(epochs=1)).collect()
    assert metrics.bytes_shuffled < 50 * 10_000


def test_salted_join_matches_broadcast_join(strained, monkeypatch):
    df = strained.range(20).selectExpr("id", "nullif(id % 5, 4) AS key")
    lookup_df = strained.range(3).selectExpr("id AS key", "-id AS value")
    broadcast_rows = sorted_tuples(
        salting.join_broadcast_or_salted(df, lookup_df, "key", "id", "left"),
        "id",
        "value",
    )
    monkeypatch.setattr(salting, "_MAX_BROADCAST_ROWS", 2)
    assert (
        sorted_tuples(
            salting.join_broadcast_or_salted(df, lookup_df, "key", "id", "left"),
            "id",
            "value",
        )
        == broadcast_rows
    )
    assert dict(broadcast_rows) == {
        i: -(i % 5) if i % 5 < 3 else None for i in range(20)
    }
