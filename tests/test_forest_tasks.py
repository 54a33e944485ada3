"""Test that random forest training limits the input partition size for large tables."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from airtally.models.baselines import train_presence
from airtally.session import ROWS_PER_TASK_SETTING
from airtally.sources.scratch import staged
from tests.learnable import make_training_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    "per_task, own, used", [(1, None, "16m"), (1, "1g", "1g"), (1000, None, None)]
)
def test_large_input_uses_small_partitions_unless_overridden(
    spark, tmp_path, monkeypatch, per_task, own, used
):
    session = spark.newSession()
    observed_limits = []
    original_fit = RandomForestRegressor.fit
    session.conf.set(ROWS_PER_TASK_SETTING, per_task)
    if own:
        session.conf.set(MAX_PARTITION_BYTES_KEY, own)

    def fit_spy(*args):
        observed_limits.append(session.conf.get(MAX_PARTITION_BYTES_KEY, None))
        return original_fit(*args)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    assert (
        train_presence(
            staged(make_training_rows(session, {1: 1000})), str(tmp_path)
        ).count()
        == 200
    )
    assert (observed_limits, session.conf.get(MAX_PARTITION_BYTES_KEY, None)) == (
        [used],
        own,
    )
