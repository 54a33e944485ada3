"""Tests that hyperparameter candidates share a single shuffle of the training examples."""

import pytest

from airtally.models.fitting import Schedule
from airtally.models.validation import CANDIDATES, tune
from tests.support import work_of
from tests.test_packing import make_feature_rows


@pytest.mark.alone
def test_examples_are_shuffled_once_for_all_candidates(spark, tmp_path):
    df = make_feature_rows(spark, 10_000)
    with work_of(spark) as metrics:
        predictions = tune(df, str(tmp_path), Schedule(epochs=1))
    assert predictions.select("candidate").distinct().count() == len(CANDIDATES)
    assert metrics.bytes_shuffled < 50 * 10_000
