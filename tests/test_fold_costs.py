"""Test that cross-validation shuffles each row only to the shards that train on it."""

import pytest

from airtally.models.fitting import Schedule
from airtally.models.validation import FOLDS, validate_on_unseen_rooms
from tests.support import work_of
from tests.test_packing import make_feature_rows


@pytest.mark.alone
def test_fold_assignment_does_not_shuffle_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    features_df = make_feature_rows(session, 10_000, rooms=FOLDS)
    with work_of(session) as metrics:
        predictions = validate_on_unseen_rooms(
            features_df, str(tmp_path), Schedule(epochs=1)
        )
    assert predictions.count() == features_df.count()
    assert metrics.bytes_shuffled < 45 * (FOLDS - 1) * 10_000
